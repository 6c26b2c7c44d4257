"""Ranked lexical search: the best documents for each query, by the frequency and rarity of its terms.

Documents are indexed in blocks that list, for each query term, the documents with it. Within a
block a query first adds up its short lists, term by term. The sums then act as one more list, with
their largest value as its bound. All lists are walked together in document order: documents that
occur only in lists too weak to reach the best found so far are skipped.
"""
from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import batched, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.session import new_work_dir

#: Queries answered by one pass over the documents; this bounds what is sent to every task.
PASS_QUERIES = 5_000
#: A block of the index closes at so many entries, or so many documents.
BLOCK_ENTRIES, BLOCK_DOCS = 2_000_000, 200_000
#: Lists with at most this share of a block's documents are added up beforehand.
SHORT = 1 / 16
#: Documents that the walk takes in one step.
STEP = 8_192
#: ASCII letters in lower case, digits and all bytes above ASCII stay; others part terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and all other characters beyond ASCII; only A-Z become lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


class Postings(NamedTuple):
    """One term's documents, ascending, what it adds to their scores, and the most it adds."""

    docs: np.ndarray
    scores: np.ndarray
    bound: int


def _added_up(lists: list[Postings]) -> Postings:
    docs, place = np.unique(np.concatenate([p.docs for p in lists]), return_inverse=True)
    sums = np.zeros(len(docs), np.int64)
    np.add.at(sums, place, np.concatenate([p.scores for p in lists]))
    return Postings(docs, sums, int(sums.max()))


def best_of_block(lists: list[Postings], n_docs: int, k: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and scores that may be among the best k, step by step; least is the score to reach.

    A step's k-th best score raises the next one's least, which equal scores still reach.
    """
    short = [p for p in lists if len(p.docs) <= SHORT * n_docs]
    walked = [p for p in lists if len(p.docs) > SHORT * n_docs] + ([_added_up(short)] if short else [])
    walked.sort(key=lambda p: p.bound)
    reach = np.cumsum([p.bound for p in walked])  # by the weakest lists together
    kept: list[int] = []
    for start in range(0, n_docs, STEP):
        strong = int(np.searchsorted(reach, least))  # a document only in lists before this one can't reach least
        if strong == len(walked):
            return
        sums = np.zeros(min(STEP, n_docs - start), np.int64)
        for p in walked[strong:]:
            a, b = np.searchsorted(p.docs, (start, start + STEP))
            sums[p.docs[a:b] - start] += p.scores[a:b]
        docs = np.flatnonzero(sums)
        for i in range(strong - 1, -1, -1):
            docs = docs[sums[docs] + reach[i] >= least]
            if not len(docs):
                break
            p = walked[i]
            at = np.minimum(np.searchsorted(p.docs, docs + start), len(p.docs) - 1)
            sums[docs] += np.where(p.docs[at] == docs + start, p.scores[at], 0)
        docs = docs[sums[docs] >= least]
        if len(docs) > k:
            docs = docs[np.lexsort((docs, -sums[docs]))[:k]]
        if len(docs):
            yield docs + start, sums[docs]
            kept = heapq.nlargest(k, kept + sums[docs].tolist())
            if len(kept) == k:
                least = max(least, kept[-1])


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Blocks of documents: ids in ascending order, their numbers of terms, and for each query term
    in them the documents (by place) and frequencies."""
    schema = T.StructType([
        T.StructField("ids", T.ArrayType(docs.schema["id"].dataType)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("sizes", T.ArrayType(T.LongType())),
        T.StructField("docs", T.ArrayType(T.IntegerType())), T.StructField("often", T.ArrayType(T.IntegerType())),
    ])

    def block(ids: list, lengths: list[int], found: list[np.ndarray]) -> pd.DataFrame:
        order = sorted(range(len(ids)), key=ids.__getitem__)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        keys = np.concatenate(found) << 32 | np.repeat(place, [len(f) for f in found])
        keys, often = np.unique(keys, return_counts=True)
        held, sizes = np.unique(keys >> 32, return_counts=True)
        row = ([ids[i] for i in order], [lengths[i] for i in order], held, sizes, keys & 0xFFFFFFFF, often)
        return pd.DataFrame([row], columns=schema.names)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lengths, found, n = [], [], [], 0
        for batch in batches:
            for key, text in zip(batch["id"].tolist(), batch["text"]):
                words = terms(text)
                if not words:
                    continue
                known = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
                ids.append(key)
                lengths.append(len(words))
                found.append(known[known >= 0])
                n += len(found[-1])
                if n >= BLOCK_ENTRIES or len(ids) >= BLOCK_DOCS:
                    yield block(ids, lengths, found)
                    ids, lengths, found, n = [], [], [], 0
        if ids:
            yield block(ids, lengths, found)

    return docs.mapInPandas(blocks, schema)


def _rank(docs: DataFrame, queries: list[tuple[object, list[bytes]]], schema: T.StructType, k: int) -> DataFrame:
    """The best k documents of each part of the index for each query."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted({t for _, own in queries for t in own}))}
    path = new_work_dir(spark, "search-index")
    _index(docs, numbers).write.parquet(path)
    index = spark.read.parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    n_docs, n_terms = index.agg(F.sum(F.size("ids")), F.sum(size)).first()
    held = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes").alias("df"))
    weights = np.zeros(len(numbers), np.int64)
    for row in held.collect():  # one row for each query term
        weights[row.terms] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row.df + 1)))
    wanted = [(key, [numbers[t] for t in own]) for key, own in queries]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, object]]] = [[] for _ in wanted]  # (-score, document id), ascending
        for batch in batches:
            for row in batch.itertuples():
                lengths, sizes, places = (np.asarray(x, np.int64) for x in (row.lengths, row.sizes, row.docs))
                long = 50 + 50 * lengths * n_docs // n_terms
                often = np.asarray(row.often, np.int64)
                scores = np.repeat(weights[row.terms], sizes) * (1_000_000_000 * often // (1000 * often + 20 * long[places]))
                starts = np.cumsum(sizes) - sizes
                bounds = np.maximum.reduceat(scores, starts).tolist() if len(sizes) else []
                lists = {
                    t: Postings(places[a : a + n], scores[a : a + n], top)
                    for t, a, n, top in zip(row.terms.tolist(), starts.tolist(), sizes.tolist(), bounds) if top > 0}
                for i, (_, own) in enumerate(wanted):
                    least = -best[i][-1][0] if len(best[i]) == k else 1
                    if held := [lists[t] for t in own if t in lists]:
                        more = [(-s, row.ids[d]) for found, sums in best_of_block(held, len(lengths), k, least) for d, s in zip(found.tolist(), sums.tolist())]
                        best[i] = heapq.nsmallest(k, best[i] + more)
        rows = [(key, doc, -score) for (key, _), own in zip(wanted, best) for score, doc in own]
        yield pd.DataFrame(rows, columns=schema.names)

    return index.mapInPandas(search, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", query_col: str = "item_id") -> DataFrame:
    """The k best documents for each query: query_col, rank (from 1), id_col and score.

    Both tables need their id column and text. Documents with equal scores rank by ascending id;
    only scores above 0 count. Queries take part in blocks, and so need not fit anywhere at once.
    Rows with a null id can't be named in the result and are left out, also of the statistics.
    Rows with the same query id make one query; a repeated document id is two documents.
    A null text has no terms. See _rank for the score.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), "text")
    asked = queries.where(F.col(query_col).isNotNull()).groupBy(F.col(query_col).alias("id")).agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    schema = T.StructType([
        T.StructField(query_col, queries.schema[query_col].dataType), T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("score", T.LongType()),
    ])
    found = docs.sparkSession.createDataFrame([], schema)
    for block in batched(asked.toLocalIterator(), PASS_QUERIES):
        found = found.union(_rank(rows, [(q.id, sorted(set(terms(q.text)))) for q in block], schema, k))
    order = Window.partitionBy(query_col).orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(query_col, "rank", id_col, "score")
