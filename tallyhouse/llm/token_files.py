"""Writes a corpus as files of packed token ids in document order, and reads them back."""
from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tallyhouse.llm.packed_ids import pack, unpack
from tallyhouse.llm.pieces import PieceTable


@lru_cache(maxsize=2)
def _table(path: str) -> PieceTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_file(path)

    def ids(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    if not special or ids("a b\nc").tolist() != [i for w in "abc" for i in ids(w)]:
        raise ValueError(f"{path}: needs a tokenizer that ignores white space and has a special token")
    mark, mark_id = next(iter(special.items()))

    def marked(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One call for all pieces, with a special token after each; a piece that holds one goes alone."""
        alone = {i: ids(p) for i, p in enumerate(pieces) if "<" in p and any(s in p for s in special)}
        joined = "".join(f"{'' if i in alone else p} {mark} " for i, p in enumerate(pieces))
        found = ids(joined)
        ends = np.flatnonzero(found == mark_id)
        counts = np.diff(ends, prepend=-1) - 1
        if alone:
            parts = np.split(found, ends + 1)
            for i, own in alone.items():
                parts[i], counts[i] = np.append(own, mark_id), len(own)
            found = np.concatenate(parts)
            ends = np.cumsum(counts + 1) - 1
        return np.delete(found, ends), counts

    # A token of a byte-level vocabulary has one character for each byte of the normalized text.
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    widths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        widths[i] = len(token.removesuffix(suffix))
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One call for all pieces, cut where the widths of the tokens add up to those of the pieces.

        Special tokens and white space other than spaces break this rule: marks cut pieces with these.
        """
        odd = [i for i, p in enumerate(pieces) if p and (p.split() != [p] or "<" in p and any(s in p for s in special))]
        plain = list(pieces)
        for i in odd:
            plain[i] = ""
        found = ids(" ".join(plain))
        sizes = np.fromiter(map(len, plain), np.int64, len(plain))
        wide = [i for i, p in enumerate(plain) if not p.isascii()]
        normal = normalize(" ".join(plain[i] for i in wide)).split(" ") if wide else []
        if len(normal) == len(wide):
            sizes[wide] = [len(p.encode()) for p in normal]
        ends, reached = np.cumsum(sizes), np.append(0, np.cumsum(widths[found]))
        cuts = np.searchsorted(reached, ends, "right") - 1
        if reached[-1] != sizes.sum() or not np.array_equal(reached[cuts], ends):
            return marked(pieces)
        counts = np.diff(cuts, prepend=0)
        if odd:
            more, counts[odd] = marked([pieces[i] for i in odd])
            found = np.insert(found, np.repeat(cuts[odd], counts[odd]), more)
        return found, counts

    return PieceTable(encode)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = 1, page_ids: int = 1_000_000,
) -> None:
    """Writes the ids of every text, each followed by end_id, in ascending order of id_col.

    A row of the files is a page: whole documents with page_ids ids or more together, their ids
    packed (see packed_ids). A null text has only the end id. Null document ids come first;
    repeated ones stay, next to each other. Other columns of docs are ignored.
    """
    key = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(key)), T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("page", T.BinaryType()),
    ])

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, part, start = _table(tokenizer_path), TaskContext.get().partitionId(), 0
        keys, waiting, held = [], [], 0

        def page() -> pd.DataFrame:
            row = (part, start, keys, [len(x) for x in waiting], pack(np.concatenate(waiting)))
            return pd.DataFrame([row], columns=schema.names)

        for batch in batches:
            own = [None if pd.isna(k) else k for k in batch["id"].astype(object)]
            for k, ids in zip(own, table.texts(batch["text"])):
                keys.append(k)
                waiting.append(np.append(ids, end_id).astype(np.uint32))
                held += len(ids) + 1
                if held >= page_ids:
                    yield page()
                    start, keys, waiting, held = start + held, [], [], 0
        if keys:
            yield page()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInPandas(pages, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens and
    ids (little-endian unsigned 32-bit integers)."""
    files = spark.read.parquet(path)
    key = files.schema["doc_ids"].dataType.elementType
    schema = T.StructType([
        T.StructField("doc_id", key), T.StructField("part", T.IntegerType()), T.StructField("at", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                counts = np.asarray(row.counts)
                ends = np.cumsum(counts)
                ids = unpack(row.page).astype("<u4")
                yield pd.DataFrame({
                    "doc_id": pd.Series(list(row.doc_ids), dtype=object), "part": row.part,
                    "at": row.start + ends - counts, "n_tokens": counts,
                    "ids": [ids[e - c : e].tobytes() for c, e in zip(counts, ends)],
                })

    # One row per file part, and no more parts than shuffle partitions: small enough for one window
    # and a broadcast, which spares the ids a shuffle.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    read = files.mapInPandas(documents, schema)
    return read.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids")
