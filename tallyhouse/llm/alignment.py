"""Aligns the tokens of two tokenizers and counts which tokens stand for each other.

Both cut the same bytes. Where a token of each ends, the text can be cut for both. Divide and
conquer finds these cuts: one near the middle by bisection, then those of both halves; an interval
without a cut is a group of tokens that cover the same bytes. Tokens that share a group are linked.

Words repeat, so each distinct one is encoded and aligned once in a worker.
"""
from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.pair_merge import byte_characters
from tallyhouse.llm.pieces import CALL_PIECES, PieceTable, before_words
from tallyhouse.session import new_work_dir

#: Documents with about this many linked id pairs together look up their counts at once.
BLOCK_PAIRS = 1_000_000
#: A pair of ids as one number: the first id above, the second below this bit.
ID_BITS = 32


def shared_groups(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The tokens of each side up to every shared end, ascending.

    a and b are the ascending ends of the tokens; the last ones are equal.
    """
    of_a, of_b = [], []
    waiting = [(0, len(a) - 1, 0, len(b) - 1)] if a else []  # first and last token of both sides
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        if a0 < a1 and b0 < b1:
            i = middle = (a0 + a1) // 2
            j = bisect_left(b, a[i], b0, b1)
            if b[j] != a[i]:
                near = (i for d in range(1, a1 - a0 + 1) for i in (middle + d, middle - d) if a0 <= i < a1)
                i, j = next(((i, j) for i in near if b[j := bisect_left(b, a[i], b0, b1)] == a[i]), (a1, b1))
            if i < a1:
                waiting += [(i + 1, a1, j + 1, b1), (a0, i, b0, j)]
                continue
        of_a.append(a1 + 1)
        of_b.append(b1 + 1)
    return of_a, of_b


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group: group, id and occurrences."""
    keys, times = np.unique(group << ID_BITS | ids, return_counts=True)
    return keys >> ID_BITS, keys & (1 << ID_BITS) - 1, times


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions from each start on, as many as counted, in a row."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Aligned(NamedTuple):
    """The alignment of one text; pairs are its linked id pairs, each once, and their occurrences."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: np.ndarray
    times: np.ndarray


class AlignmentTable(PieceTable):
    """Keeps the alignment of every word met, like the ids in a table of pieces."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.byte_level = Tokenizer.from_file(byte_path)
        self.byte_level.encode_special_tokens = True
        self.sentence = SentencePieceProcessor(model_file=piece_path)
        of = {c: b for b, c in enumerate(byte_characters())}
        vocab = self.byte_level.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.a_bytes[i] = bytes(map(of.get, token)) if set(token) <= of.keys() else token.encode()
        model = self.sentence
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(model.get_piece_size()) for piece in [model.id_to_piece(i)]]
        self.a_sizes, self.b_sizes = (np.array([*map(len, data)], np.int64) for data in (self.a_bytes, self.b_bytes))
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.names = [np.array([f"{i}{sign}" for i in ids], object) for sign in ",|;"]
        super().__init__(lambda pieces: (np.zeros(0, np.int32), np.zeros(0, np.int64)), before_words)

    def _clear(self) -> None:
        super()._clear()
        self.counts = np.zeros((0, 4), np.int64)
        self.groups: list[str | None] = []  # None where a tokenizer changes the bytes
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        found = [self._align(new[i : i + CALL_PIECES]) for i in range(0, len(new), CALL_PIECES)]
        if found:
            counts, groups, sizes, pairs, times = zip(*found)
            self.counts = np.concatenate([self.counts, *counts])
            self.groups += [g for own in groups for g in own]
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])
            self.pairs, self.times = np.concatenate([self.pairs, *pairs]), np.concatenate([self.times, *times])

    def _changed(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> list[int]:
        """The words whose tokens don't give their bytes on both sides."""
        def same(some: slice) -> bool:
            data = "".join(words[some]).encode()
            return all(b"".join(map(known.__getitem__, chain.from_iterable(ids[some]))) == data for ids, known in ((a, self.a_bytes), (b, self.b_bytes)))

        parts = [slice(i, i + 500) for i in range(0, len(words), 500)]
        return [i for part in parts if not same(part) for i in range(len(words))[part] if not same(slice(i, i + 1))]

    def _align(self, words: list[str]) -> tuple[np.ndarray, list[str | None], np.ndarray, np.ndarray, np.ndarray]:
        """Counts, groups and number of pairs of each word, and all pairs with their occurrences."""
        a = [e.ids for e in self.byte_level.encode_batch_fast(words, add_special_tokens=False)]
        b = self.sentence.encode([w[1:] for w in words], num_threads=1)  # it adds the first space itself
        odd = self._changed(words, a, b)
        for i in odd:
            a[i] = b[i] = []
        n_a, n_b = np.array([*map(len, a)]), np.array([*map(len, b)])
        a, b = np.fromiter(chain.from_iterable(a), np.int64), np.fromiter(chain.from_iterable(b), np.int64)
        cuts = shared_groups(np.cumsum(self.a_sizes[a]).tolist(), np.cumsum(self.b_sizes[b]).tolist())
        ends = np.array(cuts, np.int64).T
        sizes = np.diff(ends, axis=0, prepend=np.zeros((1, 2), np.int64))
        word = np.searchsorted(np.cumsum(n_a), ends[:, 0] - 1, "right")  # of each group
        n_groups = np.bincount(word, minlength=len(words))
        n_links = np.bincount(word, sizes.prod(axis=1), len(words)).astype(np.int64)

        # Each token's id with the sign after it, first those of side a in a group, then those of b.
        comma, bar, semicolon = self.names
        parts = np.empty(len(a) + len(b), object)
        before_b, before_a = np.repeat(ends[:, 1] - sizes[:, 1], sizes[:, 0]), np.repeat(ends[:, 0], sizes[:, 1])
        parts[np.arange(len(a)) + before_b], parts[np.arange(len(b)) + before_a] = comma[a], comma[b]
        parts[ends[:, 0] - 1 + ends[:, 1] - sizes[:, 1]] = bar[a[ends[:, 0] - 1]]
        parts[ends.sum(axis=1) - 1] = semicolon[b[ends[:, 1] - 1]]
        written, stops = parts.tolist(), np.cumsum(n_a + n_b).tolist()
        groups: list[str | None] = ["".join(written[i:k]) for i, k in zip([0, *stops], stops)]
        for i in odd:
            groups[i] = None

        number = np.arange(len(sizes))
        of_a, ids_a, times_a = _counted(np.repeat(number, sizes[:, 0]), a)
        of_b, ids_b, times_b = _counted(np.repeat(number, sizes[:, 1]), b)
        others = np.bincount(of_b, minlength=len(sizes))
        first, second = np.repeat(np.arange(len(of_a)), others[of_a]), _spread((np.cumsum(others) - others)[of_a], others[of_a])
        return (
            np.stack([n_a, n_b, n_groups, n_links], axis=1), groups, np.bincount(word[of_a[first]], minlength=len(words)),
            ids_a[first] << ID_BITS | ids_b[second], times_a[first] * times_b[second])

    def _known(self, texts: list[np.ndarray]) -> Iterator[Aligned]:
        self._learn()
        for numbers in texts:
            groups = list(map(self.groups.__getitem__, numbers.tolist()))
            if None in groups or len(groups) == 1 and not groups[0]:
                yield Aligned(0, 0, 0, 0, "", self.pairs[:0], self.times[:0])
                continue
            words, often = np.unique(numbers, return_counts=True)
            sizes = self.starts[words + 1] - self.starts[words]
            at = _spread(self.starts[words], sizes)
            pairs, place = np.unique(self.pairs[at], return_inverse=True)
            times = np.bincount(place, self.times[at] * np.repeat(often, sizes)).astype(np.int64)
            yield Aligned(*self.counts[numbers].sum(axis=0).tolist(), "".join(groups)[:-1], pairs, times)


@lru_cache(maxsize=1)
def _table(byte_path: str, piece_path: str) -> AlignmentTable:
    return AlignmentTable(byte_path, piece_path)


def align_tokens(text: Column, byte_path: str, piece_path: str) -> Column:
    """The alignment of each text, with a space before it, between a byte-level tokenizer (a) and a
    sentencepiece model (b), both without special tokens.

    A struct: n_a and n_b tokens, n_groups, n_links (pairs of token occurrences that share a group),
    groups (`a1,a2|b1;a3|b2,b3`: the ids of both sides), pairs (`a << 32 | b`, each once, ascending),
    times (the links of each pair) and part, which numbers runs of texts with about a million pairs
    together. Null and empty texts have no tokens, nor do texts that a tokenizer changes.
    """
    fields = ["n_a long", "n_b long", "n_groups long", "n_links long", "groups string", "pairs array<long>", "times array<long>", "part long"]

    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table, total = _table(byte_path, piece_path), 0
        for texts in batches:
            rows, held = [], 0
            for found in table.texts(f" {text}" if text else "" for text in texts):
                rows.append((*found, total // BLOCK_PAIRS))
                total += len(found.pairs)
                held += len(found.pairs) + len(found.groups) // 8
                if held >= BLOCK_PAIRS // 2:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    names = [f.split(" ")[0] for f in fields]
    return F.pandas_udf(aligned, ", ".join(fields))(text)


def count_links(aligned: DataFrame) -> DataFrame:
    """Rates the links of each row by how many rows hold the same pair of ids linked.

    aligned: any columns, with pairs, times and part as from align_tokens. These three make way for
    n_best (links whose pair is the most frequent of its first id, ties included) and count_sum
    (the sum of the counts over all links); both are 0 without links.

    Rows are looked up in blocks: a block sends each of its pairs once and gets its count back.
    """
    path = new_work_dir(aligned.sparkSession, "token-links")
    aligned.withColumn("part", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("part")).write.parquet(path)
    stored = aligned.sparkSession.read.parquet(path)
    held = stored.select("part", F.explode("pairs").alias("pair")).groupBy("part", "pair").count()
    all_pairs = held.groupBy("pair").agg(F.sum("count").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    rated = all_pairs.select("pair", "count", (F.col("count") == most).alias("best"))
    answers = held.select(F.col("part").alias("asked_by"), "pair").join(rated, "pair")

    kept = [f for f in stored.schema if f.name not in {"pairs", "times", "part"}]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def look_up(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("pair")
        pairs, counts, best = (found[c].to_numpy() for c in ("pair", "count", "best"))
        sums = []
        for own, times in zip(rows["pairs"], rows["times"]):
            at = np.searchsorted(pairs, own)
            sums.append((int(times[best[at]].sum()), int((times * counts[at]).sum())) if len(own) else (0, 0))
        return rows[[f.name for f in kept]].assign(n_best=[s[0] for s in sums], count_sum=[s[1] for s in sums])

    return stored.groupBy("part").cogroup(answers.groupBy("asked_by")).applyInPandas(look_up, schema)
