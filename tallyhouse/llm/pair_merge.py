"""Byte-pair encoding by an index of pair occurrences, and decoding.

All distinct words of a batch lie in one array of symbols. An index maps the rank of each
mergeable pair to all its positions. The lowest active rank is applied to every position at
once, and the pairs that this creates join the lists of their own ranks, until none is left.
"""
from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.pieces import PieceTable, in_parts


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class PairMerger:
    """Reads a tokenizer file whose model is byte-level BPE with an end-of-word suffix."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, self.end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.full(max([*vocab.values(), *self.special.values()]) + 1, "", object)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        # The library's own normalizing and splitting, without its vocabulary.
        library = Tokenizer.from_str(json.dumps({**spec, "added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.normalize, self.parts = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left, self.right = (np.array([vocab[p[side]] for p in pairs], np.int64) for side in (0, 1))
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.size = len(self.tokens)
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # A symbol that an earlier merge can make too may form a pair of lower rank than its own.
        first = pd.Series(self.made).duplicated().to_numpy()
        self.late = set(np.flatnonzero(first).tolist())
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int32)
        self.last = np.array([vocab[c + self.end] for c in characters], np.int32)

    def split(self, piece: str) -> list[str]:
        """The words of a piece without special tokens, normalized as the tokenizer does."""
        if not piece.isascii():  # which characters are letters or have a small form depends on the library's version
            normal = self.normalize(piece)
            return [normal[a:b] for _, (a, b) in self.parts(normal)]
        return self.words(piece.lower())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, -1 where no merge joins them."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        numbers: dict[str, int] = {}
        parts: list[int] = []  # a word's number, or -1 - id for a special token
        counts = np.zeros(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            before = len(parts)
            if "<|" in piece or not self.special:
                for part in self.specials.split(piece):
                    if part in self.special:
                        parts.append(-1 - self.special[part])
                    else:
                        parts += [numbers.setdefault(w, len(numbers)) for w in self.split(part)]
            else:
                parts += [numbers.setdefault(w, len(numbers)) for w in self.split(piece)]
            counts[i] = len(parts) - before
        ids, sizes = self.merge(list(numbers))
        # Special tokens follow the words in the same arrays.
        special = sorted(self.special.values())
        places = {-1 - s: len(sizes) + k for k, s in enumerate(special)}
        ids = np.concatenate([ids, np.array(special, np.int32)])
        sizes = np.concatenate([sizes, np.ones(len(special), np.int64)])
        used = np.array([p if p >= 0 else places[p] for p in parts], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        each = sizes[used] if len(used) else np.zeros(0, np.int64)
        ends = np.cumsum(each)
        out = ids[np.repeat(starts[used] - ends + each, each) + np.arange(each.sum())]
        of = np.repeat(np.arange(len(pieces)), counts)
        return out, np.bincount(of, weights=each, minlength=len(pieces)).astype(np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        n = len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = -1
        before[ends - lengths] = -1

        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Adds the pairs that start at these positions to the lists of their ranks."""
            ranks = self.ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if len(at):
                order = np.argsort(ranks, kind="stable")
                at, ranks = at[order], ranks[order]
                cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
                for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
                    if rank not in positions:
                        positions[rank] = []
                        heapq.heappush(active, rank)
                    positions[rank].append(at[a:b])

        index(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            found = positions.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else np.sort(found[0])
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (after[at] >= 0)]  # earlier merges took some
            at = at[symbols[after[at]] == right]
            if left == right:
                at = self._apart(at, after)
            if rank in self.late and len(at):
                word = np.searchsorted(ends, at, "right")
                first = np.concatenate([[True], word[1:] != word[:-1]])
                at, rest = at[first], at[~first]
                if len(rest):
                    positions[rank] = [rest]
                    heapq.heappush(active, rank)
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone], after[at] = self.made[rank], -1, following
            before[following[following >= 0]] = at[following >= 0]
            previous = before[at]
            index(np.concatenate([previous[previous >= 0], at[following >= 0]]))
        kept = symbols >= 0
        return symbols[kept], np.add.reduceat(kept, ends - lengths, dtype=np.int64)

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping occurrences of a doubled symbol, every other one from the left."""
        taken, chosen = -1, []
        for p in at.tolist():
            if p != taken:
                chosen.append(p)
                taken = after[p]
        return np.array(chosen, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, as for a tokenizer file without a decoder."""
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def _table(path: str) -> tuple[PairMerger, PieceTable]:
    merger = PairMerger(path)
    return merger, PieceTable(merger.pieces)


def encode(text: Column, tokenizer_path: str) -> Column:
    """The token ids of each text, array<int>; empty for a null or empty text."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        _, table = _table(tokenizer_path)
        for texts in batches:
            yield from in_parts(table.texts(texts))

    return ids(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of each array of token ids, special tokens included; null ids give an empty text."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger, _ = _table(tokenizer_path)
        for arrays in batches:
            yield from in_parts("" if a is None else merger.decode(a) for a in arrays)

    return text(ids)
