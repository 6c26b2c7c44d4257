"""Byte-level byte-pair encoding from a table of ranks, run as a sentencepiece model.

The model is written straight from the vocabulary: every byte stands for one character, and a piece
scores the negative of its rank. Both ways of merging then take the pair of lowest rank, leftmost
first. The texts are split beforehand, and each part is merged on its own.
"""
from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from tallyhouse.llm.pieces import PieceTable, before_words, in_parts

#: How texts are split: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A byte's character is this many code points above it.
SHIFT = 0x100


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def characters(data: bytes) -> str:
    """One character for each byte."""
    return (np.frombuffer(data, np.uint8).astype("<u2") + SHIFT).tobytes().decode("utf-16-le")


def serialized_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model of the tokens, which come in ascending order of rank."""
    model = model_format.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=characters(token), score=-rank)
    model.pieces.add(piece="unknown", type=model_format.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache(maxsize=1)
def stand_ins() -> dict[int, str]:
    """Characters that the module regex sorts into another class than tiktoken does, whose Unicode
    version differs, each with a character of the class that tiktoken gives it."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    differ: set[str] = set()
    classes = {}
    for name, like in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")):
        found = tiktoken.Encoding(name, pat_str=name + "+", mergeable_ranks=single, special_tokens={})
        theirs = set(bytes(found.encode_ordinary(every)).decode())
        differ |= theirs ^ set("".join(regex.findall(name + "+", every)))
        classes[like] = theirs
    return {ord(c): next((like for like, known in classes.items() if c in known), "!") for c in differ}


class BytePieces:
    """Encodes and decodes by the ranks in a file."""

    def __init__(self, path: str) -> None:
        ranks = read_ranks(path)
        self.tokens = sorted(ranks, key=ranks.get)
        self.ids = np.array([ranks[t] for t in self.tokens], np.int32)
        self.by_id = {ranks[t]: t for t in self.tokens}
        self.model = SentencePieceProcessor(model_proto=serialized_model(self.tokens))
        self.find = regex.compile(SPLIT).findall
        self.other = stand_ins()
        self.plain = set(map(chr, self.other)).isdisjoint
        # A part that is a token as a whole gets its id, even where merging would not lead to it.
        whole = [characters(t) for t in self.tokens]
        self.whole = {w: i for i, (w, found) in enumerate(zip(whole, self.model.encode(whole, num_threads=1))) if found != [i]}

    def split(self, piece: str) -> list[str]:
        if not piece.isascii() and not self.plain(piece):
            ends = np.cumsum([len(part) for part in self.find(piece.translate(self.other))]).tolist()
            return [piece[a:b] for a, b in zip([0, *ends], ends)]
        return self.find(piece)

    def pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        parts = [self.split(p) for p in pieces]
        flat = [part for own in parts for part in own]
        ends = np.cumsum([0, *(len(part.encode()) for part in flat)]).tolist()
        mapped = characters("".join(flat).encode())
        words = [mapped[a:b] for a, b in zip(ends, ends[1:])]
        found = self.model.encode(words, num_threads=1)
        if self.whole:
            found = [[self.whole[w]] if w in self.whole else own for w, own in zip(words, found)]
        sizes = np.cumsum([0, *map(len, found)])
        counts = np.diff(sizes[np.cumsum([0, *map(len, parts)])])
        return self.ids[np.fromiter((i for own in found for i in own), np.int64, int(sizes[-1]))], counts

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.by_id.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _table(path: str) -> tuple[BytePieces, PieceTable]:
    pieces = BytePieces(path)
    return pieces, PieceTable(pieces.pieces, before_words)


def encode(text: Column, ranks_path: str) -> Column:
    """The token ids of each text, array<int>; empty for a null or empty text.

    Strings that look like special tokens are ordinary text.
    """

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        _, table = _table(ranks_path)
        for texts in batches:
            yield from in_parts(table.texts(texts))

    return ids(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes of each array of token ids; null ids give no bytes. An unknown id is an error."""

    @F.pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces, _ = _table(ranks_path)
        for arrays in batches:
            yield from in_parts(b"" if a is None else pieces.decode(a) for a in arrays)

    return data(ids)
