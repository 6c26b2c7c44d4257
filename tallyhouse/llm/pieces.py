"""Encodes many texts by encoding each distinct piece between spaces once.

A tokenizer whose split pattern never crosses white space gives a text the tokens of its pieces,
one after the other. Words repeat, so a table of pieces already encoded saves most of the work.
The table lives as long as the Python worker and starts anew when it holds MAX_PIECES, or MAX_CHARS
in them: scripts without spaces have long pieces that seldom repeat.
"""
from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd

MAX_PIECES = 400_000
MAX_CHARS = 16_000_000
#: Pieces encoded in one call: this bounds what a call holds besides the table.
CALL_PIECES = 50_000

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def at_white_space(text: str) -> list[str]:
    """The pieces between spaces and line feeds, which go."""
    return text.replace("\n", " ").split(" ")


#: Cuts a text before each space that follows something else and precedes a word; nothing goes.
#: Byte-level split patterns, and pieces with a space only at their start, never cross such a cut.
before_words = re.compile(r"(?<=[^ ])(?= \S)").split


class _Numbers(dict):
    """Numbers each new piece on its first lookup and remembers it in `new`."""

    def __init__(self) -> None:
        self.new: list[str] = []
        self.chars = 0

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        self.new.append(piece)
        self.chars += len(piece)
        return n


class PieceTable:
    """encode(pieces) returns the ids of all pieces in a row and the number of ids of each."""

    def __init__(self, encode: Encode, split: Callable[[str], list[str]] = at_white_space, max_pieces: int = MAX_PIECES) -> None:
        self.encode, self.split, self.max_pieces = encode, split, max_pieces
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        if new:
            found = [self.encode(new[i : i + CALL_PIECES]) for i in range(0, len(new), CALL_PIECES)]
            self.ids = np.concatenate([self.ids, *(ids.astype(np.int32) for ids, _ in found)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate([n for _, n in found]))])

    def texts(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null or empty text."""
        waiting: list[np.ndarray] = []
        for text in texts:
            pieces = self.split(text or "")
            waiting.append(np.fromiter(map(self.numbers.__getitem__, pieces), np.int32, len(pieces)))
            if len(self.numbers) >= self.max_pieces or self.numbers.chars >= MAX_CHARS:
                yield from self._known(waiting)
                waiting = []
                self._clear()
        yield from self._known(waiting)

    def _known(self, texts: list[np.ndarray]) -> Iterator[np.ndarray]:
        self._learn()
        for numbers in texts:
            first, counts = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
            ends = np.cumsum(counts)
            yield self.ids[np.repeat(first - ends + counts, counts) + np.arange(ends[-1])]


def in_parts(values: Iterable[np.ndarray | str | bytes], size: int = 1_000_000) -> Iterator[pd.Series]:
    """The values in series of about this many ids or characters, so that a task holds few results at once."""
    held, n = [], 0
    for value in values:
        held.append(value)
        n += len(value)
        if n >= size:
            yield pd.Series(held, dtype=object)
            held, n = [], 0
    yield pd.Series(held, dtype=object)
