"""Texts as numpy arrays: the words of many texts at once, with 64-bit hashes."""
from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Odd multipliers, so that products modulo 2**64 lose nothing.
STEP, MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def chunks(texts: Iterable[str | None], size: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts with about this many characters together; null counts as empty."""
    held, n = [], 0
    for text in texts:
        held.append(text or "")
        n += len(held[-1]) + 1
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held


class Words(NamedTuple):
    """The words of some texts in a row."""

    codes: np.ndarray  # code points of all texts, each followed by a line feed
    starts: np.ndarray  # of words in codes
    lengths: np.ndarray
    doc: np.ndarray  # index of the text that holds the word
    hashes: np.ndarray
    ends: np.ndarray  # of texts in codes, the line feed included


@lru_cache(maxsize=1)
def letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point below U+30000, whether it is a letter, and its lower-case form if that is one character."""
    characters = [chr(c) for c in range(0x30000)]
    lower = [ord(x) if len(x := c.lower()) == 1 else ord(c) for c in characters]
    return np.array([c.isalpha() for c in characters]), np.array(lower, np.uint32)


def words(texts: list[str], lower: bool = False, of_letters: bool = False) -> Words:
    """The words [^\\x20\\x09-\\x0D]+ of the texts; lower: A-Z count as a-z.

    of_letters: runs of letters instead, in lower case.
    """
    codes = np.frombuffer("".join(f"{t}\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if of_letters:
        letter, small = letters()
        known = np.where(codes < len(small), codes, 0)
        codes, inside = small[known], letter[known]
    else:
        if lower:
            codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
        inside = (codes != 32) & ((codes < 9) | (codes > 13))
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    lengths = stops - starts
    # Each place in a word has a multiplier of its own. Powers of one number would give long words of
    # regular structure the same hash.
    factors = mix(STEP * np.arange(1, int(lengths.max(initial=0)) + 1, dtype=np.uint64)) | np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    terms = (codes[inside].astype(np.uint64) + np.uint64(1)) * factors[place]
    hashes = mix(np.add.reduceat(terms, first)) if len(first) else np.zeros(0, np.uint64)
    return Words(codes, starts, lengths, np.searchsorted(ends, starts, "right"), hashes, ends)


def windows(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window of n words within one text, and the window's hash."""
    last = len(w.doc) - n + 1
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = w.hashes[:last].copy()
    for k in range(1, n):
        rolled = rolled * STEP + w.hashes[k : last + k]
    at = np.flatnonzero(w.doc[:last] == w.doc[n - 1 :])
    return at, mix(rolled[at])
