"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import Words, chunks, mix, windows, words

#: The largest share of word characters that may lie in repeated sequences of so many words. Longer
#: sequences never cover more than shorter ones, so their limits are lower. Only about one good
#: text in a thousand lies above 0.30.
SEQUENCE_LIMITS = {5: 0.35, 7: 0.32, 10: 0.30}
#: The largest share of word characters that may lie in lines that occur more than once.
LINE_LIMIT = 0.30
SYMBOLS = "#*$%&|<>"

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_share double, repeated_line_share double, base_failed boolean, kept boolean"
)


def _repeated(w: Words, n: int) -> np.ndarray:
    """Marks the words inside windows of n words that occur twice or more in their text."""
    at, hashes = windows(w, n)
    _, which, counts = np.unique(hashes ^ mix(w.doc[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[counts[which] > 1]
    change = np.zeros(len(w.doc) + 1, np.int32)
    np.add.at(change, again, 1)
    np.add.at(change, again + n, -1)
    return np.cumsum(change[:-1]) > 0


def _lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line; word characters in all lines that occur again."""
    seen: dict[str, int] = {}
    for line in text.split("\n"):
        seen[line] = seen.get(line, 0) + 1
    repeated = again = 0
    for line, n in seen.items():
        if n > 1 and (size := sum(map(len, line.replace("\t", " ").replace("\v", " ").replace("\f", " ").replace("\r", " ").split(" ")))):
            repeated += n - 1
            again += n * size
    return repeated, again


def measure(texts: list[str]) -> pd.DataFrame:
    w = words(texts)
    count = lambda mask=None: np.bincount(w.doc, mask, minlength=len(texts)).astype(np.int64)
    n_words, chars = count(), count(w.lengths)
    symbols = np.isin(w.codes, [ord(c) for c in SYMBOLS])
    lines = np.array([_lines(t) for t in texts], np.int64).reshape(-1, 2)
    out = pd.DataFrame({
        "n_words": n_words, "word_chars": chars,
        "n_symbols": np.diff(np.concatenate([[0], np.cumsum(symbols)[w.ends - 1]])),
        "n_dup_lines": lines[:, 0], "n_repeat_words": count(_repeated(w, 3)),
    })
    total = np.maximum(chars, 1)
    kept = np.ones(len(texts), bool)
    shares = []
    for n, limit in SEQUENCE_LIMITS.items():
        shares.append(count(w.lengths * _repeated(w, n)) / total)
        kept &= shares[-1] <= limit
    out["repeated_share"] = shares[0]
    out["repeated_line_share"] = lines[:, 1] / total
    out["base_failed"] = (n_words < 50) | (100 * out["n_repeat_words"] > 50 * n_words)
    out["kept"] = kept & (out["repeated_line_share"] <= LINE_LIMIT) & ~out["base_failed"]
    return out


def _rules(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        parts = [measure(part) for part in chunks(texts)]
        yield pd.concat(parts, ignore_index=True) if parts else measure([])


def repetition_rules(text: Column) -> Column:
    """A struct of counts, shares and the verdict `kept` for each text; null counts as empty.

    Words are [^\\x20\\x09-\\x0D]+. n_dup_lines counts lines with a word that equal an earlier
    line, n_repeat_words the words in 3-word windows found twice or more. A text fails with under
    50 words or over half its words so repeated, or where the characters inside repeated
    sequences or lines pass SEQUENCE_LIMITS or LINE_LIMIT.
    """
    return F.pandas_udf(_rules, SCHEMA)(text)
