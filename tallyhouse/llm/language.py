"""Language of every word in a text that may switch languages, by a linear-chain CRF.

Affixes, letter n-grams and a word list score each word for each language, and learned
transitions score the step from one word to the next. Forward-backward gives each word's
probabilities. Training texts are joined from stretches in different languages, so that the
transitions learn how often and between which languages a text switches.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import STEP, Words, chunks, mix, words

BITS = 16
BATCH_WORDS = 1_000_000

SCHEMA = "lang_pred string, score double, spans array<struct<first_word:int,n_words:int,lang:string>>"


def word_features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """For all words in a row, their hashed features; and the index of each word's first feature.

    A word gives its pairs and triples of letters with its borders as letters, so that the outer
    ones are prefixes and suffixes, and the word itself, which stands for its entry in the lexicon.
    """
    sizes = w.lengths + 2  # a border before and after
    first = np.cumsum(sizes) - sizes
    letters = np.zeros(int(sizes.sum()) + 1, np.uint64)
    place = np.arange(int(w.lengths.sum())) - np.repeat(np.cumsum(w.lengths) - w.lengths, w.lengths)
    letters[np.repeat(first + 1, w.lengths) + place] = w.codes[np.repeat(w.starts, w.lengths) + place]
    pairs = letters[:-1] * STEP + letters[1:]
    triples = pairs[:-1] * STEP + letters[2:]
    hashed = np.empty((len(pairs), 2), np.uint64)
    hashed[:, 0] = pairs
    hashed[:-1, 1] = triples + np.uint64(1)
    # Windows that would cross into the next word give way to the word itself.
    last = first + sizes - 1
    hashed[last, 0] = w.hashes
    hashed[last, 1] = w.hashes
    hashed[last - 1, 1] = w.hashes
    return (mix(hashed).reshape(-1) >> np.uint64(64 - BITS)).astype(np.int64), 2 * first


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # a row for each hashed feature, a column for each language
    steps: np.ndarray  # log weight of the step from language i to j

    def emissions(self, w: Words) -> np.ndarray:
        """The score of each word for each language."""
        if not len(w.starts):
            return np.zeros((0, len(self.languages)))
        features, first = word_features(w)
        return np.add.reduceat(self.weights[features], first, axis=0)


def forward_backward(emissions: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each label at each word, and the expected number of steps from i to j.

    emissions: scores of the words of all texts in a row; counts: words of each text. All texts
    advance together, the longest first, so that those still running are always the first ones.
    """
    score = np.exp(emissions - emissions.max(axis=1, keepdims=True, initial=-1e9))
    step = np.exp(steps - steps.max())
    order = np.argsort(-counts, kind="stable")
    counts, starts = counts[order], (np.cumsum(counts) - counts)[order]
    longest = int(counts.max(initial=0))
    running = np.searchsorted(-counts, -np.arange(longest), "left")  # texts with more than t words
    forward = np.empty_like(score)
    for t, n in enumerate(running.tolist()):
        at = starts[:n] + t
        here = score[at] if t == 0 else (state[:n] @ step) * score[at]
        forward[at] = state = here / here.sum(axis=1, keepdims=True)
    expected = np.zeros_like(step)
    behind = np.ones((len(counts), len(step)))
    for t in range(longest - 1, 0, -1):
        n = running[t]
        at = starts[:n] + t
        ahead = score[at] * behind[:n]
        back = ahead @ step.T
        before = forward[at - 1]
        total = (before * back).sum(axis=1, keepdims=True)
        expected += (before / total).T @ ahead * step
        forward[at] *= behind[:n]
        behind[:n] = back / back.sum(axis=1, keepdims=True)
    if longest:
        n = running[0]
        forward[starts[:n]] *= behind[:n]
    return forward / forward.sum(axis=1, keepdims=True), expected


def _switching(texts: list[str], labels: np.ndarray, rng: np.random.Generator, stretch: int, sequence: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their order in joined texts of `sequence` words, the words' labels, and the count."""
    w = words(texts, of_letters=True)
    cuts = np.flatnonzero((np.diff(w.doc, prepend=-1) != 0) | (rng.random(len(w.doc)) < 1 / stretch))
    sizes = np.diff(np.append(cuts, len(w.doc)))
    mixed = rng.permutation(len(cuts))
    sizes, cuts = sizes[mixed], cuts[mixed]
    order = np.repeat(cuts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
    n = len(order) // sequence
    return w, order[: n * sequence], labels[w.doc[order[: n * sequence]]], np.full(n, sequence)


def fit(texts: list[str], labels: list[str], passes: int = 3, stretch: int = 30, sequence: int = 60, seed: int = 7) -> LanguageModel:
    """Learns from texts in one known language each; stretch: mean words between two switches."""
    languages = sorted(set(labels)) or ["und"]
    k, rng = len(languages), np.random.default_rng(seed)
    weights, steps = np.zeros((2**BITS, k)), np.zeros((k, k))
    if k < 2:
        return LanguageModel(languages, weights, steps)
    w, order, truth, counts = _switching(texts, np.array([languages.index(x) for x in labels]), rng, stretch, sequence)
    if not len(w.doc):
        return LanguageModel(languages, weights, steps)
    if not len(counts):  # fewer words than one sequence takes
        return fit(texts * sequence, labels * sequence, passes, stretch, sequence, seed)
    features, first = word_features(w)
    sizes = np.diff(np.append(first, len(features)))
    squares, step_squares = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    for _ in range(passes):
        for batch in np.array_split(rng.permutation(len(counts)), max(1, len(counts) // 200)):
            rows = (batch[:, None] * sequence + np.arange(sequence)).reshape(-1)
            at, y = order[rows], truth[rows]
            each = sizes[at]
            ends = np.cumsum(each)
            own = features[np.repeat(first[at] - ends + each, each) + np.arange(int(ends[-1]))]
            emissions = np.add.reduceat(weights[own], ends - each, axis=0)
            found, expected = forward_backward(emissions, counts[batch], steps)
            found[np.arange(len(y)), y] -= 1  # the gradient: expected less observed
            by_feature = np.repeat(found, each, axis=0)
            gradient = np.stack([np.bincount(own, by_feature[:, j], 2**BITS) for j in range(k)], axis=1) / len(batch)
            y = y.reshape(-1, sequence)
            np.subtract.at(expected, (y[:, :-1], y[:, 1:]), 1)
            expected /= len(batch)
            squares += gradient**2
            step_squares += expected**2
            weights -= 0.1 * gradient / np.sqrt(squares)
            steps -= 0.1 * expected / np.sqrt(step_squares)
    return LanguageModel(languages, weights.astype(np.float32), steps)


def _spans(labels: np.ndarray, languages: list[str]) -> list[dict]:
    cuts = np.flatnonzero(np.diff(labels, prepend=-1))
    sizes = np.diff(np.append(cuts, len(labels)))
    return [{"first_word": a, "n_words": n, "lang": languages[j]} for a, n, j in zip(cuts.tolist(), sizes.tolist(), labels[cuts].tolist())]


def label_texts(texts: list[str], model: LanguageModel) -> pd.DataFrame:
    """lang_pred, score and spans of each text."""
    scores, counts = [np.zeros((0, len(model.languages)))], [np.zeros(0, np.int64)]
    for part in chunks(texts, 500_000):
        w = words(part, of_letters=True)
        scores.append(model.emissions(w))
        counts.append(np.bincount(w.doc, minlength=len(part)))
    count = np.concatenate(counts)
    found, _ = forward_backward(np.concatenate(scores), count, model.steps)
    ends = np.cumsum(count)
    labels = found.argmax(axis=1) if len(found) else np.zeros(0, int)
    sums = np.diff(np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)])[np.append(0, ends)], axis=0)
    share = sums / np.maximum(count, 1)[:, None]
    best = share.argmax(axis=1)
    return pd.DataFrame({
        "lang_pred": [model.languages[j] if n else "und" for j, n in zip(best.tolist(), count.tolist())],
        "score": np.clip(share[np.arange(len(count)), best], 0, 1),
        "spans": [_spans(labels[e - n : e], model.languages) for e, n in zip(ends.tolist(), count.tolist())],
    })


def identify_languages(text: Column, model: LanguageModel) -> Column:
    """A struct for each text: lang_pred, the language of most words; score, their mean
    probability of it; and spans, the stretches of words (runs of letters) in one language.

    Null and texts without a letter give `und`, 0 and no spans.
    """

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [label_texts(part, model) for part in chunks(texts, 6 * BATCH_WORDS)]
            yield pd.concat(parts, ignore_index=True) if parts else label_texts([], model)

    return F.pandas_udf(label, SCHEMA)(text)


def fit_on(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 500,
           max_chars: int = 20_000) -> LanguageModel:
    """Fits on a bounded sample: rows_per_language texts of each language, of up to max_chars characters each.

    Without any such text the model knows no language and answers `und`.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.length(text_col).between(1, max_chars))
    key = F.xxhash64(text_col)
    every = rows.select(F.col(lang_col).alias("lang"), key.alias("key")).distinct()
    # The lowest keys are the sample. They lie below a bound that follows from their number, so no task sorts all.
    near = F.col("key") / 2.0**64 + 0.5 <= 8 * rows_per_language / F.col("n")
    low = every.join(F.broadcast(every.groupBy("lang").agg(F.count("*").alias("n"))), "lang").where(near)  # a row for each language
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    keys = low.select("lang", "key", place.alias("place")).where(F.col("place") <= rows_per_language)
    chosen = F.broadcast(keys.select("lang", "key"))  # rows_per_language for each language
    sample = (rows.select(F.col(lang_col).alias("lang"), key.alias("key"), F.col(text_col).alias("text"))
              .join(chosen, ["lang", "key"]).dropDuplicates(["lang", "key"]).orderBy("lang", "key").toPandas())
    return fit(sample["text"].tolist(), sample["lang"].tolist())
