"""Toxicity scores from a factorization machine over hashed terms.

Next to a weight for each term, the model learns a short vector for each; the product of two
terms' vectors weighs their meeting in one text, such as an insult and the mention of a group,
which a sum of single weights cannot express.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import chunks, words
from tallyhouse.session import new_work_dir

#: Chance leaves about 1e-6 of a term's chi-square distribution beyond this value.
LEAST_CHI_SQUARE = 24.0
#: Pairs of terms are looked for among so many groups of terms; chance leaves none of their pairs beyond the value.
PAIR_GROUPS, LEAST_OF_PAIR = 2048, 40.0


class ToxicityModel(NamedTuple):
    terms: np.ndarray  # hashes of the terms, ascending
    weights: np.ndarray
    factors: np.ndarray  # a row for each term
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of the toxic label for each text."""
        found = words(texts, of_letters=True)
        at = np.minimum(np.searchsorted(self.terms, found.hashes), len(self.terms) - 1)
        hit = self.terms[at] == found.hashes
        pairs = np.unique(np.stack([found.doc[hit], at[hit]], axis=1), axis=0)  # a term counts once
        doc, term = pairs[:, 0], pairs[:, 1]
        total = lambda x: np.bincount(doc, x, minlength=len(texts))
        z = self.bias + total(self.weights[term])
        for f in self.factors.T:
            z += (total(f[term]) ** 2 - total(f[term] ** 2)) / 2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        out: list[np.ndarray] = []
        for part in chunks(texts):
            w = words(part, of_letters=True)
            cuts = np.searchsorted(w.doc, np.arange(1, len(part)))
            out += [np.unique(x).astype(np.int64) for x in np.split(w.hashes, cuts)]
        yield pd.Series(out, dtype=object)


def _paired_groups(rows: DataFrame) -> list[int]:
    """Groups of terms that tell the label together with another group, but not alone.

    rows: label and groups (distinct numbers below PAIR_GROUPS). Where two groups meet, the share of
    toxic rows must lie beyond that of each by more than chance (a likelihood ratio).
    """
    data = rows.toPandas()
    both, toxic = (np.zeros((PAIR_GROUPS, PAIR_GROUPS), np.float32) for _ in range(2))
    for start in range(0, len(data), 2000):
        part = data[start : start + 2000]
        held = np.zeros((len(part), PAIR_GROUPS), np.float32)
        for row, groups in zip(held, part["groups"]):
            row[groups] = 1
        both += held.T @ held
        held = held[part["label"].to_numpy() > 0]
        toxic += held.T @ held
    share = toxic.diagonal() / np.maximum(both.diagonal(), 1)
    found = set()
    for i in range(PAIR_GROUPS):
        n, t = both[i], toxic[i]
        low, high = np.minimum(share, share[i]) * n, np.maximum(share, share[i]) * n
        near = np.clip(np.clip(t, low, high), 0.5, np.maximum(n - 0.5, 0.5))
        ratio = 2 * (t * np.log(np.maximum(t, 1e-9) / near) + (n - t) * np.log(np.maximum(n - t, 1e-9) / np.maximum(n - near, 0.5)))
        ratio[(n < 5) | (low <= t) & (t <= high)] = 0
        ratio[i] = 0
        if ratio.max() >= LEAST_OF_PAIR:
            found |= {i, int(ratio.argmax())}
    return sorted(found)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
        factors: int = 4, iterations: int = 60) -> ToxicityModel:
    """Learns from labelled texts; rows with a null label are left out.

    Terms are runs of letters in lower case. Those tied to the label beyond chance take part, alone
    or only together with another term: in the rows without any of the former, terms are dealt to
    groups by hash, and all of a group take part that tells the label with another one. Without both
    labels, or without such a term, every score is the share of toxic rows.

    labelled must be of bounded size, such as a labelled_sample.
    """
    spark = labelled.sparkSession
    path = new_work_dir(spark, "toxicity-terms")
    known = labelled.where(F.col(label_col).isNotNull())
    terms = F.pandas_udf(_terms, "array<long>")(F.col(text_col))
    known.select(F.col(label_col).cast("double").alias("label"), terms.alias("terms")).write.parquet(path)
    rows = spark.read.parquet(path)
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    bias = float(np.log((toxic + 0.5) / (n - toxic + 0.5)))
    none = ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), np.zeros((1, 1)), bias)
    if not 0 < toxic < n:
        return none
    counts = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic"))
    share = toxic / n
    expected = F.col("n") * share
    chi = (F.col("toxic") - expected) ** 2 / (expected * (1 - share) * (1 - F.col("n") / n) + 1e-9)
    known = counts.where("n >= 5").select("term", chi.alias("chi"))
    strong = [r.term for r in known.where(F.col("chi") >= LEAST_CHI_SQUARE).orderBy(F.desc("chi"), "term").collect()]
    group = lambda term: F.pmod(term, F.lit(PAIR_GROUPS)).cast("int")
    others = rows.where(~F.arrays_overlap("terms", F.lit(np.array(strong, np.int64)))) if strong else rows
    paired = _paired_groups(others.select("label", F.array_distinct(F.transform("terms", group)).alias("groups")))
    best = list(dict.fromkeys([*strong, *sorted(r.term for r in known.where(group(F.col("term")).isin(paired)).collect())]))
    if not best:
        return none
    names = [str(term) for term in best]
    vectors = CountVectorizerModel.from_vocabulary(names, "terms", "features", binary=True)
    data = vectors.transform(rows.select("label", F.col("terms").cast("array<string>").alias("terms"))).select("label", "features").persist()
    model = FMClassifier(factorSize=factors, maxIter=iterations, stepSize=0.1, regParam=1e-4, initStd=0.05, seed=7).fit(data)
    data.unpersist()
    hashes = np.array(best, np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return ToxicityModel(hashes[order], model.linear.toArray()[order], model.factors.toArray()[order], float(model.intercept))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic; null counts as empty."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([s for part in chunks(texts) for s in model.scores(part)], dtype=float)

    return F.pandas_udf(scores, "double")(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Up to max_rows documents with a toxic label, the same ones on every run."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    # The lowest hashes lie below a bound that follows from the number of rows, so no task sorts all.
    near = F.xxhash64("doc_id") / 2.0**64 + 0.5 <= 2 * max_rows / max(known.count(), 1)
    chosen = known.where(near).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows rows
