"""Finds benchmark items inside documents, however long the document.

An item counts as contained if at least 80 % of its distinct five-word shingles occur in the
document. Items are grouped by size. Each gives the shingles with its lowest hashes, so many of
them that a document without any of these lacks more than 20 % of the item. Documents that hold
one are counted exactly.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import new_work_dir

SHINGLE = 5


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, short: Sequence[int] = ()) -> Column:
    """Hashes of all five-word runs, and of all runs of the lengths in short, which are under five.

    A text with fewer words gives one hash of all of them; without words, or null, none.
    """

    def runs(w: Column, n: int) -> Column:
        some = F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(F.slice(w, i + 1, F.lit(n))))
        return F.when(F.size(w) > n, some).otherwise(F.array().cast("array<long>"))

    def hashes(w: Column) -> Column:
        five = F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))
        own = F.when(F.size(w) >= SHINGLE, five).when(F.size(w) > 0, F.array(F.xxhash64(w)))
        return F.concat(own, *[runs(w, n) for n in short]) if short else own

    # transform over a single element gives the words a name, so that they are split once.
    return F.coalesce(F.transform(F.array(_words(text)), hashes)[0], F.array().cast("array<long>"))


def find_contained(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """One row for each document and item it contains: doc_id, item_id, containment (share of the
    item's shingles). docs needs doc_id and text, items item_id and text. An item of under five
    words is contained where they occur in a row.

    Rows with a null id can't be named in the result and are left out, as are texts without words.
    Repeated document ids count as one document, repeated item ids as one item.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "benchmark-shingles")
    each = items.where("item_id IS NOT NULL").select("item_id", F.explode(shingles(F.col("text"))).alias("shingle"))
    sets = each.groupBy("item_id").agg(F.sort_array(F.collect_set("shingle")).alias("set"))
    # Sizes are grouped by powers of two; the largest of a group sets how many shingles may lack.
    band = F.pow(F.lit(2), F.ceil(F.log2(F.size("set"))))
    sketch = F.slice("set", F.lit(1), F.least(F.size("set"), (F.floor(band * (1 - containment) + 1e-9) + 1).cast("int")))
    sets.select("item_id", F.size("set").alias("size"), "set", sketch.alias("sketch")).write.parquet(path)
    known = spark.read.parquet(path)

    n_words = items.where("item_id IS NOT NULL").select(F.size(_words(F.col("text"))).alias("n"))
    short = sorted(r.n for r in n_words.where(F.col("n").between(1, SHINGLE - 1)).distinct().collect())

    # The written index has a known size: Spark broadcasts it if small and else joins by hash.
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketches = known.select(F.explode("sketch").alias("shingle")).distinct()
    held = rows.select("doc_id", F.explode(shingles(F.col("text"), short)).alias("shingle")).join(sketches, "shingle", "left_semi")
    hits = new_work_dir(spark, "benchmark-candidates")
    held.select("doc_id").distinct().write.parquet(hits)

    candidates = rows.join(spark.read.parquet(hits), "doc_id", "left_semi")
    full = known.select("item_id", "size", F.explode("set").alias("shingle"))
    found = candidates.select("doc_id", F.explode(F.array_distinct(shingles(F.col("text"), short))).alias("shingle")).distinct().join(full, "shingle")
    share = F.count("*") / F.col("size")
    return found.groupBy("doc_id", "item_id", "size").agg(share.alias("containment")).where(F.col("containment") >= containment).drop("size")


def without_contained(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents that contain no item, all columns kept; those with a null id stay."""
    leaks = find_contained(docs, items, containment).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")
