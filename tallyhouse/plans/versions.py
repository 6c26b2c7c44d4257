"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digests(columns: list[str]) -> list[Column]:
    """Halves of two hashes of a row.  They are summed, so each has room for billions of rows.

    A hash passes over NULLs, so it also takes which columns are NULL.
    """
    nulls = [F.col(c).isNull() for c in columns]
    hashes = [F.xxhash64(F.lit(seed), *columns, *nulls) for seed in (1, 2)]
    return [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(0xFFFFFFFF))]


def version_diff(old: DataFrame, new: DataFrame, key: str, parts: int = 1 << 16) -> DataFrame:
    """One row for each ``key`` whose rows, counted with repeats, differ between ``old`` and ``new``.

    ``change`` is added, removed or changed; ``lines_old`` and ``lines_new`` are
    its rows in each version, ``lines_added`` and ``lines_removed`` the copies of
    rows that one version has beyond the other.  NULL equals NULL, as a key too.
    Both versions have the same columns.

    Keys are dealt into ``parts``, and each part's rows are summed up as digests
    where they are read.  Only rows of parts with different digests are shuffled
    and compared, so two versions that hardly differ cost little more than a scan.
    """
    columns = new.columns
    part = F.pmod(F.xxhash64(key), F.lit(parts))

    def tagged(sign: int) -> DataFrame:
        return (new if sign > 0 else old).select(*columns, part.alias("__part"), F.lit(sign).alias("__sign"))

    rows = tagged(1).unionByName(tagged(-1))
    digests = rows.select("__part", "__sign", *[d.alias(f"__d{i}") for i, d in enumerate(_digests(columns))])
    sums = digests.groupBy("__part").agg(F.sum("__sign").alias("n"), *[F.sum(F.col("__sign") * F.col(f"__d{i}")).alias(f"d{i}") for i in range(4)])
    differing = sums.where("n <> 0 OR d0 <> 0 OR d1 <> 0 OR d2 <> 0 OR d3 <> 0").select("__part")

    # At most `parts` numbers are broadcast.
    left = rows.join(F.broadcast(differing), "__part", "left_semi")
    copies = left.groupBy(*columns).agg(F.count_if(F.col("__sign") < 0).alias("o"), F.count_if(F.col("__sign") > 0).alias("n"))
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    keys = copies.groupBy(key).agg(F.sum("o").alias("lines_old"), F.sum("n").alias("lines_new"),
                                   more("n", "o").alias("lines_added"), more("o", "n").alias("lines_removed"))
    change = F.when(F.col("lines_old") == 0, "added").when(F.col("lines_new") == 0, "removed").otherwise("changed")
    return keys.where("lines_added + lines_removed > 0").select(
        key, change.alias("change"), "lines_old", "lines_new", "lines_added", "lines_removed")
