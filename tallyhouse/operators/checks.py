"""Generic data-quality checks.  Each returns the offending rows as a DataFrame.

All are filters, partial aggregations or distincts: they scale with the data
and never collect rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_negative_number, is_padded, match_key
from ..session import new_work_dir


def key_violations(df: DataFrame, key: str, include_null: bool = True,
                   count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row, plus the NULL key group if asked."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if include_null:
        cond = cond | F.col(key).isNull()
    return counted.where(cond)


def text_key_violations(df: DataFrame, key: str, count_name: str = "duplicate_count") -> DataFrame:
    """Text keys held by more than one row, compared by ``match_key``.

    NULL keys are not reported.  Each group shows its smallest spelling.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(match_key(key).alias("__k"))
            .agg(F.min(key).alias(key), F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1)
            .select(key, count_name))


def untrimmed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` has a leading or trailing space (NULL never flags)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(is_padded(c), F.lit(False))
    return df.where(cond)


def value_domain(df: DataFrame, col: str) -> DataFrame:
    """One row per value group, case and trailing spaces ignored; NULL is a group.

    Each group shows its smallest spelling in binary order.
    """
    return df.groupBy(match_key(col).alias("__k")).agg(F.min(col).alias(col)).select(col)


def is_out_of_order(pairs: Sequence[tuple[str, str]]) -> Column:
    """Whether any ``earlier`` column is later than its ``later`` column; NULL is neither."""
    cond = F.lit(False)
    for earlier, later in pairs:
        cond = cond | F.coalesce(F.col(earlier) > F.col(later), F.lit(False))
    return cond


def dates_out_of_order(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where any ``earlier`` column is later than its ``later`` column."""
    return df.where(is_out_of_order(pairs))


def invalid_int_dates(df: DataFrame, col: str, low: int, high: int) -> DataFrame:
    """Integer dates outside ``[low, high]``; 0 is shown as NULL, NULL passes."""
    c = F.col(col)
    return df.where((c < low) | (c > high)).select(F.nullif(c, F.lit(0)).alias(col))


def has_bad_measures(total: str, qty: str, price: str) -> Column:
    """Whether one is missing or not positive, or total differs from quantity times price."""
    t, q, p = F.col(total), F.col(qty), F.col(price)
    bad = (t.isNull() | q.isNull() | p.isNull() | (t <= 0) | (q <= 0) | (p <= 0)
           | (t.cast("bigint") != q.cast("bigint") * p.cast("bigint")))
    return F.coalesce(bad, F.lit(False))


def measure_violations(df: DataFrame, total: str, qty: str, price: str) -> DataFrame:
    """Distinct (total, quantity, price) triples that are missing, not positive,
    or where total differs from quantity times price; sorted, NULLs first."""
    t, q, p = F.col(total), F.col(qty), F.col(price)
    return (df.where(has_bad_measures(total, qty, price)).select(total, qty, price).distinct()
            .orderBy(t.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first()))


def negative_or_null_text_number(df: DataFrame, col: str) -> DataFrame:
    """Rows whose numeric text is NULL or below zero; non-numbers do not flag."""
    return df.where(F.col(col).isNull() | is_negative_number(col)).select(col)


def exact_duplicates(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once (NULLs equal), with their count.

    Rows are counted by a hash first, which needs little memory for each.  Only
    rows whose hash repeats are then compared in full.
    """
    spark = df.sparkSession
    code = F.xxhash64(*df.columns)
    path = new_work_dir(spark, "repeated-hashes")
    df.groupBy(code.alias("__hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash").write.parquet(path)
    candidates = df.withColumn("__hash", code).join(spark.read.parquet(path), "__hash", "left_semi")
    return candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
