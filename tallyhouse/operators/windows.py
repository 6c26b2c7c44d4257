"""Window operators: newest row per key, validity ranges, gap-free numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir, shared_dir


def latest_per_key(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (a full tie-breaking order).

    Written as ``row_number() == 1`` so the optimizer plans a partial top-1
    (``WindowGroupLimit``) before the shuffle: a key holding a third of all
    rows sends at most one row per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def close_validity(df: DataFrame, key: Column, order: Sequence[Column], start: str, end_name: str) -> DataFrame:
    """End each version the day before the next version of its key starts.

    ``order`` must begin with ``start`` ascending, NULLs first.  The last
    version of a key keeps a NULL end date (still current); NULL keys form one
    group, as in an SQL window.  A key's versions are cut by the month they
    start in, so that one with very many of them is sorted by many tasks: each
    version looks for the next one in its month, and the last of a month takes
    the first start of the key's next month.
    """
    keyed = df.withColumns({"__vkey": key, "__month": F.trunc(start, "month")})
    months = keyed.groupBy("__vkey", "__month").agg(F.min(start).alias("__first"))
    by_key = Window.partitionBy("__vkey").orderBy(F.col("__month").asc_nulls_first())
    following = months.select(F.col("__vkey").alias("__k"), F.col("__month").alias("__m"),
                              F.lead("__first").over(by_key).alias("__later"))
    within = F.lead(F.struct(start)).over(Window.partitionBy("__vkey", "__month").orderBy(*order))
    ranged = keyed.withColumn("__next", within).join(
        following, F.col("__vkey").eqNullSafe(F.col("__k")) & F.col("__month").eqNullSafe(F.col("__m")))
    # The struct tells a next version without a start date from no next version.
    next_start = F.when(F.col("__next").isNotNull(), F.col("__next")[start]).otherwise(F.col("__later"))
    return (ranged.withColumn(end_name, F.date_sub(next_start, 1))
            .drop("__vkey", "__month", "__next", "__k", "__m", "__later"))


def surrogate_key(df: DataFrame, order: Sequence[Column], name: str,
                  partitions: int | None = None) -> DataFrame:
    """Number all rows 1 to N in ``order``, without a single-partition window.

    ``row_number()`` over an unpartitioned window sends the whole table to one
    task.  Instead the rows are range-partitioned and sorted on ``order``,
    tagged with their partition and position, and stored once as a table in
    the shared folder (so the range bounds are sampled only once and every
    later read sees the same numbering).  Per-partition row counts - one row
    per partition, a proven small size - become running offsets applied as
    literals.  The result equals ``row_number()`` over the global order
    whenever ``order`` is total; rows equal in every ordered column are
    interchangeable.
    """
    return global_row_number(df, order, name, partitions=partitions)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, total_name: str | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Row numbers 1 to N in ``order`` (see :func:`surrogate_key`), first column.

    With ``total_name``, N itself is added as a last column, taken from the
    same small per-partition count table (no extra pass over the rows).
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = df.columns
    # Without an explicit count, adaptive execution sizes the range partitions
    # from the data; it only merges adjacent ranges, so their order holds.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = ranged.select(F.spark_partition_id().alias("__pid"),
                           F.monotonically_increasing_id().alias("__pos"), *cols)
    # Stored as a table in the shared folder (not a checkpoint) so that later
    # joins see its real size: Spark broadcasts a small dimension by its own
    # size check and sort-merges a large one.
    path = new_work_dir(spark, "numbered")
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    # One row per partition (at most the configured shuffle partitions, which
    # adaptive execution only merges; a bound set by configuration, not data): the
    # running offsets are computed on the driver and applied as literals, so
    # the numbering itself is a plain projection over the stored rows.
    counts = sorted(stored.groupBy("__pid").agg(F.count(F.lit(1)).alias("n"), F.min("__pos").alias("first"))
                    .collect())
    width = max((r["__pid"] for r in counts), default=-1) + 1
    offsets, firsts, running = [0] * width, [0] * width, 0
    for r in counts:
        offsets[r["__pid"]], firsts[r["__pid"]] = running, r["first"]
        running += r["n"]
    slot = F.col("__pid") + 1

    def pick(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), slot) if values else F.lit(0)

    number = (pick(offsets) + F.col("__pos") - pick(firsts) + 1).cast("bigint").alias(name)
    out = [number, *cols]
    if total_name:
        out.append(F.lit(running).cast("bigint").alias(total_name))
    return stored.select(*out)


def ntile_from_row_number(row_number: Column, total: Column, buckets: int) -> Column:
    """``ntile(buckets)`` from a 1-based row number and the row count.

    Consecutive groups whose sizes differ by at most one, larger groups first.
    """
    q = F.floor(total / buckets)
    rem = total - q * buckets
    big = (q + 1) * rem
    in_big = row_number <= big
    return F.when(in_big, F.floor((row_number - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((row_number - 1 - big) / q) + 1).cast("int")
