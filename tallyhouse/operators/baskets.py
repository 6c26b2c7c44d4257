"""Market-basket mining on Spark ML's parallel FP-growth.

FP-growth grows frequent itemsets from conditional pattern trees sharded by
item, so it never enumerates the pairs of a basket and scales with the number
of frequent patterns rather than with the square of the basket size.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame, order_col: str, item_col: str) -> DataFrame:
    """One row per order with the sorted set of its distinct items."""
    kept = lines.where(F.col(order_col).isNotNull() & F.col(item_col).isNotNull())
    return (kept.select(order_col, item_col).distinct()
            .groupBy(order_col).agg(F.array_sort(F.collect_list(item_col)).alias("items")))


def frequent_itemsets(basket_df: DataFrame, min_count: int, n: int, partitions: int | None = None) -> DataFrame:
    """Every item set held by at least ``min_count`` of the ``n`` baskets: items (sorted), freq."""
    if n == 0:
        return basket_df.select(F.col("items"), F.lit(0).cast("bigint").alias("freq")).limit(0)
    # FP-growth keeps sets with freq >= ceil(min_support * n); aim half a basket
    # below the threshold so floating-point rounding cannot move it.
    min_support = min(1.0, (min_count - 0.5) / n) if min_count > 0 else 0.0
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(basket_df.select("items"))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def min_count_for_share(share: float, baskets_total: int) -> int:
    """Smallest whole count that is at least ``share`` of ``baskets_total``."""
    return max(1, math.ceil(Fraction(str(share)) * baskets_total))
