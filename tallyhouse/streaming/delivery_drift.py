"""Deliveries whose quantities, prices or amounts differ from all that came before.

Each batch of received lines is stored as a histogram by delivery.  Histograms
add up, so a delivery may come in several batches, and no line is read again.

A delivery is compared with the earlier ones by the chi-square statistic of
their two histograms.  If the delivery were a random part of all lines so far,
the statistic would have a known mean and variance, however rare some values
are.  By Cantelli's inequality it then lies ten standard deviations above the
mean in fewer than one delivery of a hundred, without assumptions about the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse

LAYER = "delivery_drift"
MEASURES = ("sls_quantity", "sls_price", "sls_sales")
HISTOGRAM = "received_at timestamp_ntz, column_name string, bin int, lines bigint"
#: Standard deviations above the mean from which on a delivery has drifted.
LIMIT = 10.0


def _bin(value: Column) -> Column:
    """Two bins for every doubling, on both sides of zero; NULL is a bin of its own."""
    size = F.floor(2 * F.log2(F.greatest(F.abs(value.cast("double")), F.lit(1.0)))) + 1
    return (F.signum(value.cast("double")) * size).cast("int")


def delivery_histograms(lines: DataFrame) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), _bin(F.col(c)).alias("bin")) for c in MEASURES]
    values = lines.select("received_at", F.explode(F.array(*entries)).alias("v")).select("received_at", "v.*")
    return values.groupBy("received_at", "column_name", "bin").agg(F.count(F.lit(1)).alias("lines"))


def drifted_deliveries(histograms: DataFrame) -> DataFrame:
    """received_at, column_name and drifted of every delivery, from its and the earlier histograms.

    The first delivery has nothing to differ from.  Only a delivery's own bins
    are visited: what the statistic and its variance need of all others is kept
    as running totals.
    """
    whole = histograms.groupBy("received_at", "column_name", "bin").agg(F.sum("lines").cast("double").alias("o"))
    earlier = Window.partitionBy("column_name", "bin").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    bins = whole.withColumn("h", F.coalesce(F.sum("o").over(earlier), F.lit(0.0))).withColumn("t", F.col("h") + F.col("o"))
    before = F.when(F.col("h") > 0, 1 / F.greatest("h", F.lit(1.0))).otherwise(0.0)
    deliveries = bins.groupBy("received_at", "column_name").agg(
        F.sum("o").alias("n"), F.sum(F.col("o") * F.col("o") / F.col("t")).alias("s"),
        F.count_if(F.col("h") == 0).alias("new_bins"), F.sum(1 / F.col("t") - before).alias("inverse"))

    # One row a delivery and column, whatever the number of lines.
    so_far = Window.partitionBy("column_name").orderBy("received_at").rowsBetween(Window.unboundedPreceding, 0)
    d = deliveries.select("received_at", "column_name", "n", "s", F.sum("n").over(so_far).alias("all"),
                          F.sum("new_bins").over(so_far).alias("k"), F.sum("inverse").over(so_far).alias("u"))
    n, k, u = F.col("n"), F.col("k"), F.col("u")
    m = F.greatest("all", F.lit(4.0))  # fewer lines decide nothing
    rest = F.greatest(m - n, F.lit(1.0))
    statistic = m * m / (n * rest) * (F.col("s") - n * n / m)
    mean = m / (m - 1) * (k - 1)
    v1, u1 = (m - 2) / (m - 1), (m * (1 / n + 1 / rest) - 4) / (m - 2)
    v2, u2 = (k - 1) * (m - k) / (m - 1), (m * u - k * k) / (m - 2)
    variance = 2 * m / (m - 3) * (v1 - u1) * (v2 - u2) + m * m / (m - 1) * u1 * u2
    far = statistic - mean > LIMIT * F.sqrt(F.greatest(variance, F.lit(0.0)))
    decided = (F.col("all") >= 4) & (F.col("all") > n) & (k > 1)
    return d.select("received_at", "column_name", (decided & far).alias("drifted"))


def post_delivery(lines: DataFrame, warehouse: Warehouse, batch: str) -> None:
    """Store the histograms of a batch of received lines; posting it again replaces them."""
    warehouse.append(LAYER, "histograms", delivery_histograms(lines), batch)


def read_drift(warehouse: Warehouse) -> DataFrame:
    return drifted_deliveries(warehouse.read_appended(LAYER, "histograms", HISTOGRAM))
