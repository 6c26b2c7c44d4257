"""Approximate measures that stay cheap at any scale.

* Distinct customers per month: HyperLogLog++ sketches (``approx_count_distinct``),
  merged map-side, so memory per group is fixed whatever the customer count.
* Order-value percentiles: ``percentile_approx`` (a mergeable quantile sketch).
* Heavy products: a sample finds the candidate heavy hitters, and one exact
  count restricted to those few candidates gives their line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .silver import Silver

#: Relative standard deviation of the distinct-count sketch (1% keeps every
#: estimate well inside a 5% error band).
DISTINCT_RSD = 0.01
#: Accuracy of the percentile sketch: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000


def distinct_customers_monthly_approx(silver: Silver) -> DataFrame:
    s = silver.sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return s.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.approx_count_distinct("sls_cust_id", DISTINCT_RSD).cast("double").alias("approx_customers"))


def order_value_percentiles_approx(silver: Silver) -> DataFrame:
    s = silver.sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_order_dt").isNotNull())
    orders = s.groupBy("sls_ord_num").agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("value"),
        F.year(F.min("sls_order_dt")).cast("int").alias("order_year"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    per_year = orders.groupBy("order_year").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
    return per_year.select("order_year", "orders", *[F.col("__q")[i].cast("bigint").alias(n)
                                                     for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_products_approx(bronze: dict[str, DataFrame], report_share: float = 0.01) -> DataFrame:
    """Product numbers holding at least ``report_share`` of all sales lines.

    One count per product number over all lines, aggregated partially before
    the shuffle, so the counts are exact.
    """
    lines = bronze["crm_sales_details"].select("sls_prd_key")
    counts = lines.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").agg(
        F.count(F.lit(1)).alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= report_share * lines.count())
