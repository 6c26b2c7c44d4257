"""Sales attributed to the product version valid on their order date.

The fact always takes a product's current version.  This view instead joins
each sale to the version whose validity range holds its order date: an
equi-join on the product number (``match_key``) with the range as a join
condition.  A number has few versions, so each sale meets a handful of
candidates and keeps at most one per version chain; the optimizer broadcasts
the product versions when they are small and sort-merges them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import match_key
from .gold import with_silver
from .silver import Silver


def sales_by_product_version(silver: Silver) -> DataFrame:
    """One row per silver sale (and per matching version): the version in force.

    Sales without an order date, or whose date falls in no version's range,
    keep NULL version columns.  ``is_current`` tells whether that version is
    the one the fact uses.
    """
    s = silver.sales
    v = silver.products.select(F.col("prd_id").alias("version_id"), F.col("prd_key").alias("__pn"),
                               F.col("prd_start_dt").alias("version_start"),
                               F.col("prd_end_dt").alias("version_end"), F.col("prd_cost").alias("version_cost"))
    in_range = (s["sls_order_dt"] >= v["version_start"]) & (
        v["version_end"].isNull() | (s["sls_order_dt"] <= v["version_end"]))
    joined = s.join(v, (match_key(s["sls_prd_key"]) == match_key(v["__pn"])) & in_range, "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        "version_id", "version_start", "version_end", "version_cost",
        F.when(F.col("version_start").isNotNull(), F.col("version_end").isNull()).alias("is_current"))


SALES_BY_PRODUCT_VERSION_SQL = with_silver("""
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       s.sls_sales AS sales_amount, p.prd_id AS version_id, p.prd_start_dt AS version_start,
       p.prd_end_dt AS version_end, p.prd_cost AS version_cost,
       CASE WHEN p.prd_start_dt IS NOT NULL THEN p.prd_end_dt IS NULL END AS is_current
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
 AND s.sls_order_dt >= p.prd_start_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)""")
