"""Which products sell together: frequent itemsets and pair rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import baskets as B
from ..session import shared_dir
from .silver import Silver


def _order_baskets(silver: Silver) -> tuple[DataFrame, int]:
    """Order baskets, stored once in the shared folder (FP-growth reads its
    input several times), and their number."""
    shared_dir(silver.sales.sparkSession)
    b = B.baskets(silver.sales, "sls_ord_num", "sls_prd_key").checkpoint(eager=True)
    return b, b.count()


def frequent_itemsets(silver: Silver, min_support: float = 0.001) -> DataFrame:
    """Product sets in at least ``min_support`` of all order baskets, any size."""
    b, n = _order_baskets(silver)
    sets = B.frequent_itemsets(b, B.min_count_for_share(min_support, n), n)
    return sets.select("items", F.size("items").cast("int").alias("size"), F.col("freq").alias("orders"),
                       (F.col("freq") / F.lit(n)).alias("support"))


def market_basket_pairs(silver: Silver, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    support = together / N, confidence = together / orders holding product_a,
    lift = confidence / (orders holding product_b / N).  Products in fewer
    than ``min_orders`` orders cannot be in such a pair and leave first.  The
    rest pair up within their order, which holds each product once, and are
    counted with partial aggregation.
    """
    b, n = _order_baskets(silver)
    lines = b.withColumn("basket", F.monotonically_increasing_id()).select("basket", F.explode("items").alias("item"))
    singles = lines.groupBy("item").agg(F.count(F.lit(1)).alias("n_item")).where(F.col("n_item") >= min_orders)
    kept = F.array_sort(F.collect_list("item"))
    baskets = lines.join(singles, "item", "left_semi").groupBy("basket").agg(kept.alias("items"))
    first = baskets.select(F.posexplode("items").alias("at", "product_a"), "items")
    pairs = first.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    pairs = pairs.where(F.col("orders_together") >= min_orders)
    singles = singles.select("item", "n_item")
    a = singles.select(F.col("item").alias("product_a"), F.col("n_item").alias("n_a"))
    bb = singles.select(F.col("item").alias("product_b"), F.col("n_item").alias("n_b"))
    joined = pairs.join(a, "product_a").join(bb, "product_b")
    support = F.col("orders_together") / F.lit(n)
    confidence = F.col("orders_together") / F.col("n_a")
    return joined.select(
        "product_a", "product_b", "orders_together", support.alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("n_b") / F.lit(n))).alias("lift"))


def _mk_sql() -> str:
    return """
WITH b AS (SELECT DISTINCT sls_ord_num, sls_prd_key FROM silver_sales
           WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
     n AS (SELECT count(DISTINCT sls_ord_num) AS n FROM b),
     single AS (SELECT sls_prd_key AS item, count(*) AS c FROM b GROUP BY 1),
     pair AS (SELECT x.sls_prd_key AS product_a, y.sls_prd_key AS product_b, count(*) AS together
              FROM b x JOIN b y ON x.sls_ord_num = y.sls_ord_num AND x.sls_prd_key < y.sls_prd_key
              GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.together AS orders_together, p.together / n.n AS support,
       p.together / sa.c AS confidence, (p.together / sa.c) / (sb.c / n.n) AS lift
FROM pair p, n, single sa, single sb WHERE sa.item = p.product_a AND sb.item = p.product_b"""


#: Reference SQL (DuckDB, over the silver CTEs) for the pair rules.  It pairs
#: items within each order, which suits small test data only.
MARKET_BASKET_PAIRS_BODY = _mk_sql()
