"""How revenue and its timing change on the way from delivered sales lines to the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cleanse as C
from .gold import Gold, with_gold
from .reports import month_index


def _step(name: str, amount: Column, lines: int = 1, when: Column | None = None) -> Column:
    entry = F.struct(F.lit(name).alias("step"), F.lit(lines).alias("lines"), amount.cast("bigint").alias("amount"))
    return entry if when is None else F.when(when, entry)


def _postings(df: DataFrame, *steps: Column) -> DataFrame:
    return df.select("order_year", F.explode(F.array(*steps)).alias("p")).where(F.col("p").isNotNull()).select("order_year", "p.*")


def revenue_reconciliation(gold: Gold) -> DataFrame:
    """Per order year, the revenue delivered, what each cause changes, and the revenue published.

    ``missing``, ``not_positive`` and ``mismatch`` are repairs of the delivered
    amount; ``multiplied`` is what repeated dimension rows add.  These and
    ``delivered`` add up to ``published``.  ``no_product`` and ``no_customer``
    are the published part without that dimension.  Every line posts its
    amounts to the steps it belongs to, so one aggregation gives all of them.
    """
    raw, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    lines = gold.silver.bronze["crm_sales_details"].select(
        F.year(C.parse_int_date("sls_order_dt")).alias("order_year"), raw.alias("raw"),
        C.repair_sales(raw, q, p).alias("repaired"))
    before, after = F.coalesce("raw", F.lit(0)).cast("bigint"), F.coalesce("repaired", F.lit(0)).cast("bigint")
    delivered = _postings(
        lines, _step("delivered", before), _step("multiplied", -after, -1),
        _step("missing", after - before, when=F.col("raw").isNull()),
        _step("not_positive", after - before, when=F.col("raw") <= 0),
        _step("mismatch", after - before, when=(F.col("raw") > 0) & ~F.col("raw").eqNullSafe(F.col("repaired"))))
    amount = F.coalesce("sales_amount", F.lit(0))
    published = _postings(
        gold.sales_rows.withColumn("order_year", F.year("order_date")),
        _step("published", amount), _step("multiplied", amount),
        _step("no_product", amount, when=F.col("prod_product_number").isNull()),
        _step("no_customer", amount, when=F.col("cust_customer_id").isNull()))
    totals = delivered.unionByName(published).groupBy("order_year", "step").agg(
        F.sum("lines").cast("bigint").alias("order_lines"), F.sum("amount").cast("bigint").alias("amount"))
    return totals.where(F.col("order_lines") > 0)


def late_arrival_profile(arrivals: DataFrame) -> DataFrame:
    """Lines and order days of every delivery by delay in months: what a stream's state has to hold.

    0 means received in the order's month, a negative delay an order dated
    ahead, NULL a line without a usable order date.
    """
    order_date = C.parse_int_date("sls_order_dt")
    late = (month_index(F.col("received_at")) - month_index(order_date)).cast("int")
    return arrivals.groupBy("received_at", late.alias("months_late")).agg(
        F.count(F.lit(1)).alias("order_lines"), F.count_distinct(order_date).alias("order_days"))


# Reference SQL (DuckDB).

REVENUE_RECONCILIATION_SQL = with_gold("""
WITH lines AS (
  SELECT year(try_strptime(CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(sls_order_dt AS VARCHAR) END, '%Y%m%d')) AS y,
         sls_sales AS r,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
              THEN TRY_CAST(CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS INT) ELSE sls_sales END AS v
  FROM crm_sales_details),
before AS (SELECT y, count(*) AS n, sum(coalesce(v, 0)) AS v FROM lines GROUP BY y),
after AS (SELECT year(order_date) AS y, count(*) AS n, sum(coalesce(sales_amount, 0)) AS v FROM fact_sales GROUP BY 1),
steps AS (
  SELECT y, 'delivered' AS step, count(*) AS n, sum(coalesce(r, 0)) AS a FROM lines GROUP BY y
  UNION ALL SELECT y, 'missing', count(*), sum(coalesce(v, 0)) FROM lines WHERE r IS NULL GROUP BY y
  UNION ALL SELECT y, 'not_positive', count(*), sum(coalesce(v, 0) - r) FROM lines WHERE r <= 0 GROUP BY y
  UNION ALL SELECT y, 'mismatch', count(*), sum(coalesce(v, 0) - r) FROM lines WHERE r > 0 AND v IS DISTINCT FROM r GROUP BY y
  UNION ALL SELECT a.y, 'multiplied', a.n - b.n, a.v - b.v FROM after a JOIN before b ON a.y IS NOT DISTINCT FROM b.y
  UNION ALL SELECT y, 'published', n, v FROM after
  UNION ALL SELECT year(order_date), 'no_product', count(*), sum(coalesce(sales_amount, 0)) FROM fact_sales
            WHERE product_key IS NULL GROUP BY 1
  UNION ALL SELECT year(order_date), 'no_customer', count(*), sum(coalesce(sales_amount, 0)) FROM fact_sales
            WHERE customer_key IS NULL GROUP BY 1)
SELECT CAST(y AS INT) AS order_year, step, CAST(n AS BIGINT) AS order_lines, CAST(a AS BIGINT) AS amount
FROM steps WHERE n > 0""")

LATE_ARRIVAL_PROFILE_SQL = """
WITH lines AS (
  SELECT received_at, try_strptime(CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                                        THEN CAST(sls_order_dt AS VARCHAR) END, '%Y%m%d') AS d
  FROM sales_arrivals)
SELECT received_at, CAST(12 * (year(received_at) - year(d)) + month(received_at) - month(d) AS INT) AS months_late,
       count(*) AS order_lines, count(DISTINCT d) AS order_days
FROM lines GROUP BY 1, 2"""
