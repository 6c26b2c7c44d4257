"""Business reports over the gold star: customers, products and sales trends.

Every report aggregates the fact before it meets a dimension wherever the
measure allows, so joins see one row per key instead of one per sale; sums and
counts are partially aggregated map-side, so a customer or product holding a
large share of all lines never lands in a single task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_number, is_number_below
from ..operators.windows import global_row_number, ntile_from_row_number
from .gold import Gold, with_gold


def month_index(d: Column) -> Column:
    """Months since year 0: ``12 * year + month``."""
    return F.year(d) * 12 + F.month(d)


def whole_years(born: Column, on: Column) -> Column:
    """Completed years from ``born`` to ``on``."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def _run_date(gold: Gold) -> Column:
    return F.lit(gold.silver.as_of.date())


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def customer_spend_segments(gold: Gold, vip_spend: int = 5000, min_months: int = 12) -> DataFrame:
    f = gold.sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per = f.groupBy("customer_key").agg(
        _sum0("sales_amount").alias("spend"),
        (F.max(month_index(F.col("order_date"))) - F.min(month_index(F.col("order_date")))).alias("lifespan"))
    seg = (F.when((F.col("lifespan") >= min_months) & (F.col("spend") > vip_spend), "VIP")
           .when(F.col("lifespan") >= min_months, "Regular").otherwise("New"))
    return per.groupBy(seg.alias("segment")).agg(F.count(F.lit(1)).alias("total_customers"))


def _top(per_key: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` first rows by revenue descending, key ascending, numbered 1 to n.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps its
    best n), so only n rows per partition reach the final task.
    """
    top = per_key.orderBy(F.col("revenue").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col(key).asc())
    return top.withColumn("rank_no", F.row_number().over(w).cast("int"))


def top_products_by_revenue(gold: Gold, n: int = 5) -> DataFrame:
    per = (gold.sales.where(F.col("product_key").isNotNull())
           .groupBy("product_key").agg(_sum0("sales_amount").alias("revenue")))
    per = per.join(gold.products.select("product_key", "product_name"), "product_key")
    return _top(per, "product_key", n).select("rank_no", "product_key", "product_name", "revenue")


def top_customers_by_revenue(gold: Gold, n: int = 10) -> DataFrame:
    per = (gold.sales.where(F.col("customer_key").isNotNull())
           .groupBy("customer_key").agg(_sum0("sales_amount").alias("revenue")))
    top = _top(per, "customer_key", n)
    dim = gold.customers.select("customer_key", "customer_number")
    return top.join(dim, "customer_key", "left").select("rank_no", "customer_key", "customer_number", "revenue")


def _lifetime(f: DataFrame, key: str, first: str, last: str, extra: list[Column]) -> DataFrame:
    return f.groupBy(key).agg(
        F.count_distinct("order_number").alias("total_orders"),
        _sum0("sales_amount").alias("total_sales"),
        _sum0("quantity").alias("total_quantity"),
        *extra,
        F.min("order_date").alias(first),
        F.max("order_date").alias(last))


def _averages(df: DataFrame, d: Column, first: str, last: str, per_order: str, per_month: str) -> DataFrame:
    life = (month_index(F.col(last)) - month_index(F.col(first))).cast("int")
    return (df.withColumn("lifespan_months", life)
            .withColumn("recency_months", (month_index(d) - month_index(F.col(last))).cast("int"))
            .withColumn(per_order, F.try_divide(F.col("total_sales").cast("double"), F.col("total_orders")))
            .withColumn(per_month, F.when(F.col("lifespan_months") == 0, F.col("total_sales").cast("double"))
                        .otherwise(F.col("total_sales") / F.col("lifespan_months"))))


def customer_report(gold: Gold) -> DataFrame:
    d = _run_date(gold)
    f = gold.sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per = _lifetime(f, "customer_key", "first_order_date", "last_order_date",
                    [F.count_distinct("product_key").alias("total_products")])
    c = gold.customers.select(
        "customer_key", "customer_number",
        F.concat(F.col("customer_firstname"), F.lit(" "), F.col("customer_lastname")).alias("customer_name"),
        whole_years(F.col("birthdate"), d).alias("age"))
    out = _averages(per.join(c, "customer_key", "left"), d, "first_order_date", "last_order_date",
                    "avg_order_value", "avg_monthly_spend")
    return out.select("customer_key", "customer_number", "customer_name", "age", "total_orders", "total_sales",
                      "total_quantity", "total_products", "first_order_date", "last_order_date",
                      "lifespan_months", "recency_months", "avg_order_value", "avg_monthly_spend")


def product_report(gold: Gold) -> DataFrame:
    d = _run_date(gold)
    f = gold.sales.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    per = _lifetime(f, "product_key", "first_sale_date", "last_sale_date",
                    [F.count_distinct("customer_key").alias("total_customers")])
    p = gold.products.select("product_key", "product_name", "category", "sub_category", "cost")
    out = _averages(per.join(p, "product_key"), d, "first_sale_date", "last_sale_date",
                    "avg_order_revenue", "avg_monthly_revenue")
    return out.select("product_key", "product_name", "category", "sub_category", "cost", "total_orders",
                      "total_customers", "total_sales", "total_quantity", "first_sale_date", "last_sale_date",
                      "lifespan_months", "recency_months", "avg_order_revenue", "avg_monthly_revenue")


def sales_by_country(gold: Gold) -> DataFrame:
    f = gold.sales.where(F.col("customer_key").isNotNull())
    joined = f.join(gold.customers.select("customer_key", "country"), "customer_key")
    return joined.groupBy("country").agg(
        _sum0("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count(F.lit(1)).alias("order_lines"))


def customers_by_country_gender(gold: Gold) -> DataFrame:
    return (gold.customer_rows.groupBy("country", F.col("new_gen").alias("gender"))
            .agg(F.count(F.lit(1)).alias("customers")))


def business_measures_summary(gold: Gold) -> DataFrame:
    """One row of headline measures, from one aggregation over a tagged union.

    The fact and both dimensions are stacked with a source tag, so fact
    measures and dimension row counts come out of a single aggregate (no join).
    """
    fact = gold.sales.select(F.lit("f").alias("__src"), "order_number", "customer_key", "sales_amount",
                             "quantity", "price")
    dims = [gold.products.select(F.lit("p").alias("__src")), gold.customers.select(F.lit("c").alias("__src"))]
    stacked = fact
    for d in dims:
        stacked = stacked.unionByName(d, allowMissingColumns=True)
    src = F.col("__src")
    return stacked.agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.avg("price").alias("avg_price"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_if(src == "f").alias("order_lines"),
        F.count_if(src == "p").alias("total_products"),
        F.count_if(src == "c").alias("total_customers"),
        F.count_distinct("customer_key").alias("buying_customers"))


AGE_GROUPS = ((20, "Under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"))


def customer_age_groups(gold: Gold) -> DataFrame:
    age = whole_years(F.col("birthdate"), _run_date(gold))
    group = F.when(F.col("birthdate").isNull(), "Unknown")
    for bound, label in AGE_GROUPS:
        group = group.when(age < bound, label)
    group = group.otherwise("50 and above")
    return gold.customer_rows.groupBy(group.alias("age_group")).agg(F.count(F.lit(1)).alias("customers"))


def repeat_purchase_cohorts(gold: Gold) -> DataFrame:
    """Active customers per (first-purchase month, months since).

    The fact is first reduced to distinct (customer, month) pairs - a partial
    aggregation that collapses even the busiest customer to one row per month -
    and only that small set is windowed per customer.
    """
    f = gold.sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    months = f.select("customer_key", F.trunc("order_date", "month").alias("m")).distinct()
    w = Window.partitionBy("customer_key")
    cohorts = months.withColumn("cohort_month", F.min("m").over(w))
    offsets = cohorts.withColumn("month_offset", (month_index(F.col("m")) - month_index(F.col("cohort_month"))).cast("int"))
    counted = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size)


def rfm_scores(gold: Gold) -> DataFrame:
    """Recency, frequency and monetary quintiles of every buying customer.

    Each score numbers all customers in its order with a distributed global
    row number, then derives ``ntile(5)`` from the number and the count.
    """
    d = _run_date(gold)
    f = gold.sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per = f.groupBy("customer_key").agg(
        F.datediff(d, F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        _sum0("sales_amount").alias("monetary"))
    key = F.col("customer_key").asc()
    scored = per
    for score, order in (("r_score", F.col("recency_days").desc_nulls_last()),
                         ("f_score", F.col("frequency").asc()),
                         ("m_score", F.col("monetary").asc())):
        numbered = global_row_number(scored, [order, key], "__rn", total_name="__n")
        scored = numbered.withColumn(score, ntile_from_row_number(F.col("__rn"), F.col("__n"), 5)).drop("__rn", "__n")
    return scored.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


COST_RANGES = ((100, "Below 100"), (500, "100-499"), (1000, "500-999"))


def product_cost_segments(gold: Gold) -> DataFrame:
    rng = F.when(~F.coalesce(is_number("cost"), F.lit(False)), "Unknown")
    for bound, label in COST_RANGES:
        rng = rng.when(is_number_below("cost", bound), label)
    rng = rng.otherwise("1000 and above")
    return gold.product_rows.groupBy(rng.alias("cost_range")).agg(F.count(F.lit(1)).alias("total_products"))


def _trend(gold: Gold, period: Column, name: str) -> DataFrame:
    f = gold.sales.where(F.col("order_date").isNotNull())
    return f.groupBy(period.alias(name)).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.count(F.lit(1)).alias("order_lines"))


def sales_trend_monthly(gold: Gold) -> DataFrame:
    return _trend(gold, F.trunc("order_date", "month"), "order_month")


def sales_trend_yearly(gold: Gold) -> DataFrame:
    return _trend(gold, F.year("order_date").cast("int"), "order_year")


def _monthly(gold: Gold, *aggs: Column) -> DataFrame:
    f = gold.sales_rows.where(F.col("order_date").isNotNull())
    return f.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(*aggs)


def running_total_sales(gold: Gold) -> DataFrame:
    """Monthly revenue and its running total.

    The running window spans the monthly table (one row per month present),
    whose size is bounded by the calendar, not by the number of sales.
    """
    monthly = _monthly(gold, F.sum("sales_amount").cast("bigint").alias("total_sales"))
    w = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_total", F.sum("total_sales").over(w).cast("bigint"))


def moving_average_price(gold: Gold) -> DataFrame:
    monthly = _monthly(gold, F.avg("price").alias("avg_price"))
    w = Window.orderBy("order_month").rowsBetween(-2, Window.currentRow)
    return monthly.withColumn("moving_avg_price", F.avg("avg_price").over(w))


def product_yearly_performance(gold: Gold) -> DataFrame:
    f = gold.sales.where(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
    yearly = (f.groupBy(F.year("order_date").cast("int").alias("order_year"), "product_key")
              .agg(_sum0("sales_amount").alias("current_sales")))
    yearly = yearly.join(gold.products.select("product_key", "product_name"), "product_key")
    per_product = Window.partitionBy("product_key")
    by_year = per_product.orderBy("order_year")
    prev = F.when(F.lag("order_year").over(by_year) == F.col("order_year") - 1,
                  F.lag("current_sales").over(by_year))
    return (yearly.withColumn("avg_sales", F.avg("current_sales").over(per_product))
            .withColumn("diff_avg", F.col("current_sales") - F.col("avg_sales"))
            .withColumn("prev_sales", prev.cast("bigint"))
            .withColumn("diff_prev", (F.col("current_sales") - F.col("prev_sales")).cast("bigint"))
            .select("order_year", "product_key", "product_name", "current_sales", "avg_sales", "diff_avg",
                    "prev_sales", "diff_prev"))


def _with_category(gold: Gold) -> DataFrame:
    return (gold.sales_rows.where(F.col("prod_product_number").isNotNull())
            .withColumn("category", F.col("prod_category")))


def category_share_of_sales(gold: Gold) -> DataFrame:
    per = _with_category(gold).groupBy("category").agg(_sum0("sales_amount").alias("total_sales"))
    # One row per category: the whole-table window is tiny.
    total = F.sum("total_sales").over(Window.partitionBy(F.lit(1)))
    return per.withColumn("share_pct", F.when(total != 0, 100.0 * F.col("total_sales") / total))


def sales_rollup_category_year(gold: Gold) -> DataFrame:
    """Category-by-year revenue with category subtotals and a grand total.

    ``rollup`` with ``grouping_id`` labels each level, so NULL categories and
    years stay ordinary values.
    """
    df = _with_category(gold).withColumn("order_year", F.year("order_date").cast("int"))
    rolled = df.rollup("category", "order_year").agg(
        _sum0("sales_amount").alias("total_sales"), F.count(F.lit(1)).alias("order_lines"),
        F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, "category_year").when(F.col("__g") == 1, "category").otherwise("all")
    return rolled.select(level.alias("level"), "category", "order_year", "total_sales", "order_lines")


def shipping_lead_time(gold: Gold) -> DataFrame:
    f = gold.sales_rows.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    late = F.col("due_date").isNotNull() & (F.col("due_date") < F.col("shipping_date"))
    return f.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.avg(F.datediff("shipping_date", "order_date")).alias("avg_days_to_ship"),
        F.count_if(late).alias("late_lines"))


def late_shipments(gold: Gold) -> DataFrame:
    f = gold.sales.where(F.col("shipping_date") > F.col("due_date"))
    return f.select("order_number", "product_key", "customer_key", "shipping_date", "due_date",
                    F.datediff("shipping_date", "due_date").cast("int").alias("days_late"))


def order_size_distribution(gold: Gold) -> DataFrame:
    per_order = (gold.sales_rows.where(F.col("order_number").isNotNull())
                 .groupBy("order_number").agg(F.count(F.lit(1)).alias("lines_per_order")))
    return per_order.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


def category_margin_monthly(gold: Gold) -> DataFrame:
    """Revenue less product cost per order month and category.

    A sale takes the cost of the current product version.  Sales without an
    amount, a quantity or a cost above zero have no margin; their revenue is
    reported apart, so a month's margin is never overstated by missing costs.
    """
    cost = F.when(is_number("prod_cost"), F.trim("prod_cost").try_cast("double"))
    costed = F.coalesce(F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull() & (cost > 0), F.lit(False))
    f = _with_category(gold).where(F.col("order_date").isNotNull())
    out = f.groupBy(F.trunc("order_date", "month").alias("order_month"), "category").agg(
        F.coalesce(F.sum(F.when(costed, F.col("sales_amount"))), F.lit(0)).cast("bigint").alias("costed_sales"),
        F.coalesce(F.sum(F.when(~costed, F.col("sales_amount"))), F.lit(0)).cast("bigint").alias("uncosted_sales"),
        F.coalesce(F.sum(F.when(costed, F.col("quantity") * cost)), F.lit(0.0)).alias("total_cost"))
    return (out.withColumn("gross_margin", F.col("costed_sales") - F.col("total_cost"))
            .withColumn("margin_pct", F.try_divide(100 * F.col("gross_margin"), F.col("costed_sales"))))


# Reference SQL (DuckDB) for the reports, run time 2025-01-01.

_D = "DATE '2025-01-01'"


def _mi(c: str) -> str:
    return f"(12 * year({c}) + month({c}))"


def _age(b: str) -> str:
    return (f"CAST(year({_D}) - year({b}) - CASE WHEN month({_D}) < month({b}) OR (month({_D}) = month({b}) "
            f"AND day({_D}) < day({b})) THEN 1 ELSE 0 END AS INTEGER)")


REPORT_BODIES = {
    "customer_spend_segments": f"""
SELECT CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END
         AS segment, count(*) AS total_customers
FROM (SELECT customer_key, coalesce(sum(sales_amount), 0) AS spend,
             max({_mi('order_date')}) - min({_mi('order_date')}) AS lifespan
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key) t
GROUP BY 1""",
    "top_products_by_revenue": """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_key) AS INTEGER) AS rank_no, product_key,
       product_name, revenue
FROM (SELECT f.product_key, p.product_name, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue
      FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2) t
ORDER BY revenue DESC, product_key LIMIT 5""",
    "top_customers_by_revenue": """
SELECT t.rank_no, t.customer_key, c.customer_number, t.revenue FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_key) AS INTEGER) AS rank_no, customer_key, revenue
  FROM (SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue FROM fact_sales
        WHERE customer_key IS NOT NULL GROUP BY 1) a) t
LEFT JOIN dim_customers c ON t.customer_key = c.customer_key
WHERE t.rank_no <= 10""",
    "customer_report": f"""
SELECT a.customer_key, c.customer_number, c.customer_firstname || ' ' || c.customer_lastname AS customer_name,
       {_age('c.birthdate')} AS age, a.total_orders, a.total_sales, a.total_quantity, a.total_products,
       a.first_order_date, a.last_order_date,
       CAST({_mi('a.last_order_date')} - {_mi('a.first_order_date')} AS INTEGER) AS lifespan_months,
       CAST({_mi(_D)} - {_mi('a.last_order_date')} AS INTEGER) AS recency_months,
       CASE WHEN a.total_orders > 0 THEN a.total_sales / a.total_orders END AS avg_order_value,
       CASE WHEN {_mi('a.last_order_date')} = {_mi('a.first_order_date')} THEN CAST(a.total_sales AS DOUBLE)
            ELSE a.total_sales / ({_mi('a.last_order_date')} - {_mi('a.first_order_date')}) END AS avg_monthly_spend
FROM (SELECT customer_key, count(DISTINCT order_number) AS total_orders,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
             count(DISTINCT product_key) AS total_products, min(order_date) AS first_order_date,
             max(order_date) AS last_order_date
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) a
LEFT JOIN dim_customers c ON a.customer_key = c.customer_key""",
    "product_report": f"""
SELECT a.product_key, p.product_name, p.category, p.sub_category, p.cost, a.total_orders, a.total_customers,
       a.total_sales, a.total_quantity, a.first_sale_date, a.last_sale_date,
       CAST({_mi('a.last_sale_date')} - {_mi('a.first_sale_date')} AS INTEGER) AS lifespan_months,
       CAST({_mi(_D)} - {_mi('a.last_sale_date')} AS INTEGER) AS recency_months,
       CASE WHEN a.total_orders > 0 THEN a.total_sales / a.total_orders END AS avg_order_revenue,
       CASE WHEN {_mi('a.last_sale_date')} = {_mi('a.first_sale_date')} THEN CAST(a.total_sales AS DOUBLE)
            ELSE a.total_sales / ({_mi('a.last_sale_date')} - {_mi('a.first_sale_date')}) END AS avg_monthly_revenue
FROM (SELECT product_key, count(DISTINCT order_number) AS total_orders,
             count(DISTINCT customer_key) AS total_customers,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
             min(order_date) AS first_sale_date, max(order_date) AS last_sale_date
      FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) a
JOIN dim_products p ON a.product_key = p.product_key""",
    "sales_by_country": """
SELECT c.country, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
       count(DISTINCT f.customer_key) AS total_customers, count(DISTINCT f.order_number) AS total_orders,
       count(*) AS order_lines
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.country""",
    "customers_by_country_gender": """
SELECT country, new_gen AS gender, count(*) AS customers FROM dim_customers GROUP BY 1, 2""",
    "business_measures_summary": """
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       avg(price) AS avg_price, count(DISTINCT order_number) AS total_orders, count(*) AS order_lines,
       (SELECT count(*) FROM dim_products) AS total_products, (SELECT count(*) FROM dim_customers) AS total_customers,
       count(DISTINCT customer_key) AS buying_customers
FROM fact_sales""",
    "customer_age_groups": f"""
SELECT CASE WHEN birthdate IS NULL THEN 'Unknown' WHEN {_age('birthdate')} < 20 THEN 'Under 20'
            WHEN {_age('birthdate')} < 30 THEN '20-29' WHEN {_age('birthdate')} < 40 THEN '30-39'
            WHEN {_age('birthdate')} < 50 THEN '40-49' ELSE '50 and above' END AS age_group, count(*) AS customers
FROM dim_customers GROUP BY 1""",
    "repeat_purchase_cohorts": f"""
WITH m AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS m FROM fact_sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT customer_key, m, min(m) OVER (PARTITION BY customer_key) AS cohort_month FROM m),
     g AS (SELECT cohort_month, CAST({_mi('m')} - {_mi('cohort_month')} AS INTEGER) AS month_offset,
                  count(*) AS active_customers FROM c GROUP BY 1, 2)
SELECT g.*, max(CASE WHEN month_offset = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size
FROM g""",
    "rfm_scores": f"""
WITH per AS (SELECT customer_key, CAST({_D} - max(order_date) AS INTEGER) AS recency_days,
                    count(DISTINCT order_number) AS frequency,
                    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
             FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score
FROM per""",
    "product_cost_segments": """
SELECT CASE WHEN v IS NULL THEN 'Unknown' WHEN v < 100 THEN 'Below 100' WHEN v < 500 THEN '100-499'
            WHEN v < 1000 THEN '500-999' ELSE '1000 and above' END AS cost_range, count(*) AS total_products
FROM (SELECT CASE WHEN regexp_full_match(trim(cost, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
                  THEN CAST(trim(cost, ' ') AS DOUBLE) END AS v FROM dim_products) t GROUP BY 1""",
    "sales_trend_monthly": """
SELECT date_trunc('month', order_date)::DATE AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_key) AS total_customers,
       count(*) AS order_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""",
    "sales_trend_yearly": """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_key) AS total_customers,
       count(*) AS order_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""",
    "running_total_sales": """
SELECT order_month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) t""",
    "moving_average_price": """
SELECT order_month, avg_price, avg(avg_price) OVER (ORDER BY order_month ROWS 2 PRECEDING) AS moving_avg_price
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, avg(price) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) t""",
    "product_yearly_performance": """
WITH y AS (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, f.product_key, p.product_name,
                  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS current_sales
           FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
           WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT y.order_year, y.product_key, y.product_name, y.current_sales,
       avg(y.current_sales) OVER (PARTITION BY y.product_key) AS avg_sales,
       y.current_sales - avg(y.current_sales) OVER (PARTITION BY y.product_key) AS diff_avg,
       p.current_sales AS prev_sales, y.current_sales - p.current_sales AS diff_prev
FROM y LEFT JOIN y p ON y.product_key = p.product_key AND p.order_year = y.order_year - 1""",
    "category_share_of_sales": """
SELECT category, total_sales,
       CASE WHEN sum(total_sales) OVER () != 0 THEN 100.0 * total_sales / sum(total_sales) OVER () END AS share_pct
FROM (SELECT p.category, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
      FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1) t""",
    "sales_rollup_category_year": """
SELECT CASE grouping(category, order_year) WHEN 0 THEN 'category_year' WHEN 1 THEN 'category' ELSE 'all' END
         AS level, category, order_year, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
       count(*) AS order_lines
FROM (SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year, f.sales_amount
      FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key) t
GROUP BY ROLLUP (category, order_year)""",
    "shipping_lead_time": """
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS shipped_lines,
       avg(shipping_date - order_date) AS avg_days_to_ship,
       count(*) FILTER (WHERE due_date IS NOT NULL AND due_date < shipping_date) AS late_lines
FROM fact_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL GROUP BY 1""",
    "late_shipments": """
SELECT order_number, product_key, customer_key, shipping_date, due_date,
       CAST(shipping_date - due_date AS INTEGER) AS days_late
FROM fact_sales WHERE shipping_date > due_date""",
    "order_size_distribution": """
SELECT lines_per_order, count(*) AS orders
FROM (SELECT order_number, count(*) AS lines_per_order FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1) t
GROUP BY 1""",
    "category_margin_monthly": """
WITH lines AS (
  SELECT date_trunc('month', f.order_date)::DATE AS order_month, p.category, f.sales_amount, f.quantity,
         CASE WHEN regexp_full_match(trim(p.cost, ' '), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(p.cost, ' ') AS DOUBLE) END AS cost
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key WHERE f.order_date IS NOT NULL),
flagged AS (SELECT *, coalesce(sales_amount IS NOT NULL AND quantity IS NOT NULL AND cost > 0, false) AS costed FROM lines),
sums AS (
  SELECT order_month, category, coalesce(sum(sales_amount) FILTER (costed), 0)::BIGINT AS costed_sales,
         coalesce(sum(sales_amount) FILTER (NOT costed), 0)::BIGINT AS uncosted_sales,
         coalesce(sum(quantity * cost) FILTER (costed), 0) AS total_cost
  FROM flagged GROUP BY ALL)
SELECT *, costed_sales - total_cost AS gross_margin,
       CASE WHEN costed_sales <> 0 THEN 100 * (costed_sales - total_cost) / costed_sales END AS margin_pct
FROM sums""",
}

#: Complete DuckDB queries, one per report.
REPORT_SQL = {name: with_gold(body) for name, body in REPORT_BODIES.items()}

