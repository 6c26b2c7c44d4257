"""Data-quality checks over bronze, silver and gold.

Each check returns the rows a data steward should look at; an empty result means
the check passes.  Nineteen of them form the standard audit
(:data:`AUDIT_CHECKS`); the others look for join fan-out, unmatched ids,
over-wide text and raw duplicates, which the audit does not cover.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleanse import is_bad_calendar_date, run_time
from ..functions.text import match_key
from ..operators import checks as K
from ..schemas import BRONZE, TEXT_WIDTH
from .gold import FACT_COLUMNS, Gold, with_attributes, with_gold
from .silver import Silver

BIRTHDATE_FLOOR = _dt.date(1924, 1, 1)
RAW_DATE_RANGE = (19000101, 20500101)
SALES_DATE_ORDER = (("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt"))


# Silver checks

def check_customer_id(silver: Silver) -> DataFrame:
    return K.key_violations(silver.customers, "cst_id")


def check_customer_number_spaces(silver: Silver) -> DataFrame:
    return K.untrimmed(silver.customers, ["cst_key"]).select("cst_key")


def domain_marital_status(silver: Silver) -> DataFrame:
    return K.value_domain(silver.customers, "cst_marital_status")


def check_product_id(silver: Silver) -> DataFrame:
    return K.key_violations(silver.products, "prd_id")


def check_product_name_spaces(silver: Silver) -> DataFrame:
    return K.untrimmed(silver.products, ["prd_nm"]).select("prd_nm")


def check_product_cost(silver: Silver) -> DataFrame:
    return K.negative_or_null_text_number(silver.products, "prd_cost")


def domain_product_line(silver: Silver) -> DataFrame:
    return K.value_domain(silver.products, "prd_line")


def check_product_date_order(silver: Silver) -> DataFrame:
    return K.dates_out_of_order(silver.products, [("prd_start_dt", "prd_end_dt")])


def check_raw_due_date(silver: Silver) -> DataFrame:
    """Raw (bronze) due dates outside the plausible integer range."""
    low, high = RAW_DATE_RANGE
    return K.invalid_int_dates(silver.bronze["crm_sales_details"], "sls_due_dt", low, high)


def check_sales_date_order(silver: Silver) -> DataFrame:
    return K.dates_out_of_order(silver.sales, SALES_DATE_ORDER)


def check_sales_measures(silver: Silver) -> DataFrame:
    return K.measure_violations(silver.sales, "sls_sales", "sls_quantity", "sls_price")


def check_birthdate_range(silver: Silver) -> DataFrame:
    d = silver.demographics
    b = F.col("bdate")
    late = b.cast("timestamp_ntz") > run_time(silver.as_of)
    return d.where((b < F.lit(BIRTHDATE_FLOOR)) | late).select("bdate").distinct()


def domain_gender(silver: Silver) -> DataFrame:
    return K.value_domain(silver.demographics, "gen")


def domain_country(silver: Silver) -> DataFrame:
    return K.value_domain(silver.locations, "cntry").orderBy(F.col("cntry").asc_nulls_first())


def check_category_spaces(silver: Silver) -> DataFrame:
    return K.untrimmed(silver.categories, ["cat", "subcat", "maintenance"])


def domain_maintenance(silver: Silver) -> DataFrame:
    return K.value_domain(silver.categories, "maintenance")


# Gold checks

def check_customer_key_unique(gold: Gold) -> DataFrame:
    return K.key_violations(gold.customers, "customer_key", include_null=False)


def check_product_key_unique(gold: Gold) -> DataFrame:
    return K.key_violations(gold.products, "product_key", include_null=False)


def check_fact_orphans(gold: Gold) -> DataFrame:
    """Fact rows reaching no customer or no product, with both dimensions' columns.

    Only these rows are joined to the columns of the dimensions, not all sales.
    """
    wide = with_attributes(gold.orphans, gold.products, gold.customers)
    dims = [c for prefix in ("cust_", "prod_") for c in wide.columns if c.startswith(prefix)]
    return wide.select(*FACT_COLUMNS, *dims)


#: The standard audit: check name, layer, and the function computing it.
AUDIT_CHECKS = (
    ("check_customer_id", "silver", check_customer_id),
    ("check_customer_number_spaces", "silver", check_customer_number_spaces),
    ("domain_marital_status", "silver", domain_marital_status),
    ("check_product_id", "silver", check_product_id),
    ("check_product_name_spaces", "silver", check_product_name_spaces),
    ("check_product_cost", "silver", check_product_cost),
    ("domain_product_line", "silver", domain_product_line),
    ("check_product_date_order", "silver", check_product_date_order),
    ("check_raw_due_date", "bronze", check_raw_due_date),
    ("check_sales_date_order", "silver", check_sales_date_order),
    ("check_sales_measures", "silver", check_sales_measures),
    ("check_birthdate_range", "silver", check_birthdate_range),
    ("domain_gender", "silver", domain_gender),
    ("domain_country", "silver", domain_country),
    ("check_category_spaces", "silver", check_category_spaces),
    ("domain_maintenance", "silver", domain_maintenance),
    ("check_customer_key_unique", "gold", check_customer_key_unique),
    ("check_product_key_unique", "gold", check_product_key_unique),
    ("check_fact_orphans", "gold", check_fact_orphans),
)


# Checks beyond the standard audit

def check_bronze_customer_id(bronze: dict[str, DataFrame]) -> DataFrame:
    return K.key_violations(bronze["crm_cust_info"], "cst_id")


def check_erp_id_duplicates(silver: Silver) -> DataFrame:
    parts = [K.text_key_violations(df, "cid").select(F.lit(src).alias("source"), "cid", "duplicate_count")
             for src, df in (("erp_cust_az12", silver.demographics), ("erp_loc_a101", silver.locations))]
    return parts[0].unionByName(parts[1])


def check_product_number_fanout(gold: Gold) -> DataFrame:
    return K.text_key_violations(gold.products, "product_number")


def check_fact_fanout(gold: Gold) -> DataFrame:
    """Silver sales rows against fact rows: extra rows come from duplicate lookup keys.

    Both counts come from one aggregation over a tagged union (no join).
    """
    tagged = (gold.silver.sales.select(F.lit(1).alias("s"), F.lit(0).alias("f"))
              .unionByName(gold.sales_rows.select(F.lit(0).alias("s"), F.lit(1).alias("f"))))
    totals = tagged.agg(F.sum("s").cast("bigint").alias("sales_rows"), F.sum("f").cast("bigint").alias("fact_rows"))
    return totals.select(F.coalesce("sales_rows", F.lit(0)).alias("sales_rows"),
                         F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
                         (F.coalesce("fact_rows", F.lit(0)) - F.coalesce("sales_rows", F.lit(0))).alias("extra_rows"))


def check_location_conflicts(silver: Silver) -> DataFrame:
    """ERP location ids (compared by ``match_key``) whose rows name different countries.

    Each such id makes the customer dimension carry one row per country.  One
    row per id group: its smallest spelling, the rows, and the distinct
    standardised countries, sorted (a set bounded by the number of countries,
    not by the rows).  NULL ids are not reported; a NULL country counts as a value.
    """
    loc = silver.locations.where(F.col("cid").isNotNull())
    per_id = loc.groupBy(match_key("cid").alias("__k")).agg(
        F.min("cid").alias("cid"), F.count(F.lit(1)).alias("location_rows"),
        F.array_sort(F.collect_set(F.coalesce("cntry", F.lit("")))).alias("countries"),
        F.count_distinct(F.coalesce("cntry", F.lit(""))).alias("country_count"))
    return per_id.where(F.col("country_count") > 1).select("cid", "location_rows", "countries")


def check_text_width(bronze: dict[str, DataFrame], width: int = TEXT_WIDTH) -> DataFrame:
    """Text columns holding values longer than ``width`` code points, per table.

    One aggregation pass per table computes every column's figures; a
    ``stack`` turns them into rows.
    """
    parts = []
    for table, schema in BRONZE.items():
        texts = [f.name for f in schema if f.dataType.typeName() == "string"]
        df = bronze[table]
        aggs = []
        for c in texts:
            n = F.length(F.col(c))
            aggs += [F.count_if(n > width).alias(f"{c}__long"), F.max(n).alias(f"{c}__max")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__long`, `{c}__max`" for c in texts)
        rows = wide.selectExpr(f"stack({len(texts)}, {stack}) AS (column_name, long_values, max_length)")
        parts.append(rows.select(F.lit(table).alias("table_name"), "column_name",
                                 F.col("long_values").cast("bigint").alias("long_values"),
                                 F.col("max_length").cast("int").alias("max_length")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("long_values") > 0)


def check_unknown_categories(silver: Silver) -> DataFrame:
    p, k = silver.products, silver.categories
    unknown = p.join(k, match_key(p["cat_id"]) == match_key(k["id"]), "left_anti")
    return unknown.groupBy("cat_id").agg(F.count(F.lit(1)).alias("product_rows"))


def check_unknown_sales_products(silver: Silver) -> DataFrame:
    s = silver.sales
    p = silver.products.select(match_key("prd_key").alias("__k")).distinct()
    unknown = s.join(p, match_key(s["sls_prd_key"]) == p["__k"], "left_anti")
    return unknown.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("sales_rows"))


def check_unmatched_erp_ids(silver: Silver) -> DataFrame:
    keys = silver.customers.select(match_key("cst_key").alias("__k")).where(F.col("__k").isNotNull()).distinct()
    parts = []
    for src, df in (("erp_cust_az12", silver.demographics), ("erp_loc_a101", silver.locations)):
        parts.append(df.join(keys, match_key(df["cid"]) == keys["__k"], "left_anti")
                     .select(F.lit(src).alias("source"), "cid"))
    return parts[0].unionByName(parts[1])


def check_duplicate_sales_lines(bronze: dict[str, DataFrame]) -> DataFrame:
    return K.exact_duplicates(bronze["crm_sales_details"], "copies")


def bronze_profile(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank text and distinct values of every column of every extract.

    Each column is counted by value first, from a scan of that column alone;
    all figures follow from those counts.
    """
    parts = []
    for table, schema in BRONZE.items():
        for f in schema:
            c, n = F.col(f.name), F.col("__n")
            is_text = f.dataType.typeName() == "string"
            blank = F.sum(F.when(F.trim(c) == "", n)) if is_text else F.lit(0)
            values = bronze[table].groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
            figures = {"row_count": F.sum(n), "null_count": F.sum(F.when(c.isNull(), n)), "blank_count": blank,
                       "distinct_count": F.count(c)}
            parts.append(values.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(k) for k, v in figures.items()])
                         .select(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), *figures))
    return functools.reduce(DataFrame.unionByName, parts)


SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def quarantine_bad_sales_dates(bronze: dict[str, DataFrame]) -> DataFrame:
    """Raw sales lines with an eight-character date that is not on the calendar.

    These are the lines a strict silver load refuses; ``bad_column`` names the
    first such date column.
    """
    sales = bronze["crm_sales_details"]
    first_bad = None
    for c in SALES_DATE_COLUMNS:
        cond = is_bad_calendar_date(c)
        first_bad = F.when(cond, F.lit(c)) if first_bad is None else first_bad.when(cond, F.lit(c))
    return sales.withColumn("bad_column", first_bad).where(F.col("bad_column").isNotNull())


# Reference SQL (DuckDB) for the checks, composed over the silver/gold CTEs.

def _mk(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


def _padded(c: str) -> str:
    return f"coalesce({c} != trim({c}, ' '), false)"


def _domain(table: str, col: str) -> str:
    return (f"SELECT min({col}) AS {col} FROM {table} GROUP BY {_mk(col)}")


def _keys(table: str, col: str, with_null: bool = True) -> str:
    having = f"count(*) > 1 OR {col} IS NULL" if with_null else "count(*) > 1"
    return f"SELECT {col}, count(*) AS duplicate_count FROM {table} GROUP BY {col} HAVING {having}"


CHECK_BODIES = {
    "check_customer_id": (_keys("silver_customers", "cst_id")),
    "check_customer_number_spaces": (
        f"SELECT cst_key FROM silver_customers WHERE {_padded('cst_key')}"),
    "domain_marital_status": _domain("silver_customers", "cst_marital_status"),
    "check_product_id": (_keys("silver_products", "prd_id")),
    "check_product_name_spaces": (f"SELECT prd_nm FROM silver_products WHERE {_padded('prd_nm')}"),
    "check_product_cost": (
        "SELECT prd_cost FROM silver_products WHERE prd_cost IS NULL OR (regexp_full_match(trim(prd_cost, ' '), "
        "'[+-]?[0-9]+(\\.[0-9]+)?') AND CAST(trim(prd_cost, ' ') AS DOUBLE) < 0)"),
    "domain_product_line": _domain("silver_products", "prd_line"),
    "check_product_date_order": ("SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt"),
    "check_raw_due_date": (
        "SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details "
        "WHERE sls_due_dt < 19000101 OR sls_due_dt > 20500101"),
    "check_sales_date_order": (
        "SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"),
    "check_sales_measures": (
        "SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales "
        "WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 "
        "OR sls_quantity <= 0 OR sls_price <= 0 "
        "OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price "
        "ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"),
    "check_birthdate_range": (
        "SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' "
        "OR bdate > TIMESTAMP '2025-01-01 00:00:00'"),
    "domain_gender": _domain("silver_demographics", "gen"),
    "domain_country": (
        f"SELECT min(cntry) AS cntry FROM silver_locations GROUP BY {_mk('cntry')} ORDER BY 1 NULLS FIRST"),
    "check_category_spaces": (
        f"SELECT * FROM silver_categories WHERE {_padded('cat')} OR {_padded('subcat')} OR {_padded('maintenance')}"),
    "domain_maintenance": _domain("silver_categories", "maintenance"),
    "check_customer_key_unique": (_keys("dim_customers", "customer_key", False)),
    "check_product_key_unique": (_keys("dim_products", "product_key", False)),
    "check_fact_orphans": (
        "SELECT f.*, " + ", ".join(f"c.{c} AS cust_{c}" for c in (
            "customer_key", "customer_id", "customer_number", "customer_firstname", "customer_lastname",
            "marital_status", "new_gen", "create_date", "birthdate", "country"))
        + ", " + ", ".join(f"p.{c} AS prod_{c}" for c in (
            "product_key", "product_id", "product_number", "product_name", "category_id", "category",
            "sub_category", "maintenance", "cost", "product_line", "start_date"))
        + " FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key"
        " LEFT JOIN dim_products p ON f.product_key = p.product_key"
        " WHERE c.customer_key IS NULL OR p.product_key IS NULL"),
    "check_bronze_customer_id": _keys("crm_cust_info", "cst_id"),
    "check_erp_id_duplicates": (
        f"SELECT 'erp_cust_az12' AS source, min(cid) AS cid, count(*) AS duplicate_count FROM silver_demographics "
        f"WHERE cid IS NOT NULL GROUP BY {_mk('cid')} HAVING count(*) > 1 UNION ALL "
        f"SELECT 'erp_loc_a101', min(cid), count(*) FROM silver_locations "
        f"WHERE cid IS NOT NULL GROUP BY {_mk('cid')} HAVING count(*) > 1"),
    "check_product_number_fanout": (
        f"SELECT min(product_number) AS product_number, count(*) AS duplicate_count FROM dim_products "
        f"WHERE product_number IS NOT NULL GROUP BY {_mk('product_number')} HAVING count(*) > 1"),
    "check_fact_fanout": (
        "SELECT s.n AS sales_rows, f.n AS fact_rows, f.n - s.n AS extra_rows FROM "
        "(SELECT count(*) AS n FROM silver_sales) s, (SELECT count(*) AS n FROM fact_sales) f"),
    "check_unknown_categories": (
        f"SELECT cat_id, count(*) AS product_rows FROM silver_products p WHERE NOT EXISTS "
        f"(SELECT 1 FROM silver_categories k WHERE {_mk('k.id')} = {_mk('p.cat_id')}) GROUP BY cat_id"),
    "check_unknown_sales_products": (
        f"SELECT sls_prd_key, count(*) AS sales_rows FROM silver_sales s WHERE NOT EXISTS "
        f"(SELECT 1 FROM silver_products p WHERE {_mk('p.prd_key')} = {_mk('s.sls_prd_key')}) GROUP BY sls_prd_key"),
    "check_unmatched_erp_ids": (
        f"SELECT 'erp_cust_az12' AS source, cid FROM silver_demographics d WHERE NOT EXISTS "
        f"(SELECT 1 FROM silver_customers c WHERE {_mk('c.cst_key')} = {_mk('d.cid')}) UNION ALL "
        f"SELECT 'erp_loc_a101', cid FROM silver_locations l WHERE NOT EXISTS "
        f"(SELECT 1 FROM silver_customers c WHERE {_mk('c.cst_key')} = {_mk('l.cid')})"),
    "check_duplicate_sales_lines": (
        "SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"),
    "quarantine_bad_sales_dates": (
        "SELECT * FROM (SELECT *, CASE "
        + " ".join(f"WHEN length(CAST({c} AS VARCHAR)) = 8 AND ({c} <= 0 OR "
                   f"try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NULL) THEN '{c}'" for c in SALES_DATE_COLUMNS)
        + " END AS bad_column FROM crm_sales_details) t WHERE bad_column IS NOT NULL"),
}


def _width_sql() -> str:
    parts = []
    for table, schema in BRONZE.items():
        for f in schema:
            if f.dataType.typeName() == "string":
                parts.append(
                    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                    f"count(*) FILTER (WHERE length({f.name}) > 50) AS long_values, "
                    f"CAST(max(length({f.name})) AS INTEGER) AS max_length FROM {table}")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") t WHERE long_values > 0"


def _profile_sql() -> str:
    parts = []
    for table, schema in BRONZE.items():
        for f in schema:
            blank = (f"count(*) FILTER (WHERE trim({f.name}, ' ') = '')"
                     if f.dataType.typeName() == "string" else "0")
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, CAST({blank} AS BIGINT) AS blank_count, "
                f"count(DISTINCT {f.name}) AS distinct_count FROM {table}")
    return " UNION ALL ".join(parts)


CHECK_BODIES["check_text_width"] = _width_sql()
CHECK_BODIES["check_location_conflicts"] = f"""
SELECT min(cid) AS cid, count(*) AS location_rows, list_sort(list_distinct(list(coalesce(cntry, '')))) AS countries
FROM silver_locations WHERE cid IS NOT NULL GROUP BY {_mk('cid')}
HAVING count(DISTINCT coalesce(cntry, '')) > 1"""
CHECK_BODIES["bronze_profile"] = _profile_sql()

#: Complete DuckDB queries, one per check.
CHECK_SQL = {name: with_gold(body) for name, body in CHECK_BODIES.items()}

QUALITY_AUDIT_SQL = with_gold(" UNION ALL ".join(
    f"SELECT '{name}' AS check_name, '{layer}' AS layer, (SELECT count(*) FROM ({CHECK_BODIES[name]}) q) "
    f"AS returned_rows" for name, layer, _ in AUDIT_CHECKS))
