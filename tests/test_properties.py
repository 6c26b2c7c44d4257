"""Laws of the operators and tables, checked on hand-made rows and the given tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.windows import global_row_number, ntile_from_row_number, surrogate_key
from tallyhouse.plans import gold as G
from tallyhouse.plans import silver as S

from .conftest import sf_dir

AS_OF = dt.datetime(2025, 1, 1)


def test_surrogate_key_equals_row_number_under_any_partitioning(spark):
    # made-up rows with NULLs and repeated values in the leading key
    rows = [(i % 7 if i % 5 else None, f"k{i % 13}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    want = {r.c: r.rn for r in df.select("c", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    for parts in (1, 3, 8, 17):
        got = {r.c: r.k for r in surrogate_key(df.repartition(parts), order, "k", partitions=parts).collect()}
        assert got == want
    # partition count left to adaptive execution, which merges adjacent ranges
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        got = {r.c: r.k for r in surrogate_key(df.repartition(7), order, "k").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == want


def test_ntile_from_row_number(spark):
    for n in (1, 2, 4, 5, 7, 11, 23):
        df = spark.createDataFrame([(i,) for i in range(n)], "v int")
        w = Window.orderBy("v")
        want = [r.t for r in df.select("v", F.ntile(5).over(w).alias("t")).orderBy("v").collect()]
        numbered = global_row_number(df, [F.col("v")], "rn", total_name="n")
        got = [r.t for r in numbered.select("v", ntile_from_row_number(F.col("rn"), F.col("n"), 5).alias("t"))
               .orderBy("v").collect()]
        assert got == want


def test_newest_customer_row_wins(spark):
    # made-up customer versions: id 1 has three dates, one row has no id
    rows = [(1, "CS1", "A", "B", "M", "F", dt.date(2020, 1, 1)),
            (1, "CS1", "A", "B", "S", "F", dt.date(2020, 2, 1)),
            (1, "CS1", "A", "B", "M", "M", None),
            (None, "CS9", "X", "Y", "M", "F", dt.date(2021, 1, 1)),
            (2, "CS2", "b", "B", "M", "F", dt.date(2020, 1, 1)),
            (2, "CS2", "a", "B", "M", "F", dt.date(2020, 1, 1))]
    schema = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
              "cst_marital_status string, cst_gndr string, cst_create_date date")
    df = spark.createDataFrame(rows, schema)
    for parts in (1, 4):
        got = {r.cst_id: (r.cst_marital_status, r.cst_firstname)
               for r in S.silver_customers(df.repartition(parts), AS_OF).collect()}
        assert got == {1: ("Single", "A"), 2: ("Married", "a")}


def test_validity_ranges(spark):
    rows = [(1, "AA-BB-X1", "n", "1", "M", dt.date(2011, 7, 1), None),
            (2, "AA-BB-X1", "n", "1", "M", dt.date(2012, 7, 1), None),
            (3, "aa-bb-x1 ", "n", "1", "M", dt.date(2013, 7, 1), None),
            (4, "CC-DD-Y1", "n", "1", "M", dt.date(2011, 7, 1), None),
            (5, "CC-DD-Y1", "n", "1", "M", dt.date(2011, 7, 1), None)]
    schema = ("prd_id bigint, prd_key string, prd_nm string, prd_cost string, prd_line string, "
              "prd_start_dt date, prd_end_dt date")
    got = {r.prd_id: r.prd_end_dt for r in S.silver_products(spark.createDataFrame(rows, schema), AS_OF).collect()}
    assert got == {1: dt.date(2012, 6, 30), 2: dt.date(2013, 6, 30), 3: None, 4: dt.date(2011, 6, 30), 5: None}


def test_dimension_keys_are_one_to_n(spark):
    for name in ("dim_customers", "dim_products"):
        dim = getattr(jobs, name)(spark, sf_dir("sf0.01"))
        key = "customer_key" if name == "dim_customers" else "product_key"
        stats = dim.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi"),
                        F.count_distinct(key).alias("d")).first()
        assert (stats.lo, stats.hi, stats.d) == (1, stats.n, stats.n)


def test_fact_fanout_law(spark):
    row = jobs.check_fact_fanout(spark, sf_dir("sf0.01")).first()
    assert row.extra_rows >= 0
    assert row.extra_rows == row.fact_rows - row.sales_rows


def test_one_open_version_per_raw_key(spark):
    silver = jobs.load_silver(spark, sf_dir("sf0.01"))
    raw = silver.bronze["crm_prd_info"]
    ranged = S.silver_products(raw, AS_OF)
    assert ranged.where(F.col("prd_end_dt").isNull()).count() == raw.select(
        F.upper(F.rtrim("prd_key"))).distinct().count()


def test_every_check_can_fire(spark):
    """Checks that are empty on clean data still find planted problems."""
    bronze_hits = jobs.check_bronze_customer_id(spark, sf_dir("sf0.01")).count()
    assert bronze_hits > 0
    dim = jobs.dim_products(spark, sf_dir("sf0.001"))
    planted = dim.unionByName(dim.limit(1))
    from tallyhouse.operators.checks import key_violations
    assert key_violations(planted, "product_key", include_null=False).count() == 1


def test_location_only_customers_get_keys_first(spark):
    silver = jobs.load_silver(spark, sf_dir("sf0.01"))
    dim = G.dim_customers(silver.customers, silver.demographics, silver.locations)
    first = dim.orderBy("customer_key").first()
    if dim.where(F.col("customer_id").isNull()).count():
        assert first.customer_id is None and first.new_gen == "N/A"


def test_validity_ranges_equal_one_window_per_key(spark):
    from tallyhouse.functions.text import match_key
    from tallyhouse.operators.windows import close_validity
    raw = jobs.load_silver(spark, sf_dir("odd")).bronze["crm_prd_info"]
    order = [F.col(c).asc_nulls_first() for c in S.PRODUCT_VERSION_ORDER]
    window = Window.partitionBy(match_key("prd_key")).orderBy(*order)
    by_window = raw.withColumn("end", F.date_sub(F.lead("prd_start_dt").over(window), 1))
    by_month = close_validity(raw, match_key("prd_key"), order, "prd_start_dt", "end")
    from .compare import rows_of_spark
    assert rows_of_spark(by_window) == rows_of_spark(by_month)


def test_repeated_rows_are_compared_in_full_only_where_hashes_repeat(spark):
    from tallyhouse.operators.checks import exact_duplicates

    rows = [(1, None, "a"), (None, 1, "a"), (2, 2, None), (2, 2, None), (2, 2, ""), (None, None, None), (None, None, None)]
    found = exact_duplicates(spark.createDataFrame(rows, "a int, b int, c string"))
    assert {tuple(r) for r in found.collect()} == {(2, 2, None, 2), (None, None, None, 2)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
