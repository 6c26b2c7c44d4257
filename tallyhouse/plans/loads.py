"""Loading the warehouse: CSV extracts to bronze, bronze to silver, silver to
gold, the stored audit, and the end-to-end refresh.

Each table is replaced through :class:`~tallyhouse.sources.warehouse.Warehouse`
(a new version, then its run-log row), timed and logged once; the first
failure is logged with its error text and raised, which stops the job.
Tables replaced before the failure stay; a rerun replaces every table again.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleanse import run_time
from ..schemas import EXTRACTS, LAYERS
from ..sources import extract_lines as X
from ..sources.csv_extract import CORRUPT, read_extract, read_extract_permissive
from ..sources.warehouse import TableLoad, Warehouse
from . import quality
from .gold import Gold
from .silver import Silver

GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales")


class StrictDateError(ValueError):
    """A strict silver load met an eight-digit sales date that is not on the calendar."""


class MalformedExtractError(ValueError):
    """An extract holds more malformed rows than the load tolerates."""


def load_bronze(spark: SparkSession, sources: dict[str, str], warehouse: Warehouse, run_id: str,
                job: str = "bronze_load", max_errors: int = 0) -> DataFrame:
    """Replace the six bronze tables from their CSV extracts, CRM first.

    By default any malformed row fails the table's load.  With
    ``max_errors`` > 0, up to that many malformed rows per extract are
    tolerated: the whole parse (every column, so column pruning cannot hide a
    bad field) is stored once, its malformed rows go to ``bronze_rejects``
    with their raw text, and the rest become the bronze table.
    Returns one row per table: table_name, row_count, status.
    """
    out = []
    for name in EXTRACTS:
        with TableLoad(warehouse, run_id, job, "bronze", name) as t:
            if max_errors <= 0:
                df = read_extract(spark, sources[name], name)
                t.rows = warehouse.write("bronze", name, df, run_id, job)
            else:
                t.rows = _load_tolerant(spark, sources[name], name, warehouse, run_id, job, max_errors)
        out.append((name, t.rows, "ok"))
    return spark.createDataFrame(out, "table_name string, row_count bigint, status string")


def _load_tolerant(spark: SparkSession, path: str, name: str, warehouse: Warehouse, run_id: str, job: str,
                   max_errors: int) -> int:
    warehouse.write("bronze_staging", name, read_extract_permissive(spark, path, name), run_id, job)
    staged = warehouse.read("bronze_staging", name)
    bad = F.col(CORRUPT).isNotNull()
    rejects = warehouse.write("bronze_rejects", name, staged.where(bad).select(CORRUPT), run_id, job)
    if rejects > max_errors:
        raise MalformedExtractError(f"{name}: {rejects} malformed rows, at most {max_errors} tolerated")
    return warehouse.write("bronze", name, staged.where(~bad).drop(CORRUPT), run_id, job)


def stored_layer(warehouse: Warehouse, layer: str, names) -> dict[str, DataFrame]:
    return {name: warehouse.read(layer, name) for name in names}


def load_silver(bronze: dict[str, DataFrame], warehouse: Warehouse, run_id: str, as_of: _dt.datetime,
                strict: bool = False, job: str = "silver_load") -> DataFrame:
    """Replace the six silver tables, each from its own bronze table.

    With ``strict``, the sales load first refuses any raw line whose
    eight-digit date is not on the calendar (see
    :func:`~tallyhouse.plans.quality.quarantine_bad_sales_dates`).
    """
    spark = next(iter(bronze.values())).sparkSession
    silver = Silver(bronze, as_of)
    out = []
    for name, df in silver.by_extract().items():
        with TableLoad(warehouse, run_id, job, "silver", name) as t:
            if strict and name == "crm_sales_details":
                if not quality.quarantine_bad_sales_dates(bronze).isEmpty():
                    raise StrictDateError("sales lines hold eight-digit dates that are not on the calendar")
            t.rows = warehouse.write("silver", name, df, run_id, job)
        out.append((name, t.rows))
    return spark.createDataFrame(out, "table_name string, row_count bigint")


def stored_silver(warehouse: Warehouse, bronze: dict[str, DataFrame], as_of: _dt.datetime) -> Silver:
    return Silver(bronze, as_of, stored=stored_layer(warehouse, "silver", EXTRACTS))


def publish_gold(silver: Silver, warehouse: Warehouse, run_id: str, job: str = "gold_publish") -> DataFrame:
    """Store both dimensions and the fact of one run and publish them as views.

    The fact is built from the very dimension rows that are stored (numbered
    once), so its surrogate keys always match the published dimensions.  All
    three become current together: after a failure, readers keep those of the
    run before.
    """
    spark = silver.bronze["crm_sales_details"].sparkSession
    gold = Gold(silver)
    release = warehouse.new_release("gold", run_id)
    out = []
    for name, df in gold.by_name().items():
        with TableLoad(warehouse, run_id, job, "gold", name) as t:
            t.rows = warehouse.write("gold", name, df, run_id, job, release=release)
        out.append((name, t.rows))
    warehouse.make_current("gold", release, run_id, job)
    warehouse.publish("gold", list(GOLD_OBJECTS))
    return spark.createDataFrame(out, "object_name string, row_count bigint")


def publish_catalog(bronze: dict[str, DataFrame], warehouse: Warehouse, run_id: str, as_of: _dt.datetime,
                    job: str = "warehouse_catalog") -> None:
    """Store all three layers and name their tables in SQL, such as ``silver.crm_cust_info``.

    Every write checks the declared columns and types first, so a refused
    write leaves the table as it was.  A rerun replaces all tables.
    """
    for name, df in bronze.items():
        with TableLoad(warehouse, run_id, job, "bronze", name):
            warehouse.write("bronze", name, df, run_id, job)
    stored = stored_layer(warehouse, "bronze", EXTRACTS)
    load_silver(stored, warehouse, run_id, as_of, job=job)
    publish_gold(stored_silver(warehouse, stored, as_of), warehouse, run_id, job=job)
    for layer in LAYERS:
        warehouse.name_tables(layer)


def catalog_columns(spark: SparkSession) -> DataFrame:
    """Every column of the named tables: position, type, rows of its table, and rows where it is not NULL."""
    parts = []
    for layer, tables in LAYERS.items():
        for table_name in tables:
            df = spark.table(f"{layer}.{table_name}")
            columns = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                                F.lit(f.dataType.simpleString()).alias("data_type"), F.count(f.name).alias("filled"))
                       for i, f in enumerate(df.schema, start=1)]
            counted = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*columns).alias("columns"))
            parts.append(counted.select(F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name"),
                                        "row_count", F.inline("columns")))
    return functools.reduce(DataFrame.unionByName, parts).select(
        "layer", "table_name", "position", "column_name", "data_type", "row_count", "filled")


def run_audit(gold: Gold, warehouse: Warehouse, run_id: str, as_of: _dt.datetime,
              job: str = "quality_audit") -> DataFrame:
    """Run the nineteen standard checks, store each one's rows with the run
    time, and return how many rows each returned.  Checks report; a check
    with findings never stops the job."""
    spark = gold.silver.bronze["crm_sales_details"].sparkSession
    out = []
    for name, layer, fn in quality.AUDIT_CHECKS:
        rows = fn(gold if layer == "gold" else gold.silver)
        stamped = rows.withColumn("audit_run_time", run_time(as_of))
        with TableLoad(warehouse, run_id, job, "audit", name) as t:
            t.rows = warehouse.write("audit", name, stamped, run_id, job)
        out.append((name, layer, t.rows))
    return spark.createDataFrame(out, "check_name string, layer string, returned_rows bigint")


def refresh_warehouse(spark: SparkSession, sources: dict[str, str], warehouse: Warehouse, run_id: str,
                      as_of: _dt.datetime) -> DataFrame:
    """CSV extracts to bronze, silver and gold, then the audit; one run log.

    Each stage reads the tables the previous stage stored.  Returns fifteen
    rows: layer, table_name, row_count, status.
    """
    job = "warehouse_refresh"
    bronze_log = load_bronze(spark, sources, warehouse, run_id, job=job).collect()
    bronze = stored_layer(warehouse, "bronze", EXTRACTS)
    silver_log = load_silver(bronze, warehouse, run_id, as_of, job=job).collect()
    silver = stored_silver(warehouse, bronze, as_of)
    gold_log = publish_gold(silver, warehouse, run_id, job=job).collect()
    gold = Gold(silver, stored=stored_layer(warehouse, "gold", GOLD_OBJECTS))
    run_audit(gold, warehouse, run_id, as_of, job=job)
    rows = ([("bronze", r["table_name"], r["row_count"], "ok") for r in bronze_log]
            + [("silver", r["table_name"], r["row_count"], "ok") for r in silver_log]
            + [("gold", r["object_name"], r["row_count"], "ok") for r in gold_log])
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, status string")


def ingest_extract_lines(lines: DataFrame, warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Parse raw extract lines; append good rows to bronze, bad lines to quarantine.

    Each layout's lines are parsed in full and stored once (checkpoint in the
    shared folder) before good and rejected lines are separated, so both
    sides and the counts come from the same parse.  Returns per-file counts.
    """
    parsed = {layout: df.checkpoint(eager=True) for layout, df in X.parse_extract_lines(lines).items()}
    for layout, df in parsed.items():
        if layout is None:
            continue
        good = df.where(F.col("reason").isNull()).drop("line", "reason")
        warehouse.append("bronze_ingest", X.LAYOUT_TABLE[layout], good, batch_id)
    warehouse.append("quarantine", "extract_lines", X.quarantine_of(parsed), batch_id)
    return X.file_counts(parsed, lines)


# Reference SQL (DuckDB) for the load jobs' returned rows.

SILVER_LOAD_SQL = """
SELECT 'crm_cust_info' AS table_name, count(DISTINCT cst_id) AS row_count FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2"""

GOLD_PUBLISH_BODY = """
SELECT 'dim_customers' AS object_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""


def _field_ok(i: int, dtype: str) -> str:
    f = f"f[{i + 1}]"
    if dtype == "string":
        return "true"
    if dtype == "date":
        return (f"({f} = '' OR (regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_strptime({f}, '%Y-%m-%d') IS NOT NULL))")
    sql_type = "BIGINT" if dtype == "bigint" else "INTEGER"
    return f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS {sql_type}) IS NOT NULL))"


def _ingest_sql() -> str:
    cases = []
    for marker, cols in X.LAYOUTS.items():
        checks = " AND ".join([f"len(f) = {len(cols)}"] + [_field_ok(i, t) for i, (_, t) in enumerate(cols)])
        cases.append(f"WHEN contains(file_name, '{marker}') THEN ({checks})")
    good = "CASE " + " ".join(cases) + " ELSE false END"
    return f"""
WITH d AS (SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), ',') AS f,
                  regexp_replace(line, '\\r$', '') AS t
           FROM extract_lines WHERE line_no > 1),
     g AS (SELECT file_name, {good} AS good FROM d WHERE t != '')
SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE good) AS loaded,
       count(*) FILTER (WHERE NOT good) AS rejected
FROM g GROUP BY file_name
UNION ALL SELECT DISTINCT file_name, 0, 0, 0 FROM extract_lines WHERE file_name NOT IN (SELECT file_name FROM g)"""


EXTRACT_INGEST_QUARANTINE_SQL = _ingest_sql()
