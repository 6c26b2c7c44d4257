"""The checks of sales lines, kept up to date as lines are delivered.

Every batch of lines is audited on its own and leaves partial results that add
up: the rows that a check returns for each delivery, and the distinct wrong
measures.  Figures after any delivery come from these, so no line is read again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import match_key
from ..operators import checks as K
from ..plans.gold import Gold
from ..plans.quality import RAW_DATE_RANGE, SALES_DATE_ORDER
from ..plans.silver import silver_sales
from ..sources.warehouse import Warehouse

LAYER = "sales_audit"
COUNTED = ("check_raw_due_date", "check_sales_date_order", "check_fact_orphans")
MEASURES = ("sls_sales", "sls_quantity", "sls_price")
#: The time of receipt of lines that were there before any delivery.
BASE = _dt.datetime(1, 1, 1)


def start_audit(gold: Gold, warehouse: Warehouse) -> None:
    """Audit the lines of the sales extract, and store how many dimension rows each source key has.

    Later deliveries are checked against the dimensions as they are now.
    """
    products = gold.product_rows.groupBy(match_key("product_number").alias("product")).agg(F.count(F.lit(1)).alias("products"))
    customers = gold.customer_rows.groupBy(F.col("customer_id").alias("customer")).agg(F.count(F.lit(1)).alias("customers"))
    warehouse.append(LAYER, "products", products.where("product IS NOT NULL"), "base")
    warehouse.append(LAYER, "customers", customers.where("customer IS NOT NULL"), "base")
    lines = gold.silver.bronze["crm_sales_details"].withColumn("received_at", F.lit(BASE).cast("timestamp_ntz"))
    audit_delivery(lines, warehouse, "base", gold.silver.as_of)


def audit_delivery(lines: DataFrame, warehouse: Warehouse, batch: str, as_of: _dt.datetime) -> None:
    """Audit one batch of lines (received_at and the raw sales columns); repeating it changes nothing."""
    raw = lines.withColumn("raw_due", F.col("sls_due_dt"))
    sales = silver_sales(raw, as_of, keep=("received_at", "raw_due"))
    wrong = sales.where(K.has_bad_measures(*MEASURES)).groupBy(*MEASURES).agg(F.min("received_at").alias("received_at"))
    warehouse.append(LAYER, "wrong_measures", wrong, batch)

    products = warehouse.read_appended(LAYER, "products").drop("batch")
    customers = warehouse.read_appended(LAYER, "customers").drop("batch")
    joined = sales.join(products, match_key("sls_prd_key") == products["product"], "left").join(
        customers, sales["sls_cust_id"] == customers["customer"], "left")
    # A line without one dimension is returned once for each row of the other.
    orphan = F.col("products").isNull() | F.col("customers").isNull()
    copies = F.coalesce("products", F.lit(1)) * F.coalesce("customers", F.lit(1))
    low, high = RAW_DATE_RANGE
    counted = joined.groupBy("received_at").agg(
        F.count_if((F.col("raw_due") < low) | (F.col("raw_due") > high)).alias("check_raw_due_date"),
        F.count_if(K.is_out_of_order(SALES_DATE_ORDER)).alias("check_sales_date_order"),
        F.sum(F.when(orphan, copies).otherwise(0)).alias("check_fact_orphans"))
    warehouse.append(LAYER, "counted", counted, batch)


def read_audit(warehouse: Warehouse) -> DataFrame:
    """received_at, check_name and returned_rows: what each check returns for all lines up to a delivery.

    Wrong measures count once, at the first delivery that holds them.
    """
    counted = warehouse.read_appended(LAYER, "counted").groupBy("received_at").agg(*[F.sum(c).alias(c) for c in COUNTED])
    first = warehouse.read_appended(LAYER, "wrong_measures").groupBy(*MEASURES).agg(F.min("received_at").alias("received_at"))
    measures = first.groupBy("received_at").agg(F.count(F.lit(1)).alias("check_sales_measures"))
    checks = (*COUNTED, "check_sales_measures")
    figures = counted.join(measures, "received_at", "left").select("received_at", F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.coalesce(c, F.lit(0)).alias("n")) for c in checks])).alias("f"))
    # Four rows for each delivery, whatever the number of lines.
    so_far = Window.partitionBy("f.check_name").orderBy("received_at").rowsBetween(Window.unboundedPreceding, 0)
    totals = figures.select("received_at", "f.check_name", F.sum("f.n").over(so_far).alias("returned_rows"))
    return totals.where(F.col("received_at") > F.lit(BASE).cast("timestamp_ntz"))
