"""Checks and drift of delivered sales lines."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from tallyhouse.sources.tables import Extracts
from tallyhouse.streaming import delivery_drift
from .conftest import sf_dir

AS_OF = dt.datetime(2025, 1, 1)
CHECKS = {"check_raw_due_date": "silver", "check_sales_date_order": "silver", "check_sales_measures": "silver",
          "check_fact_orphans": "gold"}


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-test-")


def _drift(lines) -> set:
    return {(r.received_at, r.column_name) for r in delivery_drift.drifted_deliveries(delivery_drift.delivery_histograms(lines)).where("drifted").collect()}


def test_drift_finds_a_doubled_price_and_no_chance(spark):
    lines = Extracts(spark, sf_dir("sf0.1")).sales_arrivals.cache()
    days = sorted(r[0] for r in lines.select("received_at").distinct().collect())
    for i in (20, 21, 60, 150, 250, len(days) - 1):
        later = F.when(F.col("received_at") >= F.lit(days[i]), 2).otherwise(1)
        found = _drift(lines.withColumns({c: F.col(c) * later for c in ("sls_price", "sls_sales")}))
        assert {(days[i], "sls_price"), (days[i], "sls_sales")} <= found
        assert {f for f in found if f[0] < days[i]} == {f for f in _drift(lines) if f[0] < days[i]}
    false = 0
    for seed in range(4):
        at = lines.select(F.row_number().over(Window.orderBy("arrival_no")).alias("n"), "received_at")
        dealt = lines.drop("received_at").withColumn("n", F.row_number().over(Window.orderBy(F.xxhash64("arrival_no", F.lit(seed)))))
        false += len(_drift(dealt.join(at, "n")))
    assert false <= 0.01 * 4 * 3 * len(days)


def test_drift_of_odd_deliveries(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(day(1), None, None, None), (day(2), 1, 0, -5), (day(2), 1, 0, -5), (day(3), 2**31 - 1, -2**31, 0)]
    lines = spark.createDataFrame(rows, "received_at timestamp_ntz, sls_quantity int, sls_price int, sls_sales int")
    found = delivery_drift.drifted_deliveries(delivery_drift.delivery_histograms(lines))
    assert found.count() == 9 and found.where("drifted").isEmpty()
    assert delivery_drift.drifted_deliveries(delivery_drift.delivery_histograms(lines.limit(0))).isEmpty()
