"""Restart and merge laws of the streaming jobs and the merges, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from tallyhouse.plans.silver import silver_customers, silver_products, silver_sales
from tallyhouse.schemas import BRONZE
from tallyhouse.streaming import sales as streams

from .compare import rows_of_spark

AS_OF = dt.datetime(2025, 1, 1)


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-stream-")


def _sales(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_sales_details"])


# made-up sales lines: a repeated line, a back-dated line arriving last, bad dates
WAVE_1 = [("SO1", "P1", 1, 20240105, 20240107, 20240110, 20, 2, 10),
          ("SO1", "P1", 1, 20240105, 20240107, 20240110, 20, 2, 10),
          ("SO2", "P2", 2, 20240106, 0, 20240231, None, 3, 5)]
WAVE_2 = [("SO3", "P1", 3, 20240105, 20240108, 20240111, 7, 1, 7),
          ("SO4", "P3", 4, 20160105, 20160107, 20160110, 30, 3, 10)]


def test_silver_stream_restarts_without_loss_or_repeats(spark):
    landing, target, checkpoint = _tmp() + "/in", _tmp() + "/out", _tmp() + "/ckpt"
    _sales(spark, WAVE_1).repartition(2).write.parquet(landing)
    streams.start_silver_sales_stream(spark, landing, target, checkpoint, AS_OF, max_files_per_trigger=1) \
        .awaitTermination()
    streams.start_silver_sales_stream(spark, landing, target, checkpoint, AS_OF).awaitTermination()
    _sales(spark, WAVE_2).write.mode("append").parquet(landing)
    streams.start_silver_sales_stream(spark, landing, target, checkpoint, AS_OF).awaitTermination()
    want = silver_sales(_sales(spark, WAVE_1 + WAVE_2), AS_OF)
    assert rows_of_spark(spark.read.parquet(target)) == rows_of_spark(want)


def test_daily_totals_count_late_lines(spark):
    landing, target, checkpoint = _tmp() + "/in", _tmp() + "/out", _tmp() + "/ckpt"
    _sales(spark, WAVE_1).write.parquet(landing)
    streams.start_daily_totals_stream(spark, landing, target, checkpoint, AS_OF).awaitTermination()
    _sales(spark, WAVE_2).write.mode("append").parquet(landing)
    streams.start_daily_totals_stream(spark, landing, target, checkpoint, AS_OF).awaitTermination()
    got = {r.order_date: (r.order_lines, r.total_sales, r.total_quantity)
           for r in streams.read_daily_totals(spark, target).collect()}
    assert got == {dt.date(2024, 1, 5): (3, 47, 5), dt.date(2024, 1, 6): (1, 15, 3),
                   dt.date(2016, 1, 5): (1, 30, 3)}


# made-up customer versions spread over batches
CUSTOMERS = [(1, "CS1", "A", "B", "M", "F", dt.date(2020, 1, 1)),
             (1, "CS1", "A", "B", "S", "F", dt.date(2020, 2, 1)),
             (1, "CS1", "A", "B", "M", "M", None),
             (2, "CS2", "b", "B", "M", "F", dt.date(2020, 1, 1)),
             (2, "CS2", "a", "B", "M", "F", dt.date(2020, 1, 1)),
             (None, "CS9", "X", "Y", "M", "F", dt.date(2021, 1, 1)),
             (3, " CS3", " C ", "D", "s", "f", dt.date(2019, 5, 5))]


# made-up product versions, including a key with tied start dates and a repeated row
PRODUCTS = [(1, "AA-BB-X1", "n1", "10", "M", dt.date(2011, 7, 1), None),
            (2, "AA-BB-X1", "n1", "11", "M", dt.date(2012, 7, 1), None),
            (3, "aa-bb-X1 ", "n1", None, "r", dt.date(2013, 7, 1), None),
            (4, "CC-DD-Y1", "n2", "5", "T", dt.date(2011, 7, 1), None),
            (5, "CC-DD-Y1", "n2", "5", "T", dt.date(2011, 7, 1), None),
            (5, "CC-DD-Y1", "n2", "5", "T", dt.date(2011, 7, 1), None),
            (None, None, None, None, None, None, None)]
