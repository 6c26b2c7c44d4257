"""Structured Streaming jobs over arriving sales lines and landed extract files.

All three jobs keep their progress in a checkpoint folder and write with
exactly-once effect: the Parquet file sink commits each micro-batch in its
own log, and ``foreachBatch`` sinks write each batch into a partition named
by its batch id with dynamic partition overwrite, so a replayed batch replaces
itself.  Stopping a job at any point and restarting it from its checkpoint
neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.loads import ingest_extract_lines
from ..plans.silver import silver_sales
from ..schemas import BRONZE
from ..sources.extract_lines import LAYOUTS
from ..sources.file_blocks import with_line_numbers
from ..sources.warehouse import Warehouse


def _sales_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(BRONZE["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_silver_sales_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                              as_of: _dt.datetime, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Cleanse raw sales lines as their Parquet files land and append them to silver.

    Each line is cleansed by the silver sales rules (no state is needed: the
    rules are per row).  The file sink's commit log makes every micro-batch
    land exactly once.
    """
    cleansed = silver_sales(_sales_stream(spark, source_dir, max_files_per_trigger), as_of)
    writer = (cleansed.writeStream.format("parquet").option("path", target_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start_daily_totals_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                              as_of: _dt.datetime, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep per-day sales totals current as lines arrive, late back-dated ones included.

    A stateful streaming aggregation by order date with no watermark: late
    lines still update their day (state grows with the number of calendar
    days, not with lines).  In update mode each micro-batch emits the new
    totals of the days it touched; they are stored under the batch id, and
    :func:`read_daily_totals` takes each day's latest totals.
    """
    cleansed = silver_sales(_sales_stream(spark, source_dir, max_files_per_trigger), as_of)
    totals = (cleansed.where(F.col("sls_order_dt").isNotNull())
              .groupBy(F.col("sls_order_dt").alias("order_date"))
              .agg(F.count(F.lit(1)).alias("order_lines"),
                   F.sum("sls_sales").cast("bigint").alias("total_sales"),
                   F.sum("sls_quantity").cast("bigint").alias("total_quantity")))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: _write_batch_partition(df, batch_id, target_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_totals(spark: SparkSession, target_dir: str) -> DataFrame:
    """Each day's latest totals from the stored update batches."""
    updates = spark.read.parquet(target_dir)
    latest = updates.groupBy("order_date").agg(
        F.max_by(F.struct("order_lines", "total_sales", "total_quantity"), "batch_id").alias("t"))
    return latest.select("order_date", "t.order_lines", "t.total_sales", "t.total_quantity")


def relative_file_name(landing_dir: str) -> Callable[[Column], Column]:
    """File name as its path below ``landing_dir``."""
    prefix = landing_dir.rstrip("/").split("://")[-1]

    def name(path: Column) -> Column:
        p = F.regexp_replace(path, r"^[a-z]+:(//)?", "")
        return F.regexp_replace(p, "^" + _regex_escape(prefix) + "/*", "")
    return name


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def start_file_ingest_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                             file_name_of: Callable[[Column], Column] | None = None, marker: str | None = "sales_details",
                             max_files_per_trigger: int = 1000, available_now: bool = True,
                             then: Callable[[str], None] | None = None) -> StreamingQuery:
    """Load each newly landed extract file exactly once.

    The file source's checkpoint records which files were taken, so a rerun
    or restart never reads a file twice and skips none.  Files that another
    stream or a lost checkpoint already loaded are known from the warehouse.  Each micro-batch
    splits its files into numbered lines and runs the extract-line ingest
    (good lines to bronze, bad ones to quarantine) under the batch id, and
    records the files it loaded.  Only files whose name carries ``marker``
    are handled (``None``: all).  Every micro-batch costs some seconds whatever
    its size, so it takes up to ``max_files_per_trigger`` of the files that
    wait.  A large file is read by many tasks.  ``then``
    is called with the name of each ingested batch and may run again for it
    after a stop.
    """
    name_of = file_name_of or relative_file_name(landing_dir)
    files = (spark.readStream.format("text").option("lineSep", "\n")
             .option("maxFilesPerTrigger", max_files_per_trigger).load(landing_dir)
             .select(name_of(F.col("_metadata.file_path")).alias("file_name"),
                     F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # The stream's own id, kept in its checkpoint, tells its batches from other streams'.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_name = f"{stream}-{batch_id:010d}"
        loaded = warehouse.read_appended("ingest_log", "loaded_files", "file_name string, stream_batch bigint")
        others = loaded.where(F.col("batch") != batch_name).select("file_name")
        numbered, blocks = with_line_numbers(batch)
        wanted = F.instr("file_name", marker) > 0 if marker else F.lit(True)
        new = lambda df: df.where(wanted).join(others, "file_name", "left_anti")
        counts = ingest_extract_lines(new(numbered).select("file_name", "line_no", "line"), warehouse, batch_name)
        warehouse.append("ingest_log", "file_counts", counts, batch_name)
        names = new(blocks.select("file_name").distinct())
        warehouse.append("ingest_log", "loaded_files",
                         names.withColumn("stream_batch", F.lit(batch_id).cast("bigint")), batch_name)
        if then:
            then(batch_name)

    writer = files.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested_sales(warehouse: Warehouse) -> DataFrame:
    """Good sales lines loaded by the file ingest: file_name, line_no and the typed columns."""
    cols = [c for c, _ in LAYOUTS["sales_details"]]
    schema = ", ".join(["file_name string", "line_no bigint", *(f"{c} {t}" for c, t in LAYOUTS["sales_details"])])
    return warehouse.read_appended("bronze_ingest", "crm_sales_details", schema).select("file_name", "line_no", *cols)
