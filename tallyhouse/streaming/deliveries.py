"""A stream of received sales lines, handed on batch by batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..schemas import BRONZE


def start_delivery_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, post: Callable[[DataFrame, str], None],
                          max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Call ``post(lines, batch)`` for Parquet files with received_at and the raw sales columns as they land.

    A batch that was cut short comes again under its old name.
    """
    schema = f"received_at timestamp_ntz, {BRONZE['crm_sales_details'].toDDL()}"
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, batch_id: post(df, f"{batch_id:010d}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
