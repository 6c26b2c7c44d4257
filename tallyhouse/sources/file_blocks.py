"""Text files read by many tasks, with what depends on all lines before: line numbers and open quotes.

Spark cuts large files into blocks. A first pass counts the lines and quotes of every block; running
sums over these few rows tell each block how many lines come before it and whether it starts inside
a quoted value. The lines themselves stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir

BLOCK = ("file_name", "block")


class OpenQuoteError(ValueError):
    """A file ends inside a quoted value, so its records can't be told apart."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file or folder, split at line feeds only: file_name, block (its start in the file), line."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def _has_open_quote(line: Column) -> Column:
    """Whether a line holds an odd number of quotes, so that a value opens or closes in it."""
    return F.pmod(F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit(""))), F.lit(2)) == 1


def with_line_numbers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adds line_no, from 1 in each file; also returns the table of blocks.

    ``lines`` needs file_name, block and line, and must come straight from the
    scan: the rows of a block then follow each other in their task.  The table
    of blocks has a row for each block (by default 128 MB of text), with
    ``shift``, ``flips`` (lines with an open quote) and ``starts_open``.
    """
    placed = lines.withColumn("__at", F.monotonically_increasing_id())
    counted = placed.groupBy(*BLOCK).agg(F.min("__at").alias("first"), F.count(F.lit(1)).alias("n"),
                                         F.count_if(_has_open_quote(F.col("line"))).alias("flips"))
    path = new_work_dir(lines.sparkSession, "file-blocks")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    counted.select(*BLOCK, (total("n") - F.col("first") + 1).alias("shift"), "flips",
                   (F.pmod(total("flips"), F.lit(2)) == 1).alias("starts_open")).write.parquet(path)
    blocks = lines.sparkSession.read.parquet(path)
    numbered = placed.join(F.broadcast(blocks), list(BLOCK))  # a row for each block of a file
    return numbered.withColumn("line_no", F.col("__at") + F.col("shift")).drop("__at", "shift"), blocks


def quoted_records(lines: DataFrame) -> DataFrame:
    """The records of CSV files, whose quoted values may hold line breaks: file_name, record
    (number of its first line) and text, without the line break at its end.

    Quotes inside values must be doubled.  Blocks in which no value spans lines
    give their lines as they are.  Only the lines of other blocks are shuffled,
    by block, and put together; a record may reach over any number of blocks.
    """
    spark = lines.sparkSession
    numbered, blocks = with_line_numbers(lines)
    odd = blocks.groupBy("file_name").agg(F.sum("flips").alias("n")).where(F.pmod("n", F.lit(2)) == 1).first()
    if odd:
        raise OpenQuoteError(f"{odd.file_name} ends inside a quoted value")
    spans = F.col("starts_open") | (F.col("flips") > 0)
    records = numbered.where(~spans).select("file_name", F.col("line_no").alias("record"), F.col("line").alias("text"))
    if not blocks.where(spans).isEmpty():
        records = records.unionByName(_joined_lines(spark, numbered.where(spans)))
    return records.withColumn("text", F.regexp_replace("text", r"\r\z", ""))


def _joined_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    in_block = Window.partitionBy(*BLOCK).orderBy("line_no")
    flips = F.count_if(_has_open_quote(F.col("line"))).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    inside = F.pmod(flips + F.col("starts_open").cast("int"), F.lit(2)) == 1
    path = new_work_dir(spark, "spanning-lines")
    (lines.withColumn("start", F.when(~inside, F.col("line_no")))
     .withColumn("record", F.last("start", ignorenulls=True).over(in_block))
     .select(*BLOCK, "line_no", "line", "record").write.parquet(path))
    stored = spark.read.parquet(path)
    # Lines before the first start of a block belong to the last record of the blocks before it.
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored.groupBy(*BLOCK).agg(F.max("record").alias("last")).select(
        *BLOCK, F.max("last").over(earlier).alias("carried"))
    whole = stored.join(F.broadcast(carried), list(BLOCK)).withColumn("record", F.coalesce("record", "carried"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return whole.groupBy("file_name", "record").agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("text"))
