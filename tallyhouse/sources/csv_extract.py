"""CSV extracts to typed bronze tables.

Extract files have one header line, comma separators and CRLF or LF line ends.  An
unquoted empty field is NULL; a quoted empty field (``""``) is the empty
string; values holding commas, quotes or line breaks are quoted, with quotes
doubled.  Padding and case are kept.  Every column is parsed with the table's
fixed schema; a malformed row (wrong field count, text in a number, a date
not on the calendar) fails the load, or, in a permissive read, keeps its raw
text in ``_corrupt_record`` so the load can set it aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import BRONZE
from .file_blocks import quoted_records, read_lines

#: Column holding the raw text of a row that failed to parse (permissive reads).
CORRUPT = "_corrupt_record"

LINE_END = "\r\n"

_FORMAT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

#: Options for parsing a record.  ``nullValue`` is a character no extract holds: the
#: parser substitutes it for unquoted empty fields only, so those become NULL while a
#: quoted empty field stays ''.
READ_OPTIONS = {**_FORMAT, "mode": "FAILFAST", "multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}

#: Options for writing a record that the parser above takes back unchanged.
WRITE_OPTIONS = {**_FORMAT, "nullValue": "", "emptyValue": '""'}


def _read(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    rows = quoted_records(read_lines(spark, path)).where((F.col("record") > 1) & (F.col("text") != ""))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return rows.select(F.from_csv("text", columns, {**READ_OPTIONS, **options}).alias("row")).select("row.*")


def read_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one extract (a file or a folder of files) with its fixed schema.

    Large files are split across tasks, also where quoted values hold line
    breaks (see :mod:`~tallyhouse.sources.file_blocks`).
    """
    return _read(spark, path, BRONZE[name])


def read_extract_permissive(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one extract keeping malformed rows: their raw text lands in
    ``_corrupt_record`` and their fields are NULL."""
    schema = T.StructType([*BRONZE[name].fields, T.StructField(CORRUPT, T.StringType(), True)])
    return _read(spark, path, schema, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)


def write_extract(df: DataFrame, path: str) -> None:
    """Write a table as extract files in the format :func:`read_extract` reads.

    Each row is made into text first: Spark's CSV files with CRLF line ends
    would also change the line breaks inside values.
    """
    text = F.to_csv(F.struct("*"), WRITE_OPTIONS)
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # of a task, which writes one file
    header = F.lit(",".join(df.columns) + LINE_END)
    (df.select(F.when(first, F.concat(header, text)).otherwise(text).alias("value"))
     .write.option("lineSep", LINE_END).mode("errorifexists").text(path))


def extract_paths(source_dir: str) -> dict[str, str]:
    """Where each extract lives under ``source_dir``: ``{name}.csv`` (a file or folder)."""
    return {name: f"{source_dir.rstrip('/')}/{name}.csv" for name in BRONZE}
