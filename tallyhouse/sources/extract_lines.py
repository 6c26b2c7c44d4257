"""Parsing raw lines of CRM extract files into typed rows, with a quarantine.

Each line is validated entirely with Column expressions, every field of every
line parsed before good and bad lines are separated, so nothing escapes
validation through column pruning.

Rules: line 1 of a file is its header; one trailing carriage return is
dropped; empty lines are skipped; fields split at every comma (quotes are
ordinary characters).  A line is good when it has exactly the layout's field
count and every non-empty field converts: integers are an optional ``-`` then
digits within the type's range, dates are ``yyyy-MM-dd`` on the calendar.
Empty fields become NULL; text keeps padding and case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column layouts of the extract files, by the marker their file names carry.
LAYOUTS = {
    "sales_details": (
        ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
        ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"),
        ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int")),
    "cust_info": (
        ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"), ("cst_lastname", "string"),
        ("cst_marital_status", "string"), ("cst_gndr", "string"), ("cst_create_date", "date")),
}

#: Bronze table receiving each layout's good lines.
LAYOUT_TABLE = {"sales_details": "crm_sales_details", "cust_info": "crm_cust_info"}

#: Field patterns, anchored with ``\z`` (``$`` would also accept a final line break).
INTEGER = r"^-?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def layout_of(file_name: Column) -> Column:
    """The layout marker a file name carries, or NULL."""
    out = None
    for marker in LAYOUTS:
        cond = F.instr(file_name, marker) > 0
        out = F.when(cond, F.lit(marker)) if out is None else out.when(cond, F.lit(marker))
    return out


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, carriage return dropped: file_name, line_no, line."""
    text = F.regexp_replace("line", r"\r\z", "")
    return (lines.where(F.col("line_no") > 1).select("file_name", "line_no", text.alias("line"))
            .where(F.col("line") != ""))


def _convert(raw: Column, dtype: str) -> tuple[Column, Column]:
    """(typed value, is valid) of one raw field; an empty field is a valid NULL."""
    empty = raw == ""
    if dtype == "string":
        return F.when(~empty, raw), F.lit(True)
    if dtype == "date":
        value = F.when(raw.rlike(ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    else:
        value = F.when(raw.rlike(INTEGER), raw.try_cast(dtype))
    return F.when(~empty, value), empty | value.isNotNull()


def parse_layout(lines: DataFrame, layout: str) -> DataFrame:
    """Parse the data lines of one layout.

    Returns file_name, line_no, line, the typed columns and ``reason``
    (NULL for a good line, else why it was rejected).
    """
    columns = LAYOUTS[layout]
    fields = F.split(F.col("line"), ",", -1)
    n = len(columns)
    typed, reason = [], F.when(F.size(fields) != n, F.concat(F.lit(f"expected {n} fields, found "),
                                                             F.size(fields).cast("string")))
    for i, (name, dtype) in enumerate(columns):
        raw = F.get(fields, i)
        value, ok = _convert(raw, dtype)
        typed.append(F.when(F.size(fields) == n, value).alias(name))
        reason = reason.when(~ok, F.lit(f"bad {dtype} in {name}"))
    return lines.select("file_name", "line_no", "line", *typed, reason.alias("reason"))


def parse_extract_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Parsed data lines per layout (lines of files with no known layout under ``None``)."""
    body = data_lines(lines).withColumn("__layout", layout_of(F.col("file_name")))
    out = {layout: parse_layout(body.where(F.col("__layout") == layout).drop("__layout"), layout)
           for layout in LAYOUTS}
    out[None] = (body.where(F.col("__layout").isNull())
                 .select("file_name", "line_no", "line", F.lit("unknown file layout").alias("reason")))
    return out


def quarantine_of(parsed: dict[str, DataFrame]) -> DataFrame:
    """Rejected lines of every layout: file_name, line_no, line, reason."""
    parts = [df.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
             for df in parsed.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_counts(parsed: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Per file of ``lines``: data_lines, loaded, rejected (loaded + rejected = data_lines),
    all 0 for a file without data lines."""
    parts = [df.select("file_name", F.col("reason").isNull().alias("good")) for df in parsed.values()]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    allp = allp.unionByName(lines.select("file_name").distinct().withColumn("good", F.lit(None).cast("boolean")))
    return allp.groupBy("file_name").agg(
        F.count("good").alias("data_lines"), F.count_if("good").alias("loaded"),
        F.count_if(~F.col("good")).alias("rejected"))
