"""Loading: CSV round trip, failing loads, reruns, the raw-line parser, strict dates."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import loads
from tallyhouse.schemas import BRONZE
from tallyhouse.sources import extract_lines as X
from tallyhouse.sources.csv_extract import read_extract, write_extract
from tallyhouse.sources.file_blocks import OpenQuoteError, read_lines, with_line_numbers

from .compare import rows_of_spark


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-test-")


def test_csv_round_trip_keeps_every_value(spark):
    # made-up awkward values: NULL vs empty, padding, commas, quotes, CR, LF, tabs
    vals = [None, "", " ", " a ", "x,y", 'q"uote', "cr\r", "tab\t", "nl\nx", "crlf\r\nx", "\\", '"', "ü ñ"]
    rows = [(f"id{i}", v, "Yes", None if i % 2 else "m") for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, BRONZE["erp_px_cat_g1v2"])
    path = _tmp() + "/cat.csv"
    write_extract(df, path)
    assert rows_of_spark(read_extract(spark, path, "erp_px_cat_g1v2")) == rows_of_spark(df)


@pytest.mark.parametrize("block", ["134217728", "700", "64"])
def test_split_reading_matches_whole_file_reading(spark, block):
    """Values with line breaks, some longer than a block, in files cut into many blocks."""
    breaks = ["\n", "\r\n", "\n\n", '"\n"', ",\r\n,"]
    rows = [(f"id{i}", f"cat {i % 7}\r{i}", f"a{breaks[i % 5]}b" * (i % 60 if i % 50 == 0 else 1) if i % 9 == 0 else " sub ",
             None if i % 5 else "") for i in range(600)]
    df = spark.createDataFrame(rows, BRONZE["erp_px_cat_g1v2"])
    path = _tmp() + "/cat.csv"
    write_extract(df.repartition(2), path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        split = read_extract(spark, path, "erp_px_cat_g1v2")
        assert rows_of_spark(split) == rows_of_spark(df)
        lines, blocks = with_line_numbers(read_lines(spark, path))
        assert blocks.count() >= (2 if block == "134217728" else 20)
        per_file = lines.groupBy("file_name").agg(F.count("*").alias("n"), F.count_distinct("line_no").alias("d"), F.max("line_no").alias("m"))
        assert all(r.n == r.d == r.m for r in per_file.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
        spark.conf.set("spark.sql.files.openCostInBytes", old[1])

def test_a_quote_that_never_closes_fails_the_load(spark):
    path = _tmp() + "/cat.csv"
    with open(path, "w") as f:  # a made-up extract
        f.write('h1,h2,h3,h4\r\na,"b,c,d\r\ne,f,g,h\r\n')
    with pytest.raises(OpenQuoteError):
        read_extract(spark, path, "erp_px_cat_g1v2")


def test_strict_date_parsing_raises(spark):
    from tallyhouse.functions.cleanse import parse_int_date
    ok = spark.createDataFrame([(20200101,), (0,), (123,)], "d int")
    assert ok.select(parse_int_date("d", strict=True)).count() == 3
    assert ok.select(parse_int_date("d", strict=True).alias("x")).where("x is not null").count() == 1
    bad = spark.createDataFrame([(20200230,)], "d int")
    with pytest.raises(Exception):
        bad.select(parse_int_date("d", strict=True)).collect()


def test_extract_line_parser(spark):
    # made-up extract lines: good, short, long, text in a number, bad date, quoted comma, empty fields
    lines = [
        ("a/sales_details_1.csv", 1, "h\r"),
        ("a/sales_details_1.csv", 2, "SO1,P1,7,20200101,20200102,20200103,10,1,10\r"),
        ("a/sales_details_1.csv", 3, "SO2,P2,7\r"),
        ("a/sales_details_1.csv", 4, "SO3,P3,7,1,2,3,4,5,6,7\r"),
        ("a/sales_details_1.csv", 5, "SO4,P4,x7,1,2,3,4,5,6\r"),
        ("a/sales_details_1.csv", 6, "\r"),
        ("a/sales_details_1.csv", 7, "SO5,,,,,,,,\r"),
        ("a/sales_details_1.csv", 8, "SO6,P6,99999999999999999999,1,2,3,4,5,6"),
        ("a/sales_details_1.csv", 9, "SO7,P7,7,1,2,3,4,5,6\r\r"),
        ("b/cust_info_1.csv", 1, "h"),
        ("b/cust_info_1.csv", 2, "1, CS1 ,A,B,M,F,2020-02-30"),
        ("b/cust_info_1.csv", 3, '2,"CS2,x",A,B,M,F,2020-02-03'),
        ("b/cust_info_1.csv", 4, "3,CS3,A,B,M,F,2020-02-03"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = {k: v.checkpoint() for k, v in X.parse_extract_lines(df).items()}
    counts = {r.file_name: (r.data_lines, r.loaded, r.rejected) for r in X.file_counts(parsed, df).collect()}
    assert counts == {"a/sales_details_1.csv": (7, 2, 5), "b/cust_info_1.csv": (3, 1, 2)}
    good = parsed["sales_details"].where(F.col("reason").isNull()).orderBy("line_no").collect()
    assert [r.sls_ord_num for r in good] == ["SO1", "SO5"]
    assert good[1].sls_prd_key is None and good[1].sls_cust_id is None
    assert parsed["cust_info"].where(F.col("reason").isNull()).first().cst_key == "CS3"
