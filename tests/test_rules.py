"""Cleansing rules on hand-made values (all values below are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import cleanse as C

AS_OF = dt.datetime(2025, 1, 1)


def _apply(spark, values, rule, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]


@pytest.mark.parametrize("rule,cases", [
    (C.decode_marital_status, {" m": "Married", "S": "Single", "Married": "N/A", None: "N/A", "x": "N/A"}),
    (C.decode_crm_gender, {"f ": "Female", "M": "Male", "Male": "N/A", None: "N/A"}),
    (C.decode_product_line, {"R ": "Road", "s": "Other Sales", "M": "Mountain", "t": "Touring", None: "N/A"}),
    (C.decode_erp_gender, {" female ": "Female", "Male": "Male", "MALE": "Male", "": "N/A", " ": "N/A",
                           None: "N/A", "x": "N/A"}),
    (C.standardize_country, {"usa ": "United States", "united states": "United States", "de": "Germany",
                             " ": "N/A", "": "N/A", None: "N/A", " france": "france", "Australia\r": "Australia\r"}),
    (C.extract_category_id, {"AB-CD-X-1": "AB_CD", "AB": "AB", None: None}),
    (C.extract_product_number, {"AB-CD-X-1": "X-1", "AB": "", None: None}),
    (C.default_cost, {None: "0", "-5": "-5", "12.5": "12.5"}),
    (C.strip_nas_prefix, {"NASCU1": "CU1", "nasCU1": "CU1", "NASNAS1": "NAS1", "CU1": "CU1", None: None}),
    (C.strip_hyphens, {"CU-0-1": "CU01", "CU--1": "CU1", None: None}),
])
def test_text_rules(spark, rule, cases):
    assert _apply(spark, list(cases), rule) == list(cases.values())


def test_parse_int_date(spark):
    cases = {20130228: dt.date(2013, 2, 28), 20600101: dt.date(2060, 1, 1), 0: None, 1234: None,
             201302281: None, None: None, 20130231: None, -1234567: None, 20231301: None}
    assert _apply(spark, list(cases), C.parse_int_date, "int") == list(cases.values())


def test_bad_calendar_date(spark):
    cases = {20130231: True, 20231301: True, -1234567: True, 20130228: False, 0: False, None: False,
             123: False, 201302281: False}
    assert _apply(spark, list(cases), C.is_bad_calendar_date, "int") == list(cases.values())


def test_null_future_date(spark):
    cases = {dt.date(2025, 1, 2): None, dt.date(2025, 1, 1): dt.date(2025, 1, 1),
             dt.date(1915, 1, 1): dt.date(1915, 1, 1)}
    assert _apply(spark, list(cases), lambda c: C.null_future_date(c, AS_OF), "date") == list(cases.values())


# (sales, quantity, price) -> (sales out, price out)
SALES_CASES = [
    ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)), ((25, 2, 10), (20, 10)),
    ((20, 2, None), (20, 10)), ((20, 2, -10), (20, 10)), ((25, 2, None), (25, 12)), ((30, 2, -10), (20, 15)),
    ((20, 2, 0), (0, 10)), ((None, 2, -10), (20, None)), ((20, 0, None), (20, None)),
    ((-7, 2, None), (None, -3)), ((None, 2, None), (None, None)), ((20, None, 10), (20, 10)),
]


def test_sales_repair(spark):
    df = spark.createDataFrame([(i, *c[0]) for i, c in enumerate(SALES_CASES)], "i int, s int, q int, p int")
    got = df.orderBy("i").select(C.repair_sales("s", "q", "p"), C.repair_price("s", "q", "p")).collect()
    assert [tuple(r) for r in got] == [c[1] for c in SALES_CASES]


def test_prefer_master(spark):
    df = spark.createDataFrame([(1, "Male", "Female"), (2, "N/A", "Female"), (3, "N/A", None), (4, None, None)],
                               "i int, m string, f string")
    got = [r[0] for r in df.orderBy("i").select(C.prefer_master("m", "f")).collect()]
    assert got == ["Male", "Female", "N/A", "N/A"]


def _reference_date(v):
    """yyyyMMdd by the calendar, in plain Python."""
    if v is None or v <= 0 or len(str(v)) != 8:
        return None
    try:
        return dt.date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


def test_parse_int_date_matches_calendar_on_random_values(spark):
    import random
    rng = random.Random(7)
    values = [rng.randint(-99_999_999, 999_999_999) for _ in range(3000)]
    values += [rng.randint(10_000_101, 99_991_231) for _ in range(3000)]
    values += [y * 10000 + m * 100 + d for y in (1900, 2000, 2023, 2024, 9999) for m in range(0, 14)
               for d in (0, 1, 28, 29, 30, 31, 32)]
    values += [None, 0, -1, 1, 10_000_000, 99_999_999, 2_147_483_647, -2_147_483_648]
    got = _apply(spark, values, C.parse_int_date, "int")
    assert got == [_reference_date(v) for v in values]
