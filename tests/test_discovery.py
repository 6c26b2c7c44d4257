"""Keys, references and version differences against brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import discovery
from tallyhouse.plans.discovery import key_discovery, reference_discovery, silver_references, table_keys
from tallyhouse.plans.silver import Silver
from tallyhouse.plans.versions import version_diff
from tallyhouse.schemas import BRONZE
from tallyhouse.sources.tables import Extracts

from .conftest import sf_dir


def _keys(name, columns, rows):
    rows = set(map(tuple, rows))
    sets = [s for n in range(1, len(columns) + 1) for s in combinations(range(len(columns)), n)]
    counts = {s: len({tuple(r[i] for i in s) for r in rows}) for s in sets}
    for strict, least in ((True, 100), (False, 99)):
        keys = []
        for s in sets if rows else ():
            if 100 * counts[s] >= least * len(rows) and not any(set(k) <= set(s) for k in keys):
                keys.append(s)
                yield name, tuple(columns[i] for i in s), strict, counts[s]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keys_equal_brute_force(spark, folder):
    tables = Extracts(spark, sf_dir(folder)).bronze()
    if folder == "odd":  # the sales extract is covered by the smaller folder
        del tables["crm_sales_details"]
    want = {k for name, df in tables.items() for k in _keys(name, df.columns, df.collect())}
    assert {(r[0], tuple(r[1]), r[2], r[3]) for r in key_discovery(tables).collect()} == want


def test_keys_of_few_and_repeated_rows(spark):
    schema = "a int, b string, c int"
    rows = [(1, None, 1), (None, "1", 1), (1, "1", 1), (1, "1", 1)]
    tables = {"none": spark.createDataFrame([], schema), "one": spark.createDataFrame(rows[:1] * 3, schema),
              "some": spark.createDataFrame(rows, schema)}
    want = {k for name, df in tables.items() for k in _keys(name, df.columns, df.collect())}
    assert {(r[0], tuple(r[1]), r[2], r[3]) for r in key_discovery(tables).collect()} == want
    assert ("some", ("a", "b"), True, 3) in want and not any(k[0] == "none" for k in want)


@pytest.mark.parametrize("block_rows", [7, 100])
def test_keys_of_many_blocks_and_frequent_values(spark, block_rows):
    # made-up rows: "often" and NULL fill more than a block in one column, and together with a second one
    rows = [(i if i % 3 else None, "often" if i % 4 else f"v{i}", i % 5 or None, i // 2) for i in range(400)]
    rows += [(None, "often", None, i) for i in range(300, 340)] + [(1, None, 1, 0), (None, "1", 1, 0)]
    df = spark.createDataFrame(rows, "a int, b string, c int, d bigint")
    found = {("t", tuple(columns), strict, n) for columns, strict, n in table_keys(df, block_rows=block_rows)}
    assert found == set(_keys("t", df.columns, rows))


def test_no_block_holds_a_large_table(spark, monkeypatch):
    sizes = []
    count_in_blocks = discovery._count_in_blocks

    def noted(rows, fixed, blocks):
        sizes.extend(r["count"] for r in rows.groupBy(F.pmod(F.xxhash64(*rows.columns[:fixed]), F.lit(blocks))).count().collect())
        return count_in_blocks(rows, fixed, blocks)

    monkeypatch.setattr(discovery, "_count_in_blocks", noted)
    df = spark.range(3000).select("id", (F.col("id") % 2).alias("half"), F.lit(None).cast("int").alias("none"))
    assert table_keys(df, block_rows=200) == [(["id"], True, 3000), (["id"], False, 3000)]
    assert max(sizes) < 400


def _references(tables, min_share):
    held = {}
    for table, df in tables.items():
        for f in df.schema:
            kind = {"string": "text", "date": "date", "int": "integer", "bigint": "integer"}[f.dataType.simpleString()]
            values = {r[0] for r in df.select(f.name).collect()} - {None}
            held[table, f.name] = kind, {v.rstrip(" ").upper() if kind == "text" else v for v in values}
    for (t, c), (kind, values) in held.items():
        for (u, d), (other, theirs) in held.items():
            if t != u and kind == other and values and len(values & theirs) / len(values) >= min_share:
                yield t, c, u, d, len(values), len(values & theirs)


def test_references_equal_brute_force(spark):
    silver = Silver(Extracts(spark, sf_dir("odd")).bronze(), dt.datetime(2025, 1, 1))
    tables = {"crm_cust_info": silver.customers, "crm_prd_info": silver.products, "crm_sales_details": silver.sales,
              "erp_cust_az12": silver.demographics, "erp_loc_a101": silver.locations, "erp_px_cat_g1v2": silver.categories}
    want = set(_references({name: df.drop("dwh_create_date") for name, df in tables.items()}, 0.9))
    found = silver_references(silver).collect()
    assert {tuple(r)[:6] for r in found} == want and len(found) == len(want)
    assert ("crm_sales_details", "sls_cust_id", "crm_cust_info", "cst_id") in {w[:4] for w in want}


def test_references_between_many_columns(spark):
    wide = spark.range(5).select(*[(F.col("id") + i).alias(f"c{i}") for i in range(70)])
    tables = {"wide": wide, "few": spark.createDataFrame([(66,), (70,), (None,)], "x int"),
              "empty": spark.createDataFrame([], "y int")}
    assert {tuple(r)[:6] for r in reference_discovery(tables, 1.0).collect()} == {("few", "x", "wide", "c66", 2, 2)}


def _changes(old, new):
    orders = {r[0] for r in [*old, *new]}
    for order in orders:
        a, b = (Counter(r for r in rows if r[0] == order) for rows in (old, new))
        if a != b:
            change = "added" if not a else "removed" if not b else "changed"
            yield order, change, a.total(), b.total(), (b - a).total(), (a - b).total()


@pytest.mark.parametrize("parts", [1, 7, 1 << 16])
def test_version_difference_equals_brute_force(spark, parts):
    schema = BRONZE["crm_sales_details"]
    rows = [tuple(r) for r in Extracts(spark, sf_dir("odd")).crm_sales_details.limit(3000).collect()]
    base = ("A", "p", 1, None, 20240101, 20240102, 5, 1, 5)  # made-up lines whose values only change places
    moved = ("A", "p", 1, 20240101, None, 20240102, 5, 1, 5)
    old = rows[:2500] + [base, base, ("B", *base[1:]), (None, *base[1:])]
    new = rows[300:] + rows[400:450] + [moved, moved, ("b", *base[1:]), (None, *moved[1:])]
    a, b = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    assert {tuple(r) for r in version_diff(a, b, "sls_ord_num", parts).collect()} == set(_changes(old, new))
    assert {tuple(r) for r in version_diff(b, a, "sls_ord_num", parts).collect()} == set(_changes(new, old))
    assert version_diff(a, a.repartition(5), "sls_ord_num", parts).isEmpty()
    assert version_diff(a.limit(0), a.limit(0), "sls_ord_num", parts).isEmpty()
