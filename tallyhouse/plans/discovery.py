"""What nobody declared: the keys of a table, and the columns that refer to another table's.

The work on the driver is over columns, of which a table has few. Rows are counted by Spark's
tasks, those for keys in blocks of bounded size.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import match_key
from ..session import new_work_dir
from .silver import Silver

KEYS = "table_name string, key_columns array<string>, strict boolean, combinations bigint"
Columns = frozenset[str]

#: Rows that are compared in one piece, on average.
BLOCK_ROWS = 1 << 17


def _combinations(block: pa.Table, fixed: int) -> Iterator[tuple[int, int]]:
    """The different combinations in ``block`` of every set (as bits) that holds its first ``fixed`` columns.

    Sets grow by one column at a time.  A row whose values no other row shares
    stays alone in all larger sets, so only the other rows are looked at again.
    """
    columns = [c.combine_chunks().dictionary_encode(null_encoding="encode") for c in block.columns]
    codes = [c.indices.to_numpy().astype(np.int64) for c in columns]

    def split(i: int, rows: np.ndarray, group: np.ndarray, alone: int) -> tuple[int, np.ndarray, np.ndarray, int]:
        values = group * len(columns[i].dictionary) + codes[i][rows]
        _, group, sizes = np.unique(values, return_inverse=True, return_counts=True)
        alike = sizes[group] > 1
        return alone + len(sizes), rows[alike], group[alike], alone + int(np.sum(sizes == 1))

    def larger(held: int, first: int, *state) -> Iterator[tuple[int, int]]:
        for i in range(first, len(codes)):
            found, *rest = split(i, *state)
            yield held | 1 << i, found
            yield from larger(held | 1 << i, i + 1, *rest)

    state = [np.arange(block.num_rows), np.zeros(block.num_rows, np.int64), 0]
    for i in range(fixed):
        found, *state = split(i, *state)
    if fixed:
        yield (1 << fixed) - 1, found
    yield from larger((1 << fixed) - 1, fixed, *state)


def _count_in_blocks(rows: DataFrame, fixed: int, blocks: int) -> Counter[Columns]:
    """The different combinations of every set that holds the first ``fixed`` columns.

    Rows that agree on these columns are in the same block, so the blocks'
    numbers add up.
    """
    def count(block: pa.Table) -> pa.Table:
        sets, found = zip(*_combinations(block.drop_columns("__block"), fixed))
        return pa.table({"columns": pa.array(sets, pa.int64()), "found": pa.array(found, pa.int64())})

    names = rows.columns
    block = F.pmod(F.xxhash64(*names[:fixed]), F.lit(blocks)) if fixed else F.lit(0)
    counted = rows.withColumn("__block", block).groupBy("__block").applyInArrow(count, "columns long, found long")
    return Counter({frozenset(c for i, c in enumerate(names) if r["columns"] >> i & 1): r["found"]
                    for r in counted.groupBy("columns").agg(F.sum("found").alias("found")).collect()})


def _count_sets(rows: DataFrame, total: int, fixed: list[str], free: list[str], may_repeat: int,
                block_rows: int) -> Counter[Columns]:
    """The different combinations of the sets that hold all ``fixed`` and some ``free`` columns.

    The sets with the first free column are counted in blocks of rows that
    agree on it, then those with the second but not the first, and so on.  It
    ends when all columns left together repeat in more than ``may_repeat`` rows:
    so does each set of them.  Such sets are missing or have too low a number.
    Values with too many rows for a block are split by one more column.
    """
    counted = Counter()
    for i, column in enumerate(free):
        keys, others = [*fixed, column], free[i + 1:]
        left = rows.select(*keys, *others)
        if (fixed or i) and total - left.distinct().count() > may_repeat:
            break
        path = new_work_dir(rows.sparkSession, "frequent-values")
        left.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > block_rows).write.parquet(path)
        frequent = rows.sparkSession.read.parquet(path)
        values, held = frequent.agg(F.count(F.lit(1)), F.coalesce(F.sum("__rows"), F.lit(0))).first()
        same = functools.reduce(Column.__and__, (left[c].eqNullSafe(frequent[c]) for c in keys))
        rare = left.join(F.broadcast(frequent), same, "left_anti") if values else left
        counted += _count_in_blocks(rare, len(keys), total // block_rows + 1)
        if values:
            counted[frozenset(keys)] += values
            often = left.join(F.broadcast(frequent), same, "left_semi")
            counted += _count_sets(often, held, keys, others, may_repeat, block_rows)
    return counted


def _minimal(sets: Iterable[Columns]) -> Iterator[Columns]:
    sets = set(sets)
    return (s for s in sets if not any(other < s for other in sets))


def table_keys(df: DataFrame, near_percent: int = 99, block_rows: int = BLOCK_ROWS) -> list[tuple[list[str], bool, int]]:
    """(columns, strict, combinations) of every smallest strict key and every smallest near key of ``df``.

    Repeated rows count once.  A strict key tells all different rows apart; a
    near key forms at least ``near_percent`` % as many combinations as there are
    different rows.  All sets of columns can come up, so this is for tables of up
    to about fifteen columns.  A table of up to ``block_rows`` rows is one block.
    """
    spark, names = df.sparkSession, df.columns
    path = new_work_dir(spark, "different-rows")
    df.distinct().write.parquet(path)
    rows = spark.read.parquet(path)
    total, *values = rows.agg(F.count(F.lit(1)), *[F.approx_count_distinct(c) for c in names]).first()
    if not total:
        return []
    if total <= block_rows:
        counted = _count_in_blocks(rows, 0, 1)
    else:  # columns with many values first: the others are soon too few to be a key
        order = [c for _, c in sorted(zip(values, names), reverse=True)]
        counted = _count_sets(rows, total, [], order, total * (100 - near_percent) // 100, block_rows)
    found = []
    for strict, enough in ((True, 100), (False, near_percent)):
        keys = _minimal(s for s, n in counted.items() if 100 * n >= enough * total)
        found += [([c for c in names if c in s], strict, counted[s]) for s in keys]
    return found


def key_discovery(tables: dict[str, DataFrame], near_percent: int = 99) -> DataFrame:
    """All smallest strict and near keys of each table, see :func:`table_keys`."""
    spark: SparkSession = next(iter(tables.values())).sparkSession
    found = [(name, *key) for name, df in tables.items() for key in table_keys(df, near_percent)]
    return spark.createDataFrame(found, KEYS)


# References between tables

def _comparable(field: T.StructField) -> tuple[str, Column] | None:
    """The kind of a column's values and the text they are compared as; None for other types."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return "text", match_key(c)
    if isinstance(field.dataType, T.DateType):
        return "date", c.cast("string")
    if isinstance(field.dataType, T.IntegralType):
        return "integer", c.cast("string")
    return None


def reference_discovery(tables: dict[str, DataFrame], min_share: float = 0.9) -> DataFrame:
    """Ordered pairs of columns of different tables where at least ``min_share`` of the first one's
    distinct values occur in the second.

    Every value is sent once to one place, which notes as bits the columns that
    hold it.  Values with the same columns are then counted together, so pairs
    are only built for the few different sets of columns.  NULL is no value.
    """
    columns, holders = [], None
    for table, df in tables.items():
        entries = []
        for field in df.schema:
            if found := _comparable(field):
                kind, value = found
                entries.append(F.struct(F.lit(kind).alias("kind"), value.alias("value"), F.lit(len(columns)).alias("at")))
                columns.append((len(columns), table, field.name))
        values = df.select(F.explode(F.array(*entries)).alias("v")).select("v.*").where("value IS NOT NULL")
        holders = values if holders is None else holders.unionByName(values)
    word = lambda w: F.bit_or(F.when(F.floor(F.col("at") / 63) == w, F.expr("shiftleft(1L, at % 63)")).otherwise(F.lit(0)))
    words = [f"columns_{w}" for w in range(len(columns) // 63 + 1)]
    held = holders.groupBy("kind", "value").agg(*[word(w).alias(name) for w, name in enumerate(words)])
    alike = held.groupBy(*words).agg(F.count(F.lit(1)).alias("n"))
    has = [F.when(F.expr(f"shiftright({words[i // 63]}, {i % 63}) & 1") == 1, F.struct(
        F.lit(i).alias("at"), F.lit(table).alias("table"), F.lit(name).alias("column"))) for i, table, name in columns]
    sets = alike.select("n", F.filter(F.array(*has), lambda c: c.isNotNull()).alias("both"))
    pairs = sets.select("n", F.explode("both").alias("a"), "both").select("n", "a", F.explode("both").alias("b"))
    found = pairs.groupBy("a", "b").agg(F.sum("n").alias("found_values"))
    own = found.where("a.at = b.at").select(F.col("a.at").alias("at"), F.col("found_values").alias("distinct_values"))
    share = F.col("found_values") / F.col("distinct_values")
    return found.where("a.table <> b.table").join(own, F.col("a.at") == own["at"]).select(
        F.col("a.table").alias("from_table"), F.col("a.column").alias("from_column"), F.col("b.table").alias("to_table"),
        F.col("b.column").alias("to_column"), "distinct_values", "found_values", share.alias("share")).where(F.col("share") >= min_share)


def silver_references(silver: Silver, min_share: float = 0.9) -> DataFrame:
    """The references between the six silver tables, named by their extracts."""
    tables = {"crm_cust_info": silver.customers, "crm_prd_info": silver.products, "crm_sales_details": silver.sales,
              "erp_cust_az12": silver.demographics, "erp_loc_a101": silver.locations, "erp_px_cat_g1v2": silver.categories}
    return reference_discovery({name: df.drop("dwh_create_date") for name, df in tables.items()}, min_share)
