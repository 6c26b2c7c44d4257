"""Gold layer: customer and product dimensions and the sales fact.

Dimensions are numbered with gap-free surrogate keys by
:func:`~tallyhouse.operators.windows.surrogate_key`, which stores the numbered
rows once, so a fact and the dimensions it is read with always agree on keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleanse import prefer_master
from ..functions.text import match_key
from ..operators.windows import surrogate_key
from ..session import new_work_dir
from .silver import SILVER_CTES, Silver

DIM_CUSTOMER_COLUMNS = ("customer_id", "customer_number", "customer_firstname", "customer_lastname",
                        "marital_status", "new_gen", "create_date", "birthdate", "country")
DIM_PRODUCT_COLUMNS = ("product_id", "product_number", "product_name", "category_id", "category",
                       "sub_category", "maintenance", "cost", "product_line", "start_date")
FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
                "sales_amount", "quantity", "price")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  location_join: str = "right") -> DataFrame:
    """Customers with demographics (left join) and locations (``location_join``).

    The default right join follows the warehouse's published definition:
    customers without a location drop out and locations without a customer
    appear with NULL customer fields.  ``"left"`` keeps every customer.
    Keeps the location id as ``__loc_cid`` for ordering.
    """
    c = customers.alias("c")
    d = demographics.select(F.col("cid").alias("__d_cid"), "bdate", F.col("gen").alias("__d_gen"))
    loc = locations.select(F.col("cid").alias("__loc_cid"), "cntry")
    joined = (c.join(d, match_key(F.col("c.cst_key")) == match_key(d["__d_cid"]), "left")
              .join(loc, match_key(F.col("c.cst_key")) == match_key(loc["__loc_cid"]), location_join))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("customer_firstname"),
        F.col("cst_lastname").alias("customer_lastname"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_master(F.col("cst_gndr"), F.col("__d_gen")).alias("new_gen"),
        F.col("cst_create_date").alias("create_date"),
        F.col("bdate").alias("birthdate"),
        F.col("cntry").alias("country"),
        "__loc_cid",
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  location_join: str = "right") -> DataFrame:
    """The customer dimension, numbered by id (NULLs first), location id, then the rest."""
    rows = customer_rows(customers, demographics, locations, location_join)
    order = [F.col("customer_id").asc_nulls_first(), F.col("__loc_cid").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_COLUMNS[1:]]
    keyed = surrogate_key(rows, order, "customer_key")
    return keyed.select("customer_key", *DIM_CUSTOMER_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (NULL end date) with their category."""
    p = products.where(F.col("prd_end_dt").isNull())
    k = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", F.col("maintenance").alias("__maint"))
    joined = p.join(k, match_key(p["cat_id"]) == match_key(k["__cat_id"]), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        F.col("__maint").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension, numbered by start date, product number, then the rest."""
    rows = product_rows(products, categories)
    first = ("start_date", "product_number")
    rest = [c for c in DIM_PRODUCT_COLUMNS if c not in first]
    order = [F.col(c).asc_nulls_first() for c in (*first, *rest)]
    keyed = surrogate_key(rows, order, "product_key")
    return keyed.select("product_key", *DIM_PRODUCT_COLUMNS)


def sales_with_dimensions(sales: DataFrame, products: DataFrame, customers: DataFrame,
                          customers_first: bool = True) -> DataFrame:
    """Silver sales under the fact's column names, next to all columns of both dimensions.

    Dimension columns carry the prefix ``prod_`` or ``cust_``.  A sale takes the
    current product version whatever its date; unmatched sales keep NULLs; a
    number or id held twice in a dimension multiplies the sale.

    Where there are too many customers to broadcast, the sales are shuffled to
    them.  By default that comes first, so that the long product texts are not
    shuffled with every sale.  A result that takes only keys is smaller the
    other way round: a product key is shorter than the number it replaces.
    """
    p, c = _prefixed(products, "prod_"), _prefixed(customers, "cust_")
    joins = [(p, match_key(sales["sls_prd_key"]) == match_key(p["prod_product_number"])),
             (c, sales["sls_cust_id"] == c["cust_customer_id"])]
    joined = sales
    for dimension, matches in reversed(joins) if customers_first else joins:
        joined = joined.join(dimension, matches, "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *p.columns, *c.columns,
    )


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def _with_keys(wide: DataFrame) -> DataFrame:
    return wide.withColumns({"product_key": F.col("prod_product_key"), "customer_key": F.col("cust_customer_key")})


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales with source keys replaced by dimension surrogate keys."""
    return _with_keys(sales_with_dimensions(sales, products, customers, customers_first=False)).select(*FACT_COLUMNS)


def with_attributes(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows next to all columns of both dimensions, found by surrogate key."""
    p, c = _prefixed(products, "prod_"), _prefixed(customers, "cust_")
    return (facts.join(c, F.col("customer_key") == F.col("cust_customer_key"), "left")
            .join(p, F.col("product_key") == F.col("prod_product_key"), "left"))


def sales_denormalized(gold: Gold) -> DataFrame:
    """Each fact row with product and customer attributes."""
    return gold.wide_sales.select(
        *FACT_COLUMNS,
        *[F.col(f"prod_{c}").alias(c) for c in ("product_number", "product_name", "category", "sub_category",
                                                "product_line")],
        F.col("cust_customer_number").alias("customer_number"), F.col("cust_country").alias("country"),
        F.col("cust_new_gen").alias("gender"), F.col("cust_birthdate").alias("birthdate"))


class Gold:
    """Dimensions and fact of one run, each built (and numbered) once.

    ``stored`` may hold already-published ``dim_customers``, ``dim_products``
    and ``fact_sales`` of one run, which are then read instead of rebuilt.
    """

    def __init__(self, silver: Silver, location_join: str = "right",
                 stored: dict[str, DataFrame] | None = None):
        self.silver = silver
        self.location_join = location_join
        self.stored = stored or {}

    @cached_property
    def customers(self) -> DataFrame:
        if "dim_customers" in self.stored:
            return self.stored["dim_customers"]
        s = self.silver
        return dim_customers(s.customers, s.demographics, s.locations, self.location_join)

    @cached_property
    def products(self) -> DataFrame:
        if "dim_products" in self.stored:
            return self.stored["dim_products"]
        return dim_products(self.silver.products, self.silver.categories)

    @cached_property
    def sales(self) -> DataFrame:
        if "fact_sales" in self.stored:
            return self.stored["fact_sales"]
        return fact_sales(self.silver.sales, self.products, self.customers)

    @cached_property
    def wide_sales(self) -> DataFrame:
        """Fact rows with all columns of both dimensions, each dimension joined once."""
        if "fact_sales" not in self.stored:
            return _with_keys(sales_with_dimensions(self.silver.sales, self.products, self.customers))
        return with_attributes(self.sales, self.products, self.customers)

    @cached_property
    def orphans(self) -> DataFrame:
        """Fact rows that reach no customer or no product, stored once; found by the dimensions' keys alone."""
        if "fact_sales" in self.stored:
            p = self.products.select(F.col("product_key").alias("__p"))
            c = self.customers.select(F.col("customer_key").alias("__c"))
            found = self.sales.join(p, F.col("product_key") == F.col("__p"), "left").join(
                c, F.col("customer_key") == F.col("__c"), "left").where("__p IS NULL OR __c IS NULL")
        else:  # these keys come from the dimensions themselves
            found = self.sales.where("product_key IS NULL OR customer_key IS NULL")
        path = new_work_dir(self.sales.sparkSession, "orphans")
        found.select(*FACT_COLUMNS).write.parquet(path)
        return self.sales.sparkSession.read.parquet(path)

    # The same rows without surrogate keys, for results that show none: nothing is numbered or stored.

    @cached_property
    def customer_rows(self) -> DataFrame:
        if "dim_customers" in self.stored:
            return self.customers
        s = self.silver
        return customer_rows(s.customers, s.demographics, s.locations, self.location_join).drop("__loc_cid")

    @cached_property
    def product_rows(self) -> DataFrame:
        if "dim_products" in self.stored:
            return self.products
        return product_rows(self.silver.products, self.silver.categories)

    @cached_property
    def sales_rows(self) -> DataFrame:
        if "fact_sales" in self.stored:
            return self.wide_sales
        return sales_with_dimensions(self.silver.sales, self.product_rows, self.customer_rows)

    def by_name(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.customers, "dim_products": self.products, "fact_sales": self.sales}


# Reference SQL (DuckDB) for the gold tables, composed over SILVER_CTES.

def _mk(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


CUSTOMER_ROWS_SQL = f"""
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS customer_firstname,
       c.cst_lastname AS customer_lastname, c.cst_marital_status AS marital_status,
       coalesce(nullif(c.cst_gndr, 'N/A'), d.gen, 'N/A') AS new_gen, c.cst_create_date AS create_date,
       d.bdate AS birthdate, l.cntry AS country, l.cid AS loc_cid
FROM silver_customers c
LEFT JOIN silver_demographics d ON {_mk('c.cst_key')} = {_mk('d.cid')}
{{how}} JOIN silver_locations l ON {_mk('c.cst_key')} = {_mk('l.cid')}
"""

_CUSTOMER_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ("customer_id", "loc_cid", *DIM_CUSTOMER_COLUMNS[1:]))
_PRODUCT_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in (
    "start_date", "product_number", "product_id", "product_name", "category_id", "category", "sub_category",
    "maintenance", "cost", "product_line"))


def _dim_customers_sql(how: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {_CUSTOMER_ORDER}) AS BIGINT) AS customer_key,
       {', '.join(DIM_CUSTOMER_COLUMNS)}
FROM ({CUSTOMER_ROWS_SQL.format(how=how)}) t
"""


DIM_CUSTOMERS_SQL = _dim_customers_sql("RIGHT")
DIM_CUSTOMERS_LEFT_SQL = _dim_customers_sql("LEFT")

DIM_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_PRODUCT_ORDER}) AS BIGINT) AS product_key, {', '.join(DIM_PRODUCT_COLUMNS)}
FROM (SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
             p.cat_id AS category_id, k.cat AS category, k.subcat AS sub_category, k.maintenance AS maintenance,
             p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
      FROM silver_products p LEFT JOIN silver_categories k ON {_mk('p.cat_id')} = {_mk('k.id')}
      WHERE p.prd_end_dt IS NULL) t
"""

FACT_SALES_SQL = f"""
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON {_mk('s.sls_prd_key')} = {_mk('p.product_number')}
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
"""

#: Silver and gold tables as DuckDB common table expressions.
GOLD_CTES = ",\n".join([
    SILVER_CTES,
    f"dim_customers AS ({DIM_CUSTOMERS_SQL})",
    f"dim_products AS ({DIM_PRODUCTS_SQL})",
    f"fact_sales AS ({FACT_SALES_SQL})",
])

SALES_DENORMALIZED_SQL = f"""
WITH {GOLD_CTES}
SELECT f.*, p.product_number, p.product_name, p.category, p.sub_category, p.product_line,
       c.customer_number, c.country, c.new_gen AS gender, c.birthdate
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
"""


def _with(ctes: str, select_sql: str) -> str:
    body = select_sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def with_gold(select_sql: str) -> str:
    """A complete DuckDB query: the silver and gold CTEs, then ``select_sql``
    (which may open with CTEs of its own)."""
    return _with(GOLD_CTES, select_sql)


def with_silver(select_sql: str) -> str:
    """A complete DuckDB query: the silver CTEs, then ``select_sql``."""
    return _with(SILVER_CTES, select_sql)
