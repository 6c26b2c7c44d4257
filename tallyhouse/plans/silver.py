"""Silver layer: the six extracts cleansed, one builder per table.

Each builder reads only its own bronze table.  Customers and products shuffle
once by key (newest row per customer; validity ranges per product key); the
other four are a single projection with no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleanse as C
from ..functions.text import match_key
from ..operators.windows import close_validity, latest_per_key


def silver_customers(cust: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Drop NULL ids, keep each customer's newest row, trim names, decode codes.

    Newest means the latest ``cst_create_date`` (a NULL date ranks below every
    date); equal dates are decided by the smaller raw key, names and codes.
    """
    order = [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first()
        for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]
    newest = latest_per_key(cust.where(F.col("cst_id").isNotNull()), ["cst_id"], order)
    return cleanse_customer_rows(newest, as_of)


def cleanse_customer_rows(newest: DataFrame, as_of: _dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver projection of already-deduplicated raw customer rows (plus ``keep``)."""
    return newest.select(
        "cst_id",
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        C.audit_stamp(as_of).alias("dwh_create_date"),
        *keep,
    )


#: Order of the versions of one raw product key: start date, then the other raw columns.
PRODUCT_VERSION_ORDER = ("prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def silver_products(prd: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Split the raw key, default the cost, decode the line, derive end dates.

    A version ends the day before the next version of the same raw key starts
    (key compared by ``match_key``); the source end date is ignored.
    """
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_VERSION_ORDER]
    ranged = close_validity(prd, match_key("prd_key"), order, "prd_start_dt", "__end")
    return cleanse_product_rows(ranged, "__end", as_of)


def cleanse_product_rows(ranged: DataFrame, end_col: str, as_of: _dt.datetime,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver projection of raw product rows whose end date is in ``end_col`` (plus ``keep``)."""
    return ranged.select(
        "prd_id",
        C.extract_category_id("prd_key").alias("cat_id"),
        C.extract_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        C.default_cost("prd_cost").alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        "prd_start_dt",
        F.col(end_col).alias("prd_end_dt"),
        C.audit_stamp(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_sales(sales: DataFrame, as_of: _dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the integer dates and repair amounts and prices from raw values (plus ``keep``).

    One projection: both repairs read the raw sales, quantity and price.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return sales.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        C.repair_sales(s, q, p).alias("sls_sales"),
        F.col(q),
        C.repair_price(s, q, p).alias("sls_price"),
        C.audit_stamp(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_demographics(erp_cust: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Strip the ``NAS`` prefix, null future birth dates, standardise gender."""
    return erp_cust.select(
        C.strip_nas_prefix("cid").alias("cid"),
        C.null_future_date("bdate", as_of).alias("bdate"),
        C.decode_erp_gender("gen").alias("gen"),
        C.audit_stamp(as_of).alias("dwh_create_date"),
    )


def silver_locations(loc: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Remove hyphens from ids and standardise country names and codes."""
    return loc.select(
        C.strip_hyphens("cid").alias("cid"),
        C.standardize_country("cntry").alias("cntry"),
        C.audit_stamp(as_of).alias("dwh_create_date"),
    )


def silver_categories(cat: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Copy the categories unchanged, stamped with the load time."""
    return cat.select("id", "cat", "subcat", "maintenance", C.audit_stamp(as_of).alias("dwh_create_date"))


class Silver:
    """The six silver tables of one run.

    Built lazily from the bronze extracts, or - after a load - read from
    stored tables passed as ``stored`` (keyed by extract name), so later
    stages read the stored rows instead of recomputing them.
    """

    def __init__(self, bronze: dict[str, DataFrame], as_of: _dt.datetime,
                 stored: dict[str, DataFrame] | None = None):
        self.bronze = bronze
        self.as_of = as_of
        self.stored = stored or {}

    def _table(self, extract: str, build) -> DataFrame:
        if extract in self.stored:
            return self.stored[extract]
        return build(self.bronze[extract], self.as_of)

    @property
    def customers(self) -> DataFrame:
        return self._table("crm_cust_info", silver_customers)

    @property
    def products(self) -> DataFrame:
        return self._table("crm_prd_info", silver_products)

    @property
    def sales(self) -> DataFrame:
        return self._table("crm_sales_details", silver_sales)

    @property
    def demographics(self) -> DataFrame:
        return self._table("erp_cust_az12", silver_demographics)

    @property
    def locations(self) -> DataFrame:
        return self._table("erp_loc_a101", silver_locations)

    @property
    def categories(self) -> DataFrame:
        return self._table("erp_px_cat_g1v2", silver_categories)

    def by_extract(self) -> dict[str, DataFrame]:
        """Silver tables keyed by the name of the extract each one cleanses."""
        return {
            "crm_cust_info": self.customers,
            "crm_prd_info": self.products,
            "crm_sales_details": self.sales,
            "erp_cust_az12": self.demographics,
            "erp_loc_a101": self.locations,
            "erp_px_cat_g1v2": self.categories,
        }


# Reference SQL (DuckDB) stating what each silver table holds, with the run
# time fixed at 2025-01-01 00:00:00.  The tests compare each table with it.

SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END AS cst_gndr,
       cst_create_date, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
        cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id, replace(substr(raw_key, 1, 5), '-', '_') AS cat_id, substr(raw_key, 7) AS prd_key, prd_nm,
       coalesce(prd_cost, '0') AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
         WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
       prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(raw_key, ' ')) ORDER BY prd_start_dt ASC NULLS FIRST,
         prd_id ASC NULLS FIRST, raw_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST,
         prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) - 1 AS DATE) AS prd_end_dt,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (SELECT prd_id, prd_key AS raw_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM crm_prd_info) t
"""

SILVER_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 AND sls_order_dt > 0
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8 AND sls_ship_dt > 0
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8 AND sls_due_dt > 0
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price > 0 THEN sls_price
                 ELSE CAST(sls_sales AS BIGINT) // NULLIF(CAST(sls_quantity AS BIGINT), 0) END AS INTEGER) AS sls_price,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > TIMESTAMP '2025-01-01 00:00:00' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            ELSE trim(cntry, ' ') END AS cntry,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
"""

#: The six silver tables as DuckDB common table expressions, for composing
#: the reference SQL of gold tables, checks and reports.
SILVER_CTES = ",\n".join([
    f"silver_customers AS ({SILVER_CUSTOMERS_SQL})",
    f"silver_products AS ({SILVER_PRODUCTS_SQL})",
    f"silver_sales AS ({SILVER_SALES_SQL})",
    f"silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL})",
    f"silver_locations AS ({SILVER_LOCATIONS_SQL})",
    f"silver_categories AS ({SILVER_CATEGORIES_SQL})",
])
