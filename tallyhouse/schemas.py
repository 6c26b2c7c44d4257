"""Fixed schemas of the warehouse layers.  Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Bronze: the extracts as delivered, in their column order (also the CSV order).
BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D)),
    "crm_prd_info": _struct(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", S), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D)),
    "crm_sales_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I)),
    "erp_cust_az12": _struct(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _struct(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _struct(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

#: Load order of the extracts: CRM first, then ERP.
EXTRACTS = tuple(BRONZE)

SILVER = {
    "crm_cust_info": _struct(*[(f.name, f.dataType) for f in BRONZE["crm_cust_info"]], ("dwh_create_date", TS)),
    "crm_prd_info": _struct(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", S), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D), ("dwh_create_date", TS)),
    "crm_sales_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I), ("dwh_create_date", TS)),
    "erp_cust_az12": _struct(("cid", S), ("bdate", D), ("gen", S), ("dwh_create_date", TS)),
    "erp_loc_a101": _struct(("cid", S), ("cntry", S), ("dwh_create_date", TS)),
    "erp_px_cat_g1v2": _struct(("id", S), ("cat", S), ("subcat", S), ("maintenance", S), ("dwh_create_date", TS)),
}

DIM_CUSTOMERS = _struct(
    ("customer_key", L), ("customer_id", L), ("customer_number", S), ("customer_firstname", S),
    ("customer_lastname", S), ("marital_status", S), ("new_gen", S), ("create_date", D),
    ("birthdate", D), ("country", S))

DIM_PRODUCTS = _struct(
    ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
    ("category_id", S), ("category", S), ("sub_category", S), ("maintenance", S), ("cost", S),
    ("product_line", S), ("start_date", D))

FACT_SALES = _struct(
    ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
    ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I), ("price", I))

#: The declared columns of every named warehouse table, by layer.
LAYERS = {
    "bronze": BRONZE,
    "silver": SILVER,
    "gold": {"dim_customers": DIM_CUSTOMERS, "dim_products": DIM_PRODUCTS, "fact_sales": FACT_SALES},
}

#: Declared width of every text column in the typed warehouse tables.
TEXT_WIDTH = 50
