"""Column-level rules: text normalisation and the cleansing of raw values."""

from .cleanse import (
    audit_stamp,
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    default_cost,
    extract_category_id,
    extract_product_number,
    is_bad_calendar_date,
    null_future_date,
    parse_int_date,
    prefer_master,
    repair_price,
    repair_sales,
    standardize_country,
    strip_hyphens,
    strip_nas_prefix,
)
from .text import decode, decode_any, is_negative_number, is_number, is_number_below, is_padded, match_key, norm

__all__ = [
    "audit_stamp", "decode_crm_gender", "decode_erp_gender", "decode_marital_status",
    "decode_product_line", "default_cost", "extract_category_id", "extract_product_number",
    "is_bad_calendar_date", "null_future_date", "parse_int_date", "prefer_master",
    "repair_price", "repair_sales", "standardize_country", "strip_hyphens", "strip_nas_prefix",
    "decode", "decode_any", "is_negative_number", "is_number", "is_number_below", "is_padded", "match_key", "norm",
]
