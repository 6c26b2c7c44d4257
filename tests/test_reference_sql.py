"""Every job with reference SQL equals DuckDB's answer over the same tables."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.plans import gold, history, loads, mining, quality, reconciliation, reports, silver

from .compare import assert_same, duck
from .conftest import sf_dir

REFERENCE = {
    **{n: getattr(silver, f"{n.upper()}_SQL") for n in (
        "silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
        "silver_categories")},
    "dim_customers": gold.with_gold("SELECT * FROM dim_customers"),
    "dim_customers_left": gold.with_silver(gold.DIM_CUSTOMERS_LEFT_SQL),
    "dim_products": gold.with_gold("SELECT * FROM dim_products"),
    "fact_sales": gold.with_gold("SELECT * FROM fact_sales"),
    "sales_denormalized": gold.SALES_DENORMALIZED_SQL,
    **quality.CHECK_SQL,
    **reports.REPORT_SQL,
    "market_basket_pairs": gold.with_silver(mining.MARKET_BASKET_PAIRS_BODY),
    "silver_load": loads.SILVER_LOAD_SQL,
    "gold_publish": gold.with_gold(loads.GOLD_PUBLISH_BODY),
    "quality_audit": quality.QUALITY_AUDIT_SQL,
    "extract_ingest_quarantine": loads.EXTRACT_INGEST_QUARANTINE_SQL,
    "sales_by_product_version": history.SALES_BY_PRODUCT_VERSION_SQL,
    "revenue_reconciliation": reconciliation.REVENUE_RECONCILIATION_SQL,
    "late_arrival_profile": reconciliation.LATE_ARRIVAL_PROFILE_SQL,
}

# The dirtiest tables exercise every cleansing and check path.
ODD = ("silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
       "dim_customers", "dim_customers_left", "dim_products", "fact_sales", "check_fact_orphans",
       "check_product_date_order", "check_sales_measures", "check_erp_id_duplicates", "check_text_width",
       "bronze_profile", "quarantine_bad_sales_dates", "customer_report", "rfm_scores",
       "extract_ingest_quarantine", "sales_by_product_version", "sales_denormalized",
       "revenue_reconciliation", "late_arrival_profile", "category_margin_monthly")

_con = {}


def _duck(folder: str):
    if folder not in _con:
        _con[folder] = duck(sf_dir(folder))
    return _con[folder]


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sf0001(spark, name):
    folder = "sf0.001"
    assert_same(getattr(jobs, name)(spark, sf_dir(folder)), _duck(folder), REFERENCE[name])


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_on_odd_rows(spark, name):
    folder = "odd"
    assert_same(getattr(jobs, name)(spark, sf_dir(folder)), _duck(folder), REFERENCE[name])
