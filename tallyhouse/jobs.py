"""Warehouse jobs, one function per job, each taking ``(spark, extracts_dir)``.

``extracts_dir`` holds one Parquet table per extract (``crm_cust_info.parquet``
and so on).  The run time comes from the session (see
:func:`tallyhouse.session.run_as_of`).  Every job returns a DataFrame.  Jobs that
number rows or store tables run Spark jobs before they return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans.gold import Gold, sales_denormalized as _sales_denormalized
from .plans import approx as _approx
from .plans import discovery as _discovery
from .plans import history as _history
from .plans import identity as _identity
from .plans import loads as _loads
from .plans import mining as _mining
from .plans import modeling as _modeling
from .plans import quality as _q
from .plans import recommendations as _recommendations
from .plans import reconciliation as _reconciliation
from .plans import reports as _r
from .plans.silver import Silver
from .session import new_work_dir, run_as_of
from .sources.tables import Extracts
from .sources.warehouse import Warehouse, new_run_id


def load_silver(spark: SparkSession, extracts_dir: str) -> Silver:
    """Silver tables of this session's run over the extracts in ``extracts_dir``."""
    return Silver(Extracts(spark, extracts_dir).bronze(), run_as_of(spark))


def load_gold(spark: SparkSession, extracts_dir: str, location_join: str = "right") -> Gold:
    return Gold(load_silver(spark, extracts_dir), location_join)


# Silver

def silver_customers(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return load_silver(spark, extracts_dir).customers


def silver_products(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return load_silver(spark, extracts_dir).products


def silver_sales(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return load_silver(spark, extracts_dir).sales


def silver_demographics(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return load_silver(spark, extracts_dir).demographics


def silver_locations(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return load_silver(spark, extracts_dir).locations


def silver_categories(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return load_silver(spark, extracts_dir).categories


# Gold

def dim_customers(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return load_gold(spark, extracts_dir).customers


def dim_customers_left(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The customer dimension keeping every CRM customer (left location join)."""
    return load_gold(spark, extracts_dir, location_join="left").customers


def dim_products(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return load_gold(spark, extracts_dir).products


def fact_sales(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return load_gold(spark, extracts_dir).sales


def sales_denormalized(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _sales_denormalized(load_gold(spark, extracts_dir))


# Quality checks

def check_customer_id(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_customer_id(load_silver(spark, extracts_dir))


def check_customer_number_spaces(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_customer_number_spaces(load_silver(spark, extracts_dir))


def domain_marital_status(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.domain_marital_status(load_silver(spark, extracts_dir))


def check_product_id(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_product_id(load_silver(spark, extracts_dir))


def check_product_name_spaces(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_product_name_spaces(load_silver(spark, extracts_dir))


def check_product_cost(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_product_cost(load_silver(spark, extracts_dir))


def domain_product_line(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.domain_product_line(load_silver(spark, extracts_dir))


def check_product_date_order(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_product_date_order(load_silver(spark, extracts_dir))


def check_raw_due_date(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_raw_due_date(load_silver(spark, extracts_dir))


def check_sales_date_order(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_sales_date_order(load_silver(spark, extracts_dir))


def check_sales_measures(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_sales_measures(load_silver(spark, extracts_dir))


def check_birthdate_range(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_birthdate_range(load_silver(spark, extracts_dir))


def domain_gender(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.domain_gender(load_silver(spark, extracts_dir))


def domain_country(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.domain_country(load_silver(spark, extracts_dir))


def check_category_spaces(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_category_spaces(load_silver(spark, extracts_dir))


def domain_maintenance(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.domain_maintenance(load_silver(spark, extracts_dir))


def check_customer_key_unique(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_customer_key_unique(load_gold(spark, extracts_dir))


def check_product_key_unique(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_product_key_unique(load_gold(spark, extracts_dir))


def check_fact_orphans(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_fact_orphans(load_gold(spark, extracts_dir))


def check_bronze_customer_id(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_bronze_customer_id(Extracts(spark, extracts_dir).bronze())


def check_erp_id_duplicates(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_erp_id_duplicates(load_silver(spark, extracts_dir))


def check_product_number_fanout(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_product_number_fanout(load_gold(spark, extracts_dir))


def check_fact_fanout(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_fact_fanout(load_gold(spark, extracts_dir))


def check_location_conflicts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """ERP location ids whose repeated rows disagree on the country."""
    return _q.check_location_conflicts(load_silver(spark, extracts_dir))


def check_text_width(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_text_width(Extracts(spark, extracts_dir).bronze())


def check_unknown_categories(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_unknown_categories(load_silver(spark, extracts_dir))


def check_unknown_sales_products(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_unknown_sales_products(load_silver(spark, extracts_dir))


def check_unmatched_erp_ids(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_unmatched_erp_ids(load_silver(spark, extracts_dir))


def check_duplicate_sales_lines(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.check_duplicate_sales_lines(Extracts(spark, extracts_dir).bronze())


def bronze_profile(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.bronze_profile(Extracts(spark, extracts_dir).bronze())


def quarantine_bad_sales_dates(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _q.quarantine_bad_sales_dates(Extracts(spark, extracts_dir).bronze())


# Business reports over the gold star


def customer_spend_segments(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.customer_spend_segments(load_gold(spark, extracts_dir))


def top_products_by_revenue(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.top_products_by_revenue(load_gold(spark, extracts_dir))


def top_customers_by_revenue(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.top_customers_by_revenue(load_gold(spark, extracts_dir))


def customer_report(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.customer_report(load_gold(spark, extracts_dir))


def product_report(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.product_report(load_gold(spark, extracts_dir))


def sales_by_country(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.sales_by_country(load_gold(spark, extracts_dir))


def customers_by_country_gender(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.customers_by_country_gender(load_gold(spark, extracts_dir))


def business_measures_summary(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.business_measures_summary(load_gold(spark, extracts_dir))


def customer_age_groups(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.customer_age_groups(load_gold(spark, extracts_dir))


def repeat_purchase_cohorts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.repeat_purchase_cohorts(load_gold(spark, extracts_dir))


def rfm_scores(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.rfm_scores(load_gold(spark, extracts_dir))


def product_cost_segments(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.product_cost_segments(load_gold(spark, extracts_dir))


def sales_trend_monthly(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.sales_trend_monthly(load_gold(spark, extracts_dir))


def sales_trend_yearly(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.sales_trend_yearly(load_gold(spark, extracts_dir))


def running_total_sales(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.running_total_sales(load_gold(spark, extracts_dir))


def moving_average_price(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.moving_average_price(load_gold(spark, extracts_dir))


def product_yearly_performance(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.product_yearly_performance(load_gold(spark, extracts_dir))


def category_share_of_sales(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.category_share_of_sales(load_gold(spark, extracts_dir))


def sales_rollup_category_year(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.sales_rollup_category_year(load_gold(spark, extracts_dir))


def shipping_lead_time(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.shipping_lead_time(load_gold(spark, extracts_dir))


def late_shipments(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.late_shipments(load_gold(spark, extracts_dir))


def order_size_distribution(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.order_size_distribution(load_gold(spark, extracts_dir))


def category_margin_monthly(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _r.category_margin_monthly(load_gold(spark, extracts_dir))


def revenue_reconciliation(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Revenue from the delivered lines to the fact, by cause of change."""
    return _reconciliation.revenue_reconciliation(load_gold(spark, extracts_dir))


def late_arrival_profile(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Delay of the lines of every delivery, in months."""
    return _reconciliation.late_arrival_profile(Extracts(spark, extracts_dir).sales_arrivals)


# Approximate measures, basket mining and predictive views

def distinct_customers_monthly_approx(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _approx.distinct_customers_monthly_approx(load_silver(spark, extracts_dir))


def order_value_percentiles_approx(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _approx.order_value_percentiles_approx(load_silver(spark, extracts_dir))


def heavy_products_approx(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _approx.heavy_products_approx(Extracts(spark, extracts_dir).bronze())


def market_basket_pairs(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _mining.market_basket_pairs(load_silver(spark, extracts_dir))


def frequent_itemsets(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _mining.frequent_itemsets(load_silver(spark, extracts_dir))


def monthly_revenue_forecast(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _modeling.monthly_revenue_forecast(load_silver(spark, extracts_dir))


def customer_clusters(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return _modeling.customer_clusters(load_gold(spark, extracts_dir))


# Loads into a stored warehouse (a fresh folder under the shared folder per run)

def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"))


def silver_load(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Refresh the six silver tables from the extracts (read as bronze)."""
    return _loads.load_silver(Extracts(spark, extracts_dir).bronze(), _new_warehouse(spark), new_run_id(),
                              run_as_of(spark))


def gold_publish(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Store and publish dim_customers, dim_products and fact_sales of one run."""
    return _loads.publish_gold(load_silver(spark, extracts_dir), _new_warehouse(spark), new_run_id())


def quality_audit(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Run and store the nineteen standard checks; rows returned per check."""
    return _loads.run_audit(load_gold(spark, extracts_dir), _new_warehouse(spark), new_run_id(), run_as_of(spark))


def warehouse_catalog(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Store all three layers, name their tables in SQL, and list every column with its fill."""
    warehouse = _new_warehouse(spark)
    _loads.publish_catalog(Extracts(spark, extracts_dir).bronze(), warehouse, new_run_id(), run_as_of(spark))
    return _loads.catalog_columns(spark)


def extract_ingest_quarantine(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Parse the raw extract lines; load good ones, quarantine bad ones; counts per file."""
    lines = Extracts(spark, extracts_dir).extract_lines
    return _loads.ingest_extract_lines(lines, _new_warehouse(spark), new_run_id())


def sales_by_product_version(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Each sale with the product version in force on its order date."""
    return _history.sales_by_product_version(load_silver(spark, extracts_dir))


def customer_identity_groups(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Customers that are one person under several ids, with one id for each person."""
    silver = load_silver(spark, extracts_dir)
    return _identity.customer_identity_groups(silver.customers, silver.demographics)


def product_recommendations(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Ten current products for each buying customer that they haven't bought yet."""
    return _recommendations.product_recommendations(load_silver(spark, extracts_dir))


def recommendation_quality(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """How often the recommendations name what customers bought next, beside the most-bought products."""
    return _recommendations.recommendation_quality(load_silver(spark, extracts_dir))


def key_discovery(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The smallest sets of columns that tell the rows of each extract apart, strictly or nearly."""
    return _discovery.key_discovery(Extracts(spark, extracts_dir).bronze())


def reference_discovery(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Silver columns whose values nearly all occur in a column of another table."""
    return _discovery.silver_references(load_silver(spark, extracts_dir))
