"""Physical plans: no Python in the hot path, filters and pruning reach the scans."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.plans import gold

from .conftest import sf_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "silver_customers", "silver_products", "silver_sales", "fact_sales", "check_fact_orphans",
    "customer_report", "rfm_scores", "sales_rollup_category_year", "bronze_profile"])
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_dimension_numbering_is_not_a_single_partition_window(spark):
    for name in ("dim_customers", "dim_products"):
        plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
        assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["sales_denormalized", "check_fact_orphans"])
def test_each_dimension_is_joined_once(spark, name):
    plan = getattr(jobs, name)(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2


def test_only_orphans_meet_the_columns_of_the_dimensions(spark):
    assert "sls_ord_num" not in _plan(jobs.check_fact_orphans(spark, sf_dir("sf0.001")))


def test_product_texts_are_not_shuffled_to_the_customers(spark):
    plan = jobs.sales_denormalized(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    last, first = [line for line in plan.splitlines() if "Join " in line]
    assert "prod_product_number" in last and "cust_customer_id" in first


def test_results_without_keys_number_no_dimension(spark, monkeypatch):
    def refuse(*args):
        raise AssertionError("numbered")

    monkeypatch.setattr(gold, "surrogate_key", refuse)
    for name in ("running_total_sales", "moving_average_price", "order_size_distribution", "shipping_lead_time",
                 "category_share_of_sales", "sales_rollup_category_year", "customers_by_country_gender",
                 "customer_age_groups", "product_cost_segments"):
        getattr(jobs, name)(spark, sf_dir("sf0.001"))


def test_scan_reads_only_needed_columns(spark):
    df = jobs.check_raw_due_date(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sls_due_dt:int>" in plan
    assert "PushedFilters" in plan
