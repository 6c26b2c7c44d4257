"""Keeping a loaded warehouse current from landed CRM extract files.

The base extracts are loaded once.  Each batch of landed files then changes
only what it touches in silver: the customers it names are merged, its sales
lines are added.  Gold is published again from the stored silver tables, both
dimensions and the fact as one release.  Every step replaces its own result
when a batch is repeated after a stop.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..schemas import BRONZE, EXTRACTS, SILVER
from ..sources.warehouse import Warehouse, new_run_id
from ..streaming.sales import start_file_ingest_stream
from . import loads, merges
from .silver import Silver, silver_sales

JOB = "warehouse_delta_refresh"


def _customer_table(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/silver_merged/crm_cust_info"


def load_base(bronze: dict[str, DataFrame], warehouse: Warehouse, as_of: _dt.datetime) -> None:
    """Load the six extracts through all layers; later refreshes don't read them again."""
    run_id = new_run_id()
    for name, df in bronze.items():
        warehouse.write("bronze", name, df, run_id, JOB)
    loads.load_silver(loads.stored_layer(warehouse, "bronze", EXTRACTS), warehouse, run_id, as_of, job=JOB)
    merges.merge_customers(warehouse.read("bronze", "crm_cust_info"), _customer_table(warehouse), as_of)
    loads.publish_gold(current_silver(warehouse, as_of), warehouse, run_id, job=JOB)


def current_silver(warehouse: Warehouse, as_of: _dt.datetime) -> Silver:
    """The stored silver tables with everything that landed files changed."""
    stored = loads.stored_layer(warehouse, "silver", EXTRACTS)
    columns = SILVER["crm_sales_details"]
    added = warehouse.read_appended("silver_added", "crm_sales_details", columns.toDDL()).select(*columns.names)
    stored["crm_sales_details"] = stored["crm_sales_details"].unionByName(added)
    stored["crm_cust_info"] = merges.read_customers(warehouse.spark, _customer_table(warehouse))
    return Silver(loads.stored_layer(warehouse, "bronze", EXTRACTS), as_of, stored=stored)


def apply_batch(warehouse: Warehouse, batch: str, as_of: _dt.datetime) -> None:
    """Bring silver and gold up to date with the good lines that the ingest stored under ``batch``."""
    def landed(name: str) -> DataFrame:
        rows = warehouse.read_appended("bronze_ingest", name, BRONZE[name].toDDL())
        return rows.where(rows["batch"] == batch).select(*BRONZE[name].names)

    merges.merge_customers(landed("crm_cust_info"), _customer_table(warehouse), as_of)
    warehouse.append("silver_added", "crm_sales_details", silver_sales(landed("crm_sales_details"), as_of), batch)
    loads.publish_gold(current_silver(warehouse, as_of), warehouse, new_run_id(), job=JOB)


def start_delta_refresh_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                               as_of: _dt.datetime, **options) -> StreamingQuery:
    """Take each newly landed customer or sales file through bronze, silver and gold exactly once.

    A stop at any point leaves the last published release readable; the restart
    repeats the interrupted batch.  ``options`` go to
    :func:`~tallyhouse.streaming.sales.start_file_ingest_stream`.
    """
    return start_file_ingest_stream(spark, landing_dir, warehouse, checkpoint_dir, marker=None,
                                    then=lambda batch: apply_batch(warehouse, batch, as_of), **options)
