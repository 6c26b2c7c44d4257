"""Reading the extracts: one Parquet table per extract under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BRONZE


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; bronze extracts are cast to their fixed schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = BRONZE.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


class Extracts:
    """The six raw extracts (and the raw extract lines) under one folder.

    Access by attribute: ``Extracts(spark, folder).crm_cust_info``.  Each read
    is lazy; Spark prunes columns and pushes filters into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def bronze(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in BRONZE}
