"""Predictive views over the gold star: revenue forecast and customer clusters."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import match_key
from ..session import new_work_dir
from .gold import Gold, product_rows
from .reports import month_index, whole_years
from .silver import Silver


#: Months after which a month counts half as much for the forecast.
HALF_LIFE_MONTHS = 9.0


def monthly_revenue(silver: Silver) -> DataFrame:
    """Revenue per (category, month) of sales with an order date and a known product."""
    p = product_rows(silver.products, silver.categories).select(F.col("product_number").alias("__pn"), "category")
    s = silver.sales.where(F.col("sls_order_dt").isNotNull())
    s = s.join(p, match_key(s["sls_prd_key"]) == match_key(p["__pn"]))
    return s.groupBy("category", F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("double").alias("revenue"))


def monthly_revenue_forecast(silver: Silver, horizon: int = 3, until: _dt.date | None = None,
                             half_life: float = HALF_LIFE_MONTHS) -> DataFrame:
    """Next ``horizon`` months of revenue per category: the weighted mean of its whole history.

    A month counts half as much as one ``half_life`` months later, so recent
    months lead and no month is left out.  Months without sales since a
    category's first count as zero.  History ends before the month of
    ``until`` (default: the run time), so a mistyped future order date does
    not move it; the forecast starts with that month.
    """
    end = F.trunc(F.lit(until or silver.as_of.date()), "month")
    monthly = monthly_revenue(silver).where(F.col("month") < end)
    # The weights of a category's months from its first on sum to a closed form,
    # so months without sales need no rows of their own.
    decay = 0.5 ** (1 / half_life)
    age = month_index(end) - month_index(F.col("month")) - 1
    history = monthly.groupBy("category").agg(
        F.sum(F.col("revenue") * F.pow(F.lit(decay), age)).alias("weighted"), (F.max(age) + 1).alias("history_months"))
    value = F.col("weighted") * (1 - decay) / (1 - F.pow(F.lit(decay), F.col("history_months")))
    steps = history.select("category", "history_months", value.alias("value"),
                           F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return steps.select("category", F.add_months(end, F.col("horizon") - 1).alias("forecast_month"),
                        F.col("horizon").cast("int"), F.greatest("value", F.lit(0.0)).alias("forecast_sales"),
                        F.col("history_months").cast("bigint"))


CLUSTER_FEATURES = ("recency_days", "frequency", "monetary", "lifespan_months", "age")


def customer_features(gold: Gold) -> DataFrame:
    """Behaviour features of every buying customer, one row per customer_key.

    Days since the last order, distinct orders, total spend, months between
    first and last order, and age at the run date (NULL when unknown).
    """
    d = F.lit(gold.silver.as_of.date())
    f = gold.sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per = f.groupBy("customer_key").agg(
        F.datediff(d, F.max("order_date")).cast("double").alias("recency_days"),
        F.count_distinct("order_number").cast("double").alias("frequency"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("monetary"),
        (F.max(month_index(F.col("order_date"))) - F.min(month_index(F.col("order_date")))).cast("double")
        .alias("lifespan_months"))
    ages = gold.customers.select("customer_key", whole_years(F.col("birthdate"), d).cast("double").alias("age"))
    return per.join(ages, "customer_key", "left")


def cluster_pipeline(k: int = 4, seed: int = 42) -> Pipeline:
    """Median-impute age, standardise the features, then k-means."""
    return Pipeline(stages=[
        Imputer(inputCols=["age"], outputCols=["age_filled"], strategy="median"),
        VectorAssembler(inputCols=[*CLUSTER_FEATURES[:-1], "age_filled"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])


def customer_clusters(gold: Gold, k: int = 4, seed: int = 42) -> DataFrame:
    """Group buying customers into ``k`` behavioural clusters with k-means.

    Features per customer are those of :func:`customer_features`, missing ages
    imputed with the median and every feature standardised so no unit
    dominates.  The feature table is stored once; training and assignment are
    Spark ML jobs over it.
    """
    spark = gold.silver.sales.sparkSession
    path = new_work_dir(spark, "customer-features")
    customer_features(gold).write.parquet(path)
    table = spark.read.parquet(path)
    model = cluster_pipeline(k, seed).fit(table)
    return model.transform(table).select("customer_key", F.col("cluster").cast("int"), *CLUSTER_FEATURES)
