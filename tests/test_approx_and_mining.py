"""Approximate measures against exact answers, and basket mining against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tallyhouse import jobs

from .conftest import sf_dir


def test_distinct_customers_within_five_percent(spark):
    d = sf_dir("sf0.01")
    approx = {r.order_month: r.approx_customers for r in jobs.distinct_customers_monthly_approx(spark, d).collect()}
    s = jobs.silver_sales(spark, d).where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    exact = {r.m: r.n for r in s.groupBy(F.trunc("sls_order_dt", "month").alias("m"))
             .agg(F.count_distinct("sls_cust_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_order_value_percentiles_rank_error(spark):
    d = sf_dir("sf0.01")
    got = {r.order_year: r for r in jobs.order_value_percentiles_approx(spark, d).collect()}
    s = jobs.silver_sales(spark, d).where(F.col("sls_ord_num").isNotNull() & F.col("sls_order_dt").isNotNull())
    orders = s.groupBy("sls_ord_num").agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("v"),
                                          F.year(F.min("sls_order_dt")).alias("y"))
    values = {}
    for r in orders.collect():
        values.setdefault(r.y, []).append(r.v)
    assert set(got) == set(values)
    for year, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[year].orders == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[year], name)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_products_bounds(spark):
    d = sf_dir("sf0.01")
    got = {r.sls_prd_key: r.approx_lines for r in jobs.heavy_products_approx(spark, d).collect()}
    raw = jobs.load_silver(spark, d).bronze["crm_sales_details"]
    total = raw.count()
    exact = {r.sls_prd_key: r.n for r in raw.where(F.col("sls_prd_key").isNotNull())
             .groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(k in got for k, n in exact.items() if n >= 0.02 * total)
    assert all(exact[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.005 * total for k in got)


def _brute_force_itemsets(spark, d, min_count):
    s = jobs.silver_sales(spark, d).where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
    baskets = [sorted(set(r.items)) for r in s.groupBy("sls_ord_num")
               .agg(F.collect_set("sls_prd_key").alias("items")).collect()]
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            counts.update(combinations(b, k))
    return len(baskets), {k: v for k, v in counts.items() if v >= min_count}


def test_frequent_itemsets_equal_brute_force(spark):
    d = sf_dir("sf0.001")
    got = {tuple(r.items): (r.size, r.orders, r.support) for r in jobs.frequent_itemsets(spark, d).collect()}
    n, _ = _brute_force_itemsets(spark, d, 1)
    import math
    n, want = _brute_force_itemsets(spark, d, math.ceil(0.001 * n))
    assert set(got) == set(want)
    for items, (size, orders, support) in got.items():
        assert size == len(items) and orders == want[items] and abs(support - orders / n) < 1e-12
        for k in range(1, len(items)):
            for sub in combinations(items, k):
                assert got[sub][1] >= orders


def test_pairs_support_confidence_lift(spark):
    d = sf_dir("sf0.01")
    n, counts = _brute_force_itemsets(spark, d, 1)
    got = jobs.market_basket_pairs(spark, d).collect()
    want = {k for k, v in counts.items() if len(k) == 2 and v >= 20}
    assert {(r.product_a, r.product_b) for r in got} == want
    for r in got:
        together = counts[(r.product_a, r.product_b)]
        assert r.orders_together == together
        assert abs(r.confidence - together / counts[(r.product_a,)]) < 1e-9
        assert abs(r.lift - (together / counts[(r.product_a,)]) / (counts[(r.product_b,)] / n)) < 1e-9


def test_forecast_and_clusters_shape(spark):
    d = sf_dir("sf0.01")
    fc = jobs.monthly_revenue_forecast(spark, d)
    rows = fc.collect()
    assert rows and {r.horizon for r in rows} == {1, 2, 3}
    assert all(r.forecast_sales >= 0 for r in rows)
    cl = jobs.customer_clusters(spark, d)
    buyers = jobs.customer_report(spark, d).count()
    assert cl.count() == buyers
    assert cl.select("cluster").distinct().count() <= 4


def test_forecast_backtest_on_held_out_months(spark):
    """Over seven held-out quarters the mean error is no worse than that of each
    category's mean of its last 12 months."""
    import datetime as dt

    from tallyhouse.plans import modeling
    silver = jobs.load_silver(spark, sf_dir("sf0.1"))
    monthly = modeling.monthly_revenue(silver).persist()
    actual = {(r.category, r.month): r.revenue for r in monthly.collect()}
    ours, base = [], []
    cuts = [(2023, 1), (2023, 7), (2023, 10), (2024, 1), (2024, 4), (2024, 7), (2024, 10)]
    for cut in (dt.date(y, m, 1) for y, m in cuts):
        naive = {}
        for (c, m), v in sorted(actual.items(), key=lambda x: x[0][1]):
            if m < cut:
                naive.setdefault(c, []).append(v)
        for r in modeling.monthly_revenue_forecast(silver, horizon=3, until=cut).collect():
            if v := actual.get((r.category, r.forecast_month)):
                ours.append(abs(r.forecast_sales - v) / v)
                base.append(abs(sum(naive[r.category][-12:]) / 12 - v) / v)
    assert len(ours) >= 15
    assert sum(ours) <= sum(base)


def test_clusters_hold_on_unseen_customers(spark):
    """Fit on about 80% of the buyers; on the other 20%, four clusters must
    explain far more spread than one, and points must sit closer to their own
    cluster than to the next (positive silhouette)."""
    from pyspark.ml.evaluation import ClusteringEvaluator

    from tallyhouse.plans import modeling
    table = modeling.customer_features(jobs.load_gold(spark, sf_dir("sf0.1")))
    held = F.pmod(F.xxhash64("customer_key"), F.lit(5)) == 0
    train, test = table.where(~held), table.where(held)

    model = modeling.cluster_pipeline(4).fit(train)
    scored = model.transform(test)
    centers = model.stages[-1].clusterCenters()
    rows = scored.select("features", "cluster").collect()
    # standardised on the training rows, so one cluster would sit at the origin
    one = sum(float((r.features.toArray() ** 2).sum()) for r in rows) / len(rows)
    four = sum(float(((r.features.toArray() - centers[r.cluster]) ** 2).sum()) for r in rows) / len(rows)
    assert four < 0.6 * one
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(scored)
    assert silhouette > 0.2
