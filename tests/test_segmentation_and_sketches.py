"""Learned segments recover separable groups; sketches stay within their error bounds."""

import os
import random

from pyspark.sql import functions as F

from lakemetrics.plans import catalog


def test_kmeans_keeps_every_group(spark, small_dir):
    seg = catalog.rfm_kmeans_segments(spark, small_dir)
    stats = catalog.customer_stats(spark, small_dir)
    assert seg.count() == stats.count()
    assert seg.where(F.col("cluster").isNull()).count() == 0


def test_approx_unique_customers(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    approx = {r[0]: (r[1], r[2]) for r in catalog.approx_unique_customers_per_product(spark, d).collect()}
    exact = {r["ss_item_sk"]: (r["lines"], r["u"]) for r in catalog._sales(spark, d).groupBy(
        "ss_item_sk").agg(F.count(F.lit(1)).alias("lines"),
                          F.count_distinct("ss_customer_sk").alias("u")).collect()}
    assert approx.keys() == exact.keys()
    within5 = 0
    for item, (lines, u) in exact.items():
        a_lines, est = approx[item]
        assert a_lines == lines
        if u == 0:
            assert est == 0
            within5 += 1
            continue
        assert abs(est - u) <= 0.15 * u
        within5 += abs(est - u) <= 0.05 * u
    assert within5 >= 0.95 * len(exact)


def test_approx_quintile_cutoffs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    spends = [r[0] for r in catalog.customer_stats(spark, d).select("total_spend").collect()
              if r[0] is not None]
    m = len(spends)
    for r in catalog.approx_spend_quintile_cutoffs(spark, d).collect():
        assert r["cutoff_spend"] in spends
        at_or_below = sum(1 for s in spends if s <= r["cutoff_spend"])
        assert r["values_at_or_below"] == at_or_below
        assert abs(at_or_below - r["quintile"] * m / 5) <= max(1, 0.01 * m)


def test_approx_revenue_percentile(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r[0]: r[1] for r in catalog.revenue_ranking(spark, d)
             .select("ss_customer_sk", "revenue_percentile").collect()}
    approx = catalog.approx_revenue_percentile(spark, d).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert 0.0 <= r["approx_percentile"] <= 1.0
        assert abs(r["approx_percentile"] - exact[r["ss_customer_sk"]]) <= 0.01
    ordered = sorted((r["total_spend"], r["approx_percentile"]) for r in approx
                     if r["total_spend"] is not None)
    assert all(a[1] >= b[1] for a, b in zip(ordered, ordered[1:]))
