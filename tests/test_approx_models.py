"""Sketch-based jobs within their stated error; models meet their quality definitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.contract import MEASURES
from starmart.operators import approx
from starmart.operators.profiling import measures_long
from starmart.plans import analytics, approx as approx_jobs
from starmart.plans.inputs import orders, sales_raw


def test_monthly_active_estimates(spark, sf01):
    exact = {r["month"]: r["active_customers"] for r in analytics.monthly_active_customers(spark, sf01).collect()}
    est = {r["month"]: r["active_customers_est"]
           for r in approx_jobs.approx_monthly_active_customers(spark, sf01).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_sketches_merge_like_union(spark, sf01):
    o = orders(spark, sf01)
    left, right = o.where(F.col("src_pos") % 2 == 0), o.where(F.col("src_pos") % 2 == 1)
    merged = approx.estimate_sketches(approx.monthly_customer_sketches(left).unionByName(
        approx.monthly_customer_sketches(right)))
    whole = approx.approx_monthly_active_customers(o)
    assert sorted(merged.collect()) == sorted(whole.collect())


def test_quantile_rank_error(spark, sf01):
    got = {r["column_name"]: r for r in approx_jobs.approx_profile_quantiles(spark, sf01).collect()}
    values = measures_long(sales_raw(spark, sf01), MEASURES).toPandas()
    for name, grp in values.groupby("column_name"):
        v = np.sort(grp["value"].to_numpy())
        n = len(v)
        assert got[name]["count"] == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo, hi = np.searchsorted(v, got[name][col], "left"), np.searchsorted(v, got[name][col], "right")
            assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n


def test_heavy_hitters_and_distinct(spark, sf01):
    counts = orders(spark, sf01).groupBy("product_id").count().toPandas()
    total = counts["count"].sum()
    got = {r["product_id"]: r["orders_est"] for r in approx_jobs.approx_top_products(spark, sf01).collect()}
    must = set(counts[counts["count"] >= 0.01 * total].product_id)
    never = set(counts[counts["count"] < 0.005 * total].product_id)
    assert must <= set(got) and not (never & set(got))
    raw = sales_raw(spark, sf01)
    est = {r["column_name"]: r["distinct_est"] for r in approx_jobs.approx_distinct_values(spark, sf01).collect()}
    for c in raw.columns:
        exact = raw.select(F.col(c).cast("string")).where(F.col(c).isNotNull()).distinct().count()
        assert (est[c] == exact) if exact <= 100 else abs(est[c] - exact) <= 0.05 * exact
