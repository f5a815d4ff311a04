"""The scale paths of the operators give the same answers as their direct forms."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.operators import affinity, keys, profiling, sequences
from starmart.operators.history import scd2_history
from starmart.plans.inputs import clean, orders
from tests.test_functions import rows_df


def test_numbers_do_not_depend_on_the_number_of_partitions(spark):
    words = ["b", "Z", "Á", "a", "a", None, "zz", "Ab"] * 50 + [f"k{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    small, n1 = keys.number_rows(df, ["w"], "id")
    big, n2 = keys.number_rows(df, ["w"], "id", rows_per_partition=37)
    a = {r["w"]: r["id"] for r in small.collect()}
    b = {r["w"]: r["id"] for r in big.collect()}
    assert n1 == n2 == len(a) and a == b
    assert sorted(a.values()) == list(range(1, n1 + 1))
    assert a["Z"] < a["a"] < a["b"] < a["Á"]


def test_pair_affinity_blocks_match_brute_force(spark, sf001):
    o = orders(spark, sf001)
    got = affinity.product_pair_affinity(o, 2, products_per_block=5, customers_per_shard=17)
    pairs = o.select("customer_id", "product_id").distinct().toPandas()
    m = pairs.merge(pairs, on="customer_id")
    m = m[m.product_id_x < m.product_id_y]
    c = m.groupby(["product_id_x", "product_id_y"]).size()
    want = {k: v for k, v in c.items() if v >= 2}
    assert {(r[0], r[1]): r[2] for r in got.collect()} == want


def test_scd2_range_path_matches_window(spark, sf001, monkeypatch):
    valid = clean(spark, sf001)
    a = scd2_history(valid).toPandas()
    monkeypatch.setattr(sequences.number_changes, "__defaults__", (None, 0))
    b = scd2_history(valid).toPandas()
    k = ["customer_id", "version"]
    pd.testing.assert_frame_equal(a.sort_values(k).reset_index(drop=True),
                                  b.sort_values(k).reset_index(drop=True))
    first = a.sort_values(k).groupby("customer_id").first()
    assert (first["version"] == 1).all()


def test_drift_compares_each_month_with_the_one_before_it(spark):
    rows = [{"quantity": "1", "region": "A"}, {"quantity": "3", "region": " A "}, {"quantity": "2", "region": "B"},
            {"quantity": "x", "region": "A"}, {"quantity": None, "region": "NA"}]
    months = F.element_at(F.array(*map(F.lit, [1, 1, 4, 4, 5])), F.col("src_pos").cast("int"))
    raw = rows_df(spark, rows).withColumn("ingest_ts", F.make_timestamp_ntz(
        F.lit(2024), months, F.lit(9), F.lit(0), F.lit(0), F.lit(0)))
    drift = profiling.profile_drift(raw, ["quantity"], ["region"])
    assert {(r.month.month, r.column_name): tuple(r)[2:] for r in drift.collect()} == {
        (4, "quantity"): (1, 0.5, 0.0, 0.5), (4, "region"): (2, 0.0, 0.0, 0.5),
        (5, "quantity"): (0, 1.0, 0.5, None), (5, "region"): (0, 1.0, 0.0, None)}
    assert profiling.profile_drift(raw.limit(0)).isEmpty()


def test_running_sums_do_not_depend_on_the_ranges(spark):
    rows = [("hot" if i % 3 else f"g{i % 5}", i, 1, i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, i int, one int, v int")
    got = {r.i: (r.one, r.v) for r in sequences.running_sums(df, ["g"], ["i"], ["one", "v"], 7).collect()}
    want = {i: (sum(1 for h, j, *_ in rows if h == g and j <= i), sum(j for h, j, *_ in rows if h == g and j <= i))
            for g, i, *_ in rows}
    assert got == want
