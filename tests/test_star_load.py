"""Incremental loads into a stored star: reruns, stopped loads, lasting keys.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.resent import resent_order_changes
from starmart.operators.restatement import revenue_restatement
from starmart.operators.star import STAR_TABLES
from starmart.plans.appended import AppendedTables
from starmart.plans.history import merge_customers
from starmart.plans.incremental import LEDGER_SCHEMA
from starmart.plans.star_load import create_star, load_new_files
from tests.test_functions import rows_df


def drops(spark, rows: list[dict], files: list[str]):
    names = F.element_at(F.array(*map(F.lit, files)), F.col("src_pos").cast("int"))
    return rows_df(spark, rows).withColumn("src_file", names)


def ledger(spark, files: list[str]):
    at = dt.datetime(2024, 1, 9)
    return spark.createDataFrame([(i, f, at, at, "committed") for i, f in enumerate(files, 1)], LEDGER_SCHEMA)


@pytest.fixture
def raw(spark):
    rows = [{"order_id": "1", "region": "North"}, {"order_id": "2", "region": "West", "product_id": "p2", "brand": "Old"},
            {"order_id": "2", "region": "East"}, {"order_id": "3", "region": "East", "product_id": "p2", "brand": "New"},
            {"order_id": "4", "region": "Aden", "quantity": "0"}, {"order_id": "5", "region": "Aden"}]
    return drops(spark, rows, ["a.csv", "a.csv", "b.csv", "b.csv", "b.csv", "b.csv"])


def test_a_stopped_load_leaves_the_old_version(spark, raw, tmp_path, monkeypatch):
    store = AppendedTables(spark, f"{tmp_path}/star")
    create_star(raw, ledger(spark, ["a.csv"]), store)
    before = {t: store.read(t).count() for t in STAR_TABLES}

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(store, "_publish", stop)
        with pytest.raises(InterruptedError):
            load_new_files(raw, store)
    assert store.version() == 1 and {t: store.read(t).count() for t in STAR_TABLES} == before
    assert load_new_files(raw, store) == 2


def test_of_two_loads_from_one_version_the_second_fails(spark, tmp_path):
    store, rows = AppendedTables(spark, f"{tmp_path}/t"), spark.range(3)
    assert store.version() == 0 and store.commit({"t": rows}) == 1
    store.commit({"t": rows}, base=1)
    with pytest.raises(RuntimeError, match="version 2"):
        store.commit({"t": rows}, base=1)
    assert store.read("t").count() == 6 and store.read("t", 1).count() == 3
    assert store.read_added("t", 2).count() == 3
    store.commit({"t": rows}, ["t"])
    assert store.read("t").count() == 3


def test_customers_are_merged_into_their_table(spark, tmp_path):
    columns = ("customer_id string, customer_name string, customer_segment string, first_purchase_date date, "
               "last_purchase_date date, monthly_burn double, churn_flag int")

    def customers(*rows):
        day = dt.date(2024, 1, 1)
        return spark.createDataFrame([(i, n, "s", day, dt.date(2024, m, 1), 1.0, 0) for i, n, m in rows], columns)

    store = AppendedTables(spark, f"{tmp_path}/customers")
    store.commit({"customers": customers(("a", "old", 3), ("b", "old", 3), ("c", "old", 5))})
    new = customers(("b", "new", 3), ("c", "new", 4), ("d", "new", 1))
    for _ in range(2):
        merge_customers(new, store)
        got = {r.customer_id: r.customer_name for r in store.read("customers").collect()}
        assert got == {"a": "old", "b": "new", "c": "old", "d": "new"}


def test_revenue_moves_when_an_earlier_copy_arrives_late(spark):
    rows = [{"order_id": "1", "unit_price": "5", "quantity": "1", "discount_pct": "0"},
            {"order_id": "1", "unit_price": "7", "quantity": "1", "discount_pct": "0"},
            {"order_id": "2", "unit_price": "0.1", "quantity": "1", "discount_pct": "0"}]
    months = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(2)), F.col("src_pos").cast("int"))
    raw = rows_df(spark, rows).withColumn("ingest_ts", F.make_timestamp_ntz(
        F.lit(2024), months, F.lit(9), F.lit(0), F.lit(0), F.lit(0)))
    got = [(r.known_month.month, r.orders, r.net_revenue, r.restated)
           for r in revenue_restatement(raw).orderBy("known_month").collect()]
    assert got == [(2, 2, 7.1, None), (3, 2, 7.1, 0.0), (4, 2, 7.1, 0.0), (5, 2, 5.1, -2.0)]


def test_resent_copies_name_their_changes(spark):
    rows = [{"order_id": "1"}, {"order_id": " 1"}, {"order_id": "1", "region": "Mars", "quantity": "-2"},
            {"order_id": "NA", "region": "x"}, {"order_id": None, "region": "y"}]
    got = [(r.order_id, r.src_pos - r.kept_src_pos, r.changed_fields, r.kept_valid, r.copy_valid)
           for r in resent_order_changes(rows_df(spark, rows)).collect()]
    assert got == [("1", 2, ["quantity", "region"], True, False)]
