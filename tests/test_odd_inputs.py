"""Inputs that once gave wrong answers.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.contract import FIELDS
from starmart.operators import insights, profiling
from starmart.plans.incremental import LEDGER_SCHEMA, LoadLedger, load_pending
from starmart.sources.csv_files import read_sales_csv
from starmart.sources.feed import split_csv_line
from tests.test_functions import BASE, rows_df
from tests.test_sources import _write


def test_correlation_of_a_constant_is_null(spark):
    raw = rows_df(spark, [{"unit_price": "5"}, {"unit_price": "5", "quantity": "3"}])
    rows = profiling.profile_correlation(raw, ["quantity", "unit_price"]).collect()
    assert [(r.n, r.r) for r in rows] == [(2, None)]


def test_each_csv_file_has_its_own_header(spark, tmp_path):
    for name, header in (("a", list(FIELDS)), ("b", list(reversed(FIELDS)))):
        _write(tmp_path / f"{name}.csv", header, [[{**BASE, "order_id": name}[f] for f in header]])
    got = read_sales_csv(spark, str(tmp_path / "*.csv")).orderBy("src_pos").collect()
    assert [(r.order_id, r.churn_flag, r.region) for r in got] == [("a", "0", "North"), ("b", "0", "North")]


def test_quotes_inside_unquoted_fields(spark):
    lines = {'a,5" cable,b': ["a", '5" cable', "b"], ',"x, ""y""",': ["", 'x, "y"', ""], "": [""]}
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.line: r.fields for r in df.select("line", split_csv_line(F.col("line")).alias("fields")).collect()}
    assert got == lines


def test_first_load_with_every_file_committed(spark, tmp_path):
    at = dt.datetime(2024, 1, 9)
    earlier = spark.createDataFrame([(1, "f.csv", at, at, "committed")], LEDGER_SCHEMA)
    ledger = LoadLedger(spark, f"{tmp_path}/ledger", earlier)
    fact = load_pending(spark, rows_df(spark, [{}, {}]), ledger, f"{tmp_path}/fact")
    assert sorted((r.order_id, r.origin) for r in fact.collect()) == [("1000", "target"), ("1001", "target")]


def test_equal_revenues_tie_and_cancelling_ones_are_zero(spark):
    amounts = {"a": [0.1, 0.2, 0.3], "b": [0.3, 0.2, 0.1], "c": [0.1, 0.2, -0.3]}
    rows = [(c, "r", c, v) for c, values in amounts.items() for v in values]
    orders = spark.createDataFrame(rows, "sales_channel string, sales_rep string, region string, "
                                         "net_amount double")
    got = {r.sales_channel: (r.net_revenue, r.rank) for r in insights.revenue_by_channel(orders).collect()}
    assert got == {"a": (0.6, 1), "b": (0.6, 1), "c": (0.0, 3)}
