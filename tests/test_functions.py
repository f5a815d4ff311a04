"""Column functions and the contract rules on hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.contract import FIELDS
from starmart.functions.money import gross_amount, net_amount
from starmart.functions.parse import parse_decimal, parse_timestamp, parse_whole
from starmart.functions.text import normalize, strip
from starmart.operators import quality

BASE = {
    "order_id": "1001", "customer_id": "C1", "customer_name": "Customer One",
    "customer_segment": "Consumer", "customer_type": "New", "first_purchase_date": "2024-01-01",
    "last_purchase_date": "2024-03-01", "product_id": "P1", "product_name": "Headset",
    "category": "Audio", "sub_category": "Headphones", "brand": "Acme", "order_date": "2024-01-07",
    "quantity": "2", "unit_price": "100.0", "discount_pct": "0.1", "sales_channel": "Online",
    "payment_method": "Card", "sales_rep": "Rep A", "region": "North", "operating_expenses": "10.0",
    "cash_balance": "500.0", "debt_balance": "50.0", "monthly_burn": "20.0", "churn_flag": "0",
}


def rows_df(spark, changes: list[dict]):
    rows = []
    for i, change in enumerate(changes):
        r = {**BASE, **change, "order_id": change.get("order_id", f"{1000 + i}")}
        rows.append((i + 1, "f.csv", i + 1, dt.datetime(2024, 1, 8), *[r[f] for f in FIELDS]))
    schema = "src_pos bigint, src_file string, src_line int, ingest_ts timestamp_ntz, " + ", ".join(
        f"{f} string" for f in FIELDS)
    return spark.createDataFrame(rows, schema)


def test_strip_and_missing_tokens(spark):
    values = [" North ", "\tNorth", "North ", "NA", " NA ", "", "   ", None, "a b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(strip(F.col("v")), normalize(F.col("v"))).collect()]
    assert got == [("North", "North"), ("North", "North"), ("North", "North"), ("NA", None),
                   ("NA", "NA"), ("", None), ("", None), (None, None), ("a b", "a b")]


def test_parsers(spark):
    values = ["2024-01-07", "2024-01-07 10:00:00", "2024-02-30", "31/12/2024",
              "2024-01-07T10:00:00-03:00", "2024-1-5", "3", "3.0", "2.5", "two", "1d", "2.5e4",
              "1,299.90", "-0.01", ".5", "2147483648"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_timestamp(F.col("v")).alias("t"), parse_whole(F.col("v")).alias("w"),
                    parse_decimal(F.col("v")).alias("d")).collect()
    ts = [r["t"] for r in got]
    assert ts[0] == dt.datetime(2024, 1, 7) and ts[1] == dt.datetime(2024, 1, 7, 10)
    assert ts[2:6] == [None, None, None, None]
    assert [r["w"] for r in got][6:10] == [3, 3, None, None]
    assert [r["d"] for r in got][10:15] == [None, 25000.0, None, -0.01, 0.5]
    assert got[15]["w"] is None


def test_money_rounding(spark):
    df = spark.createDataFrame([(1.005, 1, 0.0), (0.125, 1, 0.5), (100.0, 2, 0.1), (100.0, 2, 1.5),
                                (None, 2, 0.1), (100.0, 2, None)],
                               "unit_price double, quantity int, discount_pct double")
    got = [tuple(r) for r in df.select(gross_amount(), net_amount()).collect()]
    assert got == [(1.0, 1.0), (0.13, 0.06), (200.0, 180.0), (200.0, -100.0), (None, None),
                   (200.0, None)]


def _errors(spark, changes):
    checked = quality.check(rows_df(spark, changes))
    return [r["errors"] for r in checked.orderBy("src_pos").collect()]


def test_contract_rules(spark):
    cases = [
        ({}, []),
        ({"region": " \tNorth "}, []),
        ({"brand": "   "}, ["missing:brand"]),
        ({"region": "NA"}, ["missing:region"]),
        ({"quantity": "0"}, ["quantity_not_positive"]),
        ({"quantity": "2.5"}, ["type:quantity"]),
        ({"quantity": "3.0"}, []),
        ({"quantity": None}, ["missing:quantity"]),
        ({"unit_price": "-0.01"}, ["negative:unit_price"]),
        ({"unit_price": "abc"}, ["type:unit_price"]),
        ({"unit_price": None}, []),
        ({"discount_pct": "1.5"}, []),
        ({"cash_balance": "-5", "churn_flag": "7", "unit_price": "0"}, []),
        ({"first_purchase_date": "2024-01-05", "last_purchase_date": "2024-01-04",
          "order_date": "2024-01-05"}, ["first_after_last"]),
        ({"order_date": "2023-12-31"}, ["order_before_first"]),
        ({"first_purchase_date": "2024-01-07 12:00:00"}, ["order_before_first"]),
        ({"order_date": "2025-01-01"}, []),
        ({"order_date": "2024-02-30"}, ["type:order_date"]),
        ({"order_date": "2024-01-07T10:00:00-03:00"}, ["type:order_date"]),
        ({"quantity": "0", "order_date": "2023-12-31"},
         ["order_before_first", "quantity_not_positive"]),
        ({"churn_flag": "yes"}, ["type:churn_flag"]),
    ]
    assert _errors(spark, [c for c, _ in cases]) == [e for _, e in cases]


def test_dedup_keeps_first_copy_even_if_invalid(spark):
    df = rows_df(spark, [{"order_id": "X1", "quantity": "0"}, {"order_id": " X1"},
                         {"order_id": "007"}, {"order_id": "7"}, {"order_id": "NA"},
                         {"order_id": None}])
    checked = quality.validated(df).orderBy("src_pos").collect()
    assert [r["src_pos"] for r in checked] == [1, 3, 4, 5]
    assert checked[0]["errors"] == ["quantity_not_positive"]
    assert checked[3]["errors"] == ["missing:order_id"]
    assert [r["order_id"] for r in quality.clean_sales(df).orderBy("src_pos").collect()] == ["007", "7"]
