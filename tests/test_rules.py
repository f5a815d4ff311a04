"""Each single rule of the sales contract, on made-up rows that break it on purpose."""

from __future__ import annotations

import datetime as dt

import pytest
from starmart.plans import profiles
from starmart.sources.tables import table_path
from tests.test_functions import rows_df


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [{}, {"region": "NA", "brand": "  "}, {"unit_price": "-1", "discount_pct": "-0.5"},
            {"operating_expenses": "-2e1", "cash_balance": "-5"}, {"quantity": "0"}, {"quantity": "-3.0"},
            {"quantity": "-1.5"}, {"first_purchase_date": "2024-03-02"}, {"order_date": "2023-12-31 23:59:59"},
            {"order_date": "2024-01-01", "first_purchase_date": "2024-01-01 00:00:01"},
            {"order_id": "1000", "region": None, "quantity": "0"}]  # a copy, which no rule sees
    out = str(tmp_path_factory.mktemp("rules"))
    rows_df(spark, rows).write.parquet(table_path(out, "sales_raw"))
    return out


def test_profile_schema_counts_present_values(spark, folder):
    rows = {r.column_name: (r.data_type, r.present, r.rows) for r in profiles.profile_schema(spark, folder).collect()}
    assert rows["src_pos"] == ("bigint", 11, 11) and rows["region"] == ("string", 9, 11)
    assert rows["brand"] == ("string", 11, 11)  # blank text isn't a missing value here
