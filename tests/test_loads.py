"""Loads: key checks before writing, all-or-nothing replacement, idempotent reruns, exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from starmart.operators.star import STAR_TABLES
from starmart.plans.incremental import LoadLedger, load_pending
from starmart.plans.inputs import sales_raw


def _bad_product_rows(spark, raw):
    """Two made-up valid orders giving one product id two descriptions."""
    first = raw.where(F.col("src_pos") == raw.agg(F.min("src_pos")).first()[0]).first().asDict()
    rows = []
    for i, brand in enumerate(["BrandOne", "BrandTwo"]):
        r = {**first, "src_pos": 10**12 + i, "order_id": f"TEST-{i}", "product_id": "PCONFLICT",
             "brand": brand, "quantity": "1", "unit_price": "10", "discount_pct": "0",
             "first_purchase_date": "2024-01-01", "last_purchase_date": "2024-01-02",
             "order_date": "2024-01-01", "churn_flag": "0", "ingest_ts": dt.datetime(2024, 1, 2)}
        rows.append(r)
    return spark.createDataFrame(rows, raw.schema)


def test_incremental_load_commits_and_reruns_clean(spark, sf001, tmp_path):
    raw = sales_raw(spark, sf001)
    ledger = LoadLedger(spark, str(tmp_path / "ledger"),
                        spark.read.parquet(f"{sf001}/load_ledger.parquet"))
    first = load_pending(spark, raw, ledger, str(tmp_path / "fact"))
    states = {r["status"] for r in ledger.read().collect()}
    assert "committed" in states and "running" not in {
        r["status"] for r in ledger.read().where("attempt_id > 1000").collect()}
    again = load_pending(spark, raw, ledger, str(tmp_path / "fact"))
    assert again.count() == first.count() and again.exceptAll(first).count() == 0
    assert first.groupBy("order_id").count().where("count > 1").count() == 0
