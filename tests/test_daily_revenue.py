"""Daily revenue from part files read out of ingest order; the orders are made up for the test."""

from __future__ import annotations

import datetime as dt

from starmart.streaming import daily_revenue

SCHEMA = ("src_pos bigint, order_date timestamp_ntz, sales_channel string, net_amount double, "
          "ingest_ts timestamp_ntz")


def test_every_order_counts_once_in_any_file_order(spark, tmp_path):
    day, later = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 3, 1)
    orders = [(1, later, "Web", 1.0, later), (2, day, "Web", 0.1, day), (3, day, "Web", 0.2, day),
              (4, day, "Web", None, day), (5, day, "Web", 9.0, dt.datetime(2024, 1, 5))]
    for order in orders:  # one part file each, the latest arrival first
        spark.createDataFrame([order], SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{order[0]}")
    out = f"{tmp_path}/out"
    schema = spark.read.parquet(f"{tmp_path}/in/1").schema
    daily_revenue.start_daily_revenue(spark, f"{tmp_path}/in/*", schema, out, 1).awaitTermination()
    got = {r.day: tuple(r)[2:] for r in daily_revenue.final_daily_revenue(spark, out).collect()}
    assert got == {day.date(): (3, 0.3, 1), later.date(): (1, 1.0, 0)}
    for _ in range(2):  # a closed day is emitted once
        assert [r.day for r in daily_revenue.emit_closed_days(spark, out).collect()] == [day.date()]
