"""Streaming net revenue per order day and sales channel that closes each day once.

Input is the stream of valid orders with their ``ingest_ts``.  An order is on time when it lands
before its order day's midnight plus four days (the day closes three days after it ends); later
orders are late.  Each micro-batch stores partial sums of its on-time orders and its late orders, so
every order counts once, whatever the order in which files are read.  A day is emitted after a run
whose latest ``ingest_ts`` has passed the day's close.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.streaming.ingest import path_exists

CLOSE_AFTER_DAYS = 4
_KEYS = ["day", "sales_channel"]


def with_close(orders: DataFrame) -> DataFrame:
    """Add the order day and ``on_time``: landed before the day closes."""
    day = F.to_date("order_date")
    closes = F.to_timestamp_ntz(F.date_add(day, CLOSE_AFTER_DAYS))
    return orders.withColumn("day", day).withColumn("on_time", F.col("ingest_ts") < closes)


def process_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Store one micro-batch's partial sums and late orders; a repeated batch replaces itself."""
    rows = with_close(batch)
    sums = rows.groupBy(*_KEYS).agg(
        F.count_if("on_time").alias("orders"), F.max("ingest_ts").alias("latest"),
        F.sum(F.when(F.col("on_time"), F.col("net_amount").try_cast("decimal(24,4)"))).alias("revenue"),
        F.count_if(~F.col("on_time")).alias("late_orders"))
    sums.write.mode("overwrite").parquet(f"{out_root}/sums/batch_id={batch_id}")
    late = rows.where(~F.col("on_time")).select("src_pos", *_KEYS, "ingest_ts", "net_amount")
    late.write.mode("overwrite").parquet(f"{out_root}/late_orders/batch_id={batch_id}")


def start_daily_revenue(spark: SparkSession, valid_path: str, schema, out_root: str,
                        files_per_batch: int = 100):
    """Sum up all valid orders that are available; returns the running query, which then ends."""
    source = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(valid_path).select("src_pos", "order_date", "sales_channel", "net_amount", "ingest_ts"))
    return (source.writeStream.foreachBatch(lambda df, i: process_batch(df, i, out_root))
            .option("checkpointLocation", f"{out_root}/_checkpoint").trigger(availableNow=True).start())


def final_daily_revenue(spark: SparkSession, out_root: str) -> DataFrame:
    """On-time orders and revenue, and the count of late orders, per day and channel so far."""
    sums = spark.read.parquet(f"{out_root}/sums").groupBy(*_KEYS).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.sum("late_orders").alias("late_orders"))
    return sums.select(*_KEYS, "orders",
                       F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("net_revenue"),
                       "late_orders")


def emit_closed_days(spark: SparkSession, out_root: str) -> DataFrame:
    """Append the days that have closed since the last call to the table ``closed_days``; return it."""
    latest = spark.read.parquet(f"{out_root}/sums").agg(F.max("latest")).scalar()
    days = final_daily_revenue(spark, out_root).drop("late_orders").where(
        F.to_timestamp_ntz(F.date_add("day", CLOSE_AFTER_DAYS)) <= latest)
    target = f"{out_root}/closed_days"
    if path_exists(spark, target):
        days = days.join(spark.read.parquet(f"{target}/*").select("day").distinct(), "day", "left_anti")
    days.write.parquet(f"{target}/{uuid.uuid4().hex}")
    return spark.read.parquet(f"{target}/*")
