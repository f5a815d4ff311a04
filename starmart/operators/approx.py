"""Sketches for very large volumes: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge exactly: the union of
two inputs' sketches equals the sketch of their union, so per-partition or per-day sketches can be
stored and combined later.  Quantiles use Spark's Greenwald-Khanna summary with a stated accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.insights import month_start

# log2 of the HLL sketch size: 2^14 buckets, about 0.8 % relative standard error.
HLL_LG_K = 14


def monthly_customer_sketches(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per month, a mergeable HLL sketch of the distinct customer ids."""
    return orders.groupBy(month_start(F.col("date_id")).alias("month")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))


def estimate_sketches(sketches: DataFrame, group: str = "month") -> DataFrame:
    """Merge sketches per group (e.g. from several inputs) and estimate the distinct count."""
    merged = sketches.groupBy(group).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(group, F.hll_sketch_estimate("sketch").cast("bigint")
                         .alias("active_customers_est"))


def approx_monthly_active_customers(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per month with valid orders."""
    return estimate_sketches(monthly_customer_sketches(orders, lg_k))


def approx_quantiles(long: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate quantiles per ``column_name`` of ``(column_name, value)`` rows.

    The rank error of each quantile is at most ``1 / accuracy`` of the values; each returned value
    occurs in the data.
    """
    q = F.percentile_approx("value", list(probs), accuracy)
    per = long.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("count"),
                                          q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return per.select("column_name", "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    Counting per key aggregates partially in every task, so only one row per key and task crosses
    the network and the count is exact; the number of keys bounds the result, not the row count.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("_n") >= total * F.lit(min_share))
            .select(key, F.col("_n").cast("bigint").alias("orders_est")))


def approx_distinct_values(df: DataFrame, columns: Sequence[str] | None = None,
                           lg_k: int = HLL_LG_K, exact_below: int = 1_000) -> DataFrame:
    """Estimated distinct non-null values of every column, compared as text.

    One pass builds an HLL sketch per column.  Columns whose estimate is under ``exact_below`` are
    then counted exactly in a second pass that collects the set of their values; those sets are
    small by construction, so the aggregation buffers stay small.
    """
    columns = list(columns or df.columns)
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    est = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(t, lg_k)).alias(f"_e{i}")
                   for i, t in enumerate(texts)]).first()
    small = [i for i in range(len(columns)) if est[f"_e{i}"] < exact_below]
    exact = {}
    if small:
        # Sets of at most about ``exact_below`` values each, merged partially in every task.
        row = df.agg(*[F.size(F.collect_set(texts[i])).alias(f"_x{i}") for i in small]).first()
        exact = {i: row[f"_x{i}"] for i in small}
    rows = [(c, int(exact.get(i, est[f"_e{i}"]))) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "column_name string, distinct_est bigint")
