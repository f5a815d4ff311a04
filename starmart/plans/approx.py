"""Jobs built on sketches for very large volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.contract import MEASURES
from starmart.operators import approx
from starmart.operators.profiling import measures_long
from starmart.plans.inputs import orders, sales_raw


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return approx.approx_monthly_active_customers(orders(spark, folder))


def approx_profile_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the raw measures with exact counts."""
    return approx.approx_quantiles(measures_long(sales_raw(spark, folder), MEASURES))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1 % of valid orders."""
    return approx.heavy_hitters(orders(spark, folder), "product_id", 0.01)


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raw values of every column."""
    return approx.approx_distinct_values(sales_raw(spark, folder))
