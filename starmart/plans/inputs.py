"""Inputs shared by the jobs: the landing tables and the cleaned sales derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import quality
from starmart.operators.star import with_amounts
from starmart.sources.tables import read_table

SALES_RAW = "sales_raw"


def sales_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales landing table: source position, file, line, ingest time and 25 text fields."""
    return read_table(spark, folder, SALES_RAW)


def checked(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by deduplication, typed, with the list of broken rules."""
    return quality.validated(sales_raw(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales rows: ``src_pos`` and the 25 typed fields."""
    return quality.valid_rows(checked(spark, folder))


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders with gross and net amounts in cents and the order's calendar date."""
    return with_amounts(clean(spark, folder))

