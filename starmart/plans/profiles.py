"""Profiling jobs over the raw sales table, before deduplication or validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.contract import CATEGORICAL_FIELDS, FIELDS, MEASURES
from starmart.operators import profiling
from starmart.plans.inputs import sales_raw


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and present values of each column."""
    return profiling.profile_schema(sales_raw(spark, folder))


def profile_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the eight measures."""
    return profiling.profile_describe(sales_raw(spark, folder), MEASURES)


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unparseable values per column."""
    return profiling.profile_nulls(sales_raw(spark, folder), measures=MEASURES)


def profile_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw values of the categorical columns in order of first appearance."""
    return profiling.profile_distinct_values(sales_raw(spark, folder), CATEGORICAL_FIELDS)


def profile_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Values per contract column that stripping would change."""
    return profiling.profile_whitespace(sales_raw(spark, folder), FIELDS)


def profile_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histograms of the measures."""
    return profiling.profile_histogram(sales_raw(spark, folder), MEASURES)


def profile_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density curves of the measures."""
    return profiling.profile_density(sales_raw(spark, folder), MEASURES)


def profile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the interquartile fences per measure."""
    return profiling.profile_outliers(sales_raw(spark, folder), MEASURES)


def profile_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of measures."""
    return profiling.profile_correlation(sales_raw(spark, folder), MEASURES)


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column's values moved from one month of arrivals to the next."""
    return profiling.profile_drift(sales_raw(spark, folder))


def na_token_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value forms per contract column."""
    return profiling.na_token_audit(sales_raw(spark, folder), FIELDS)


def head_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw rows in file order."""
    return profiling.head_rows(sales_raw(spark, folder), n)
