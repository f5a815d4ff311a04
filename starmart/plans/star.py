"""Jobs that build the star tables from the raw sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.contract import MEASURES
from starmart.operators import integrity, star
from starmart.plans.inputs import clean


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder)


def materialized_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows written once to reliable storage, so every star table reads them, not the raw data."""
    return clean(spark, folder).checkpoint(eager=True)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer from its latest row."""
    return star.dim_customer(_valid(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product descriptions of valid rows."""
    return star.dim_product(_valid(spark, folder))


def dim_sales_rep(spark: SparkSession, folder: str) -> DataFrame:
    """Representatives numbered in sorted order."""
    return star.dim_sales_rep(_valid(spark, folder))


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Channel and payment pairs numbered in sorted order."""
    return star.dim_channel(_valid(spark, folder))


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Regions numbered in sorted order."""
    return star.dim_region(_valid(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows for dates with valid orders."""
    return star.dim_date(_valid(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per valid order."""
    return star.fact_sales(materialized_valid(spark, folder))


def build(spark: SparkSession, folder: str) -> star.Star:
    """The seven star tables over one materialized validated input."""
    return star.build_star(materialized_valid(spark, folder))


def star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The star joined back into one wide row per order, labels looked up through surrogate keys."""
    return star.join_back(build(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated key values of the seven star tables."""
    return integrity.primary_key_violations(build(spark, folder).tables)


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose foreign keys have no dimension row."""
    return integrity.foreign_key_violations(build(spark, folder).tables)


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """The valid rows projected to their numeric measures, chosen by column type."""
    from starmart.operators.profiling import select_numeric

    return select_numeric(_valid(spark, folder), keep=["src_pos"], order=MEASURES)
