"""Jobs answering business questions over the valid orders of the raw sales table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import insights, star
from starmart.plans.inputs import clean, orders, sales_raw
from starmart.plans.warehouse import VersionedTables, default_root


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Which channel brings the most net revenue."""
    return insights.revenue_by_channel(orders(spark, folder))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Summary table behind the sales dashboard, with every subtotal, written and read back."""
    store = VersionedTables(spark, default_root(spark, f"dashboard/{uuid.uuid4().hex}"))
    store.publish({"dashboard_cube": insights.dashboard_cube(orders(spark, folder))}, ["dashboard_cube"])
    return store.read("dashboard_cube")


def discount_volume_response(spark: SparkSession, folder: str) -> DataFrame:
    """Whether discounts sell more of the same products."""
    return insights.discount_volume_response(orders(spark, folder))


def region_rep_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Which region does best for each representative."""
    return insights.region_rep_performance(orders(spark, folder))


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How discounts affect revenue per category."""
    return insights.discount_impact(orders(spark, folder))


def churn_risk(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Customers most at risk of churn, ranked."""
    valid = clean(spark, folder)
    return insights.churn_risk(star.with_amounts(valid), star.dim_customer(valid), k)


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trend by year, quarter and month."""
    return insights.sales_trend(orders(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return insights.customer_rfm(orders(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohort retention."""
    return insights.cohort_retention(orders(spark, folder))


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by customer type."""
    return insights.new_vs_returning_revenue(orders(spark, folder))


def payment_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Payment method shares per region."""
    return insights.payment_mix_by_region(orders(spark, folder))


def category_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year growth per category."""
    return insights.category_yoy_growth(orders(spark, folder))


def contribution_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue minus operating expenses per category and year."""
    return insights.contribution_margin_by_category(orders(spark, folder))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct active customers per month."""
    return insights.monthly_active_customers(orders(spark, folder))


def top_products_by_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each category."""
    return insights.top_products_by_category(orders(spark, folder), k)


def daily_revenue_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per channel with a trailing seven-day sum."""
    return insights.daily_revenue_rolling(orders(spark, folder))


def revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days far from the previous 28 days' revenue."""
    return insights.revenue_anomalies(orders(spark, folder))


def purchase_date_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against observed purchase dates per customer."""
    valid = clean(spark, folder)
    return insights.purchase_date_consistency(star.with_amounts(valid), star.dim_customer(valid))


def product_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids with more than one description."""
    return insights.product_description_conflicts(clean(spark, folder))


def customer_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids differing only in letter case."""
    return insights.customer_id_variants(sales_raw(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str, min_customers: int = 3) -> DataFrame:
    """Product pairs with common buyers, their counts and lift."""
    from starmart.operators.affinity import product_pair_affinity as pairs

    return pairs(orders(spark, folder), min_customers)


def order_value_percentiles_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of order net amounts per customer segment."""
    return insights.order_value_percentiles(orders(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why each category's revenue changed against the same quarter a year earlier."""
    return insights.revenue_change_drivers(orders(spark, folder))


def churn_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each segment's customers still active after each length of time."""
    valid = clean(spark, folder).checkpoint()
    return insights.churn_survival(star.with_amounts(valid), star.dim_customer(valid))
