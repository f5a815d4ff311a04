"""Jobs over customer history: versions, changes since the prior load and upserts into it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import history, star
from starmart.plans.appended import AppendedTables
from starmart.plans.inputs import clean
from starmart.plans.warehouse import default_root
from starmart.sources.tables import read_table


def scd2_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of segment, churn flag and name per customer."""
    return history.scd2_history(clean(spark, folder))


def customer_changes_vs_prior(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed, unchanged or absent customers against the prior load."""
    new = star.dim_customer(clean(spark, folder))
    return history.compare_customers(new, read_table(spark, folder, "prior_customers"))


def merge_customers(new: DataFrame, store: AppendedTables) -> DataFrame:
    """Merge ``new`` into the stored customer table by key, and return the table."""
    store.commit({"customers": history.upsert_customers(new, store.read("customers"))}, ["customers"])
    return store.read("customers")


def merge_customers_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The customer table after the new customer dimension was merged into it by key.

    The table lies in ``root``, by default a new folder on shared storage.  If there is none yet, it starts
    as the prior load has it.
    """
    store = AppendedTables(spark, root or default_root(spark, f"customers/{uuid.uuid4().hex}"))
    if not store.version():
        store.commit({"customers": read_table(spark, folder, "prior_customers")})
    return merge_customers(star.dim_customer(clean(spark, folder)), store)
