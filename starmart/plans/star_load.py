"""Load new drop files into a stored star without rebuilding it.

Surrogate keys last: values that the warehouse doesn't know yet are numbered above its highest key.
Orders are only added, and of a customer's states the later one stays.  The seven tables, the rejected
rows and the ledger of loaded files change in one version, so a stopped load leaves nothing behind and
a finished one isn't repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import arrivals, quality, star
from starmart.operators.history import upsert_customers
from starmart.operators.joins import join_small
from starmart.operators.keys import number_rows
from starmart.plans.appended import AppendedTables
from starmart.plans.incremental import LEDGER_SCHEMA
from starmart.plans.inputs import sales_raw
from starmart.plans.warehouse import STAR_SCHEMAS, conform, default_root
from starmart.session import stored
from starmart.sources.tables import read_table

# Dimensions with a surrogate key, and the columns that it stands for.
KEYED = {"dim_channel": ("channel_id", ["sales_channel", "payment_method"]),
         "dim_sales_rep": ("sales_rep_id", ["sales_rep"]), "dim_region": ("region_id", ["region"])}
REJECTS, LEDGER, ORIGINS = "rejected_rows", "load_ledger", "order_origins"


def first_descriptions(valid: DataFrame) -> DataFrame:
    """One description per product: that of its first row in file order."""
    first = F.min(F.struct("src_pos", *star.PRODUCT_COLUMNS[1:])).alias("first")
    return valid.groupBy("product_id").agg(first).select(
        "product_id", *(F.col(f"first.{c}").alias(c) for c in star.PRODUCT_COLUMNS[1:]))


def new_keys(stored: DataFrame, rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Values of ``columns`` that only ``rows`` has, numbered above the highest stored ``key``."""
    unseen = rows.select(*columns).distinct().join(stored, list(columns), "left_anti")
    highest = stored.agg(F.max(key)).first()[0] or 0
    return number_rows(unseen, columns, key, distinct=False)[0].withColumn(key, F.col(key) + F.lit(highest))


def origins(valid: DataFrame) -> DataFrame:
    """The raw row behind each stored order, and what decides which row describes a customer or product."""
    return valid.select("order_id", "src_pos", "customer_id", "product_id", "last_purchase_date")


def cleaned(raw: DataFrame) -> DataFrame:
    """The kept rows of ``raw``, checked, with the raw values of the rejected ones."""
    return stored(quality.keep_firsts(quality.with_raw_rejects(raw), raw))


def rejects(checked: DataFrame) -> DataFrame:
    """Rejected rows with their broken rules and raw values."""
    return checked.where(F.size("errors") > 0).select("src_pos", "src_file", "order_id", "errors", "raw")


def create_star(raw: DataFrame, ledger: DataFrame, store: AppendedTables) -> int:
    """Fill an empty ``store`` from the drop files that ``ledger`` has as committed."""
    done = arrivals.split_by_ledger(raw, ledger)[0]
    checked = cleaned(done)
    valid = quality.valid_rows(checked)
    tables = {**star.build_star(valid).tables, "dim_product": first_descriptions(valid)}
    loads = ledger.select(*(c.split()[0] for c in LEDGER_SCHEMA.split(", ")))
    return store.commit({**{t: conform(tables[t], STAR_SCHEMAS[t]) for t in star.STAR_TABLES},
                         ORIGINS: origins(valid), REJECTS: rejects(checked), LEDGER: loads}, base=0)


def load_new_files(raw: DataFrame, store: AppendedTables) -> int | None:
    """Load the drop files of ``raw`` that the stored ledger doesn't have as committed.

    Returns the version that holds them, or None if there is nothing to load.
    """
    base, started = store.version(), dt.datetime.now()
    old = {t: store.read(t, base) for t in [*star.STAR_TABLES, LEDGER]}
    files = arrivals.pending_files(raw, old[LEDGER]).select("src_file").checkpoint()
    if files.isEmpty():
        return None
    pending = join_small(raw, files, ["src_file"], "left_semi")
    checked = cleaned(pending)
    fresh = stored(quality.valid_rows(checked).join(old["fact_sales"].select("order_id"), "order_id", "left_anti"))

    added = {t: new_keys(old[t], fresh, *key) for t, key in KEYED.items()}
    known = {t: old[t].unionByName(rows) for t, rows in added.items()}
    added["dim_product"] = first_descriptions(fresh).join(old["dim_product"], "product_id", "left_anti")
    added["dim_date"] = star.dim_date(fresh).join(old["dim_date"], "date_id", "left_anti")
    added["dim_customer"] = upsert_customers(
        conform(star.dim_customer(fresh), STAR_SCHEMAS["dim_customer"]), old["dim_customer"])
    added["fact_sales"] = star.fact_sales(fresh, *((known[t], known[t].count()) for t in KEYED))
    added = {t: conform(added[t], STAR_SCHEMAS[t]) for t in star.STAR_TABLES}  # the fact comes last

    highest = old[LEDGER].agg(F.max("attempt_id")).first()[0] or 0
    attempts = number_rows(files, ["src_file"], "attempt_id", distinct=False)[0].select(
        (F.col("attempt_id") + F.lit(highest)).cast("long").alias("attempt_id"), "src_file",
        F.lit(started).cast("timestamp_ntz").alias("started_at"),
        F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("finished_at"), F.lit("committed").alias("status"))
    return store.commit({**added, ORIGINS: origins(fresh), REJECTS: rejects(checked), LEDGER: attempts},
                        ["dim_customer"], base)


def stored_orders(store: AppendedTables, loaded: int | None) -> DataFrame:
    """Every stored order with its customer's segment and its product's brand.

    ``is_new`` marks the orders that version ``loaded`` added.
    """
    orders = store.read("fact_sales")
    new = store.read_added("fact_sales", loaded) if loaded else None
    if new is None:
        orders = orders.withColumn("is_new", F.lit(False))
    else:
        orders = store.read("fact_sales", loaded - 1).withColumn("is_new", F.lit(False)).unionByName(
            new.withColumn("is_new", F.lit(True)))
    orders = orders.join(store.read("dim_customer").select("customer_id", "customer_segment"), "customer_id")
    orders = orders.join(store.read("dim_product").select("product_id", "brand"), "product_id")
    return orders.select("order_id", "is_new", "customer_id", "customer_segment", "product_id", "brand",
                         "channel_id", "sales_rep_id", "region_id", "date_id", "quantity", "net_amount")


def incremental_star_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All orders of the warehouse after the pending drop files were loaded into it.

    The warehouse lies in ``root``, by default a new folder on shared storage.  If it is empty, it is first
    built from the files that ``load_ledger`` has as committed.
    """
    store = AppendedTables(spark, root or default_root(spark, f"star/{uuid.uuid4().hex}"))
    raw = sales_raw(spark, folder)
    if not store.version():
        create_star(raw, read_table(spark, folder, "load_ledger"), store)
    return stored_orders(store, load_new_files(raw, store))
