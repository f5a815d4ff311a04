"""Take a wrongly loaded drop file back out of a stored star.

Only orders of which the file holds a copy are cleaned again.  Customers and products get back the state of
the row that now describes them, which the stored origins of the orders point to, so all other raw rows stay
untouched.  Surrogate keys last; dimension rows that no order uses any more go.  All tables change in one
version, and the ledger has the file as pending again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import normalize
from starmart.operators import arrivals, quality, star
from starmart.operators.joins import join_small
from starmart.plans.appended import AppendedTables
from starmart.plans.inputs import sales_raw
from starmart.plans.star_load import (
    KEYED, LEDGER, ORIGINS, REJECTS, cleaned, create_star, first_descriptions, new_keys, origins, rejects,
)
from starmart.plans.warehouse import STAR_SCHEMAS, conform, default_root
from starmart.sources.tables import read_table

CHANGES_SCHEMA = ("order_id string, change string, src_pos_before bigint, src_pos_after bigint, "
                  "net_before double, net_after double")


def _order_key() -> Column:
    """The order id as deduplication sees it; all missing ids are one group, named by the empty text."""
    return F.coalesce(normalize(F.col("order_id")), F.lit(""))


def changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose valid row differs between two sets of valid rows: removed, replaced or restored."""
    def side(valid: DataFrame, name: str) -> DataFrame:
        return star.with_amounts(valid).select("order_id", F.col("src_pos").alias(f"src_pos_{name}"),
                                               F.col("net_amount").alias(f"net_{name}"))

    change = F.when(F.col("src_pos_after").isNull(), "removed").when(
        F.col("src_pos_before").isNull(), "restored").otherwise("replaced")
    both = side(before, "before").join(side(after, "after"), "order_id", "full").where(
        ~F.col("src_pos_before").eqNullSafe(F.col("src_pos_after")))
    return both.select("order_id", change.alias("change"), "src_pos_before", "src_pos_after",
                       "net_before", "net_after")


def _described_by(raw: DataFrame, orders: DataFrame, keys: DataFrame, position: Column) -> DataFrame:
    """The valid raw row at ``position`` among the ``orders`` of each of ``keys``, a table of one column."""
    rows = join_small(orders, keys, keys.columns, "left_semi").groupBy(*keys.columns).agg(position.alias("src_pos"))
    return quality.valid_rows(quality.check(join_small(raw, rows.select("src_pos"), ["src_pos"], "left_semi")))


def withdraw_file(raw: DataFrame, store: AppendedTables, src_file: str | None = None) -> DataFrame:
    """Take ``src_file``, by default the first loaded file, out of ``store`` and return the changed orders.

    Its orders become what cleaning the other loaded files gives.  If the file isn't loaded, nothing changes.
    """
    base = store.version()
    ledger = store.read(LEDGER, base)
    loaded = arrivals.split_by_ledger(raw, ledger)[0]
    if src_file is None:
        src_file = loaded.agg(F.min("src_file")).first()[0]
    of_file = loaded.where(F.col("src_file") == F.lit(src_file))
    if of_file.isEmpty():
        return raw.sparkSession.createDataFrame([], CHANGES_SCHEMA)

    ids = of_file.select(_order_key().alias("order_id")).distinct().checkpoint()
    copies = join_small(loaded.withColumn("key", _order_key()), ids.withColumnRenamed("order_id", "key"), ["key"],
                        "left_semi").drop("key").checkpoint()
    others = copies.where(F.col("src_file") != F.lit(src_file))
    checked = cleaned(others)
    valid = quality.valid_rows(checked)
    changes = changed_orders(quality.clean_sales(copies), valid).checkpoint()

    old = {t: store.read(t, base) for t in [*star.STAR_TABLES, ORIGINS, REJECTS]}
    touched = join_small(old[ORIGINS], ids, ["order_id"], "left_semi").unionByName(origins(valid)).checkpoint()
    orders = old[ORIGINS].join(ids, "order_id", "left_anti").unionByName(origins(valid))
    customers, products = (touched.select(c).distinct() for c in ("customer_id", "product_id"))
    latest = F.max_by("src_pos", F.struct("last_purchase_date", -F.col("src_pos")))
    states = star.dim_customer(_described_by(loaded, orders, customers, latest))
    descriptions = first_descriptions(_described_by(loaded, orders, products, F.min("src_pos")))

    known = {t: old[t].unionByName(new_keys(old[t], valid, *key)).checkpoint() for t, key in KEYED.items()}
    known["dim_date"] = old["dim_date"].unionByName(
        star.dim_date(valid).join(old["dim_date"], "date_id", "left_anti"))
    added = conform(star.fact_sales(valid, *((known[t], known[t].count()) for t in KEYED)), STAR_SCHEMAS["fact_sales"])
    facts = old["fact_sales"].join(ids, "order_id", "left_anti").unionByName(added)
    tables = {t: rows.join(facts.select(rows.columns[0]).distinct(), rows.columns[0], "left_semi")
              for t, rows in known.items()}
    tables["dim_customer"] = old["dim_customer"].join(customers, "customer_id", "left_anti").unionByName(
        conform(states, STAR_SCHEMAS["dim_customer"]))
    tables["dim_product"] = old["dim_product"].join(products, "product_id", "left_anti").unionByName(descriptions)
    tables = {t: conform(rows, STAR_SCHEMAS[t]) for t, rows in tables.items()}
    tables[REJECTS] = old[REJECTS].join(ids, F.coalesce(old[REJECTS].order_id, F.lit("")) == ids.order_id,
                                        "left_anti").unionByName(rejects(checked))
    undone = (F.col("src_file") == F.lit(src_file)) & (F.col("status") == "committed")
    tables[LEDGER] = ledger.withColumn("status", F.when(undone, "withdrawn").otherwise(F.col("status")))

    # Of the large tables, only data folders that hold an order of the file are written anew.
    replaced, dropped = list(tables), []
    for table, new in ((ORIGINS, origins(valid)), ("fact_sales", added)):
        folders = store.folders_with(table, ids, base)
        if folders:
            kept = raw.sparkSession.read.parquet(*folders).join(ids, "order_id", "left_anti")
            new, dropped = kept.unionByName(new), dropped + folders
        tables[table] = new
    store.commit(tables, replaced, base, dropped)
    return changes


def withdraw_drop_file(spark: SparkSession, folder: str, src_file: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Orders that change when a drop file is taken out of the warehouse in ``root``.

    By default that is a new folder on shared storage.  If it is empty, it is first built from the files that
    ``load_ledger`` has as committed.
    """
    store = AppendedTables(spark, root or default_root(spark, f"star/{uuid.uuid4().hex}"))
    raw = sales_raw(spark, folder)
    if not store.version():
        create_star(raw, read_table(spark, folder, "load_ledger"), store)
    return withdraw_file(raw, store, src_file)
