"""Jobs over the partner feed: parsing by header, schema drift and overlap with the sales drops."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.contract import FIELDS
from starmart.functions.text import normalize, strip
from starmart.operators import quality
from starmart.operators.dedup import first_positions
from starmart.plans.inputs import sales_raw
from starmart.plans.warehouse import VersionedTables, default_root
from starmart.sources import feed
from starmart.sources.tables import read_table


def _feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def csv_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed feed lines bound by header name into the 25 contract fields as text.

    They are returned from a new set of tables that also holds malformed lines and schema drift.
    """
    root = default_root(spark, f"feed/{uuid.uuid4().hex}")
    load_feed(spark, _feed_lines(spark, folder), root)
    return VersionedTables(spark, root).read("feed_records")


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and extra header columns and malformed lines per feed file."""
    return feed.feed_schema_drift(_feed_lines(spark, folder))


def _first_by_key(df: DataFrame, order: list[str]) -> DataFrame:
    """Per stripped order id: row count and the stripped contract fields of the first row."""
    first = F.min(F.struct(*[F.col(o) for o in order],
                           *[strip(F.col(f)).alias(f) for f in FIELDS])).alias("_first")
    return (df.withColumn("_key", normalize(F.col("order_id"))).where(F.col("_key").isNotNull())
            .groupBy("_key").agg(F.count(F.lit(1)).cast("bigint").alias("_rows"), first))


def cross_source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Orders present in both the sales drops and the partner feed, and whether they agree."""
    raw = _first_by_key(sales_raw(spark, folder), ["src_pos"])
    records = feed.ingest_feed_lines(_feed_lines(spark, folder)).records
    fed = _first_by_key(records, ["file_name", "line_no"])
    j = raw.alias("r").join(fed.alias("f"), "_key")
    agree = F.lit(True)
    for f in FIELDS:
        agree = agree & F.col(f"r._first.{f}").eqNullSafe(F.col(f"f._first.{f}"))
    return j.select(F.col("_key").alias("order_id"), F.col("r._rows").alias("raw_rows"),
                    F.col("f._rows").alias("feed_rows"), agree.alias("agree"))


def unified_records(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Drop rows then feed records in one order: ``_order`` sorts drops before the feed."""
    drops = raw.select(F.lit("drop").alias("source"), F.col("src_pos"),
                       F.col("src_file").alias("file_name"), F.col("src_line").alias("line"),
                       F.struct(F.lit(0).alias("source"), F.col("src_pos").alias("pos"),
                                F.lit(None).cast("string").alias("file"),
                                F.lit(None).cast("int").alias("line")).alias("_order"), *FIELDS)
    feeds = records.select(F.lit("feed").alias("source"), F.lit(None).cast("bigint").alias("src_pos"),
                           "file_name", F.col("line_no").alias("line"),
                           F.struct(F.lit(1).alias("source"), F.lit(None).cast("bigint").alias("pos"),
                                    F.col("file_name").alias("file"),
                                    F.col("line_no").alias("line")).alias("_order"), *FIELDS)
    return drops.unionByName(feeds)


SOURCE = ["source", "src_pos", "file_name", "line"]


def load_unified(spark: SparkSession, raw: DataFrame, feed_lines: DataFrame, root: str) -> DataFrame:
    """Deduplicate and check the records of both sources, and write all that are kept in one pass.

    The table, which is returned, is partitioned by ``is_valid``; rejected records also have their broken
    rules and raw values.
    """
    records = feed.ingest_feed_lines(feed_lines).records
    # Drops come before the feed, so a feed record is kept only if no drop has its order id.
    drop_firsts = first_positions(raw)
    feed_firsts = first_positions(records.withColumn("at", F.struct("file_name", "line_no")), "order_id", "at")
    key = "_dedup_key"
    feed_firsts = feed_firsts.join(drop_firsts, feed_firsts[key].eqNullSafe(drop_firsts[key]), "left_anti")
    both = quality.with_raw_rejects(unified_records(raw, records), SOURCE)
    drops = both.where("source = 'drop'").join(drop_firsts.select("src_pos"), "src_pos", "left_semi")
    feeds = both.where("source = 'feed'").join(
        feed_firsts.select("at.*").toDF("file_name", "line"), ["file_name", "line"], "left_semi")
    store = VersionedTables(spark, root)
    store.publish({"records": drops.unionByName(feeds).withColumn("line", F.col("line").cast("int"))
                   .withColumn("is_valid", F.size("errors") == 0)},
                  ["records"], partition_by={"records": ["is_valid"]})
    return store.read("records").withColumn("is_valid", F.col("is_valid").cast("boolean"))


def _unified(spark: SparkSession, folder: str) -> DataFrame:
    root = default_root(spark, f"unified/{uuid.uuid4().hex}")
    return load_unified(spark, sales_raw(spark, folder), _feed_lines(spark, folder), root)


def unified_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Sales drops and partner feed as one deduplicated, validated order table."""
    return _unified(spark, folder).where("is_valid").select(
        *SOURCE, "order_id", "customer_id", "order_date", "quantity", "unit_price", "discount_pct", "region")


def unified_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records of either source that were kept but break a rule, with all the rules they break."""
    return _unified(spark, folder).where("NOT is_valid").select(*SOURCE, "order_id", "errors")


def dedup_audit_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """What became of the records of each source: valid, rejected, or dropped as duplicates."""
    both = unified_records(sales_raw(spark, folder), feed.ingest_feed_lines(_feed_lines(spark, folder)).records)
    groups = both.groupBy(normalize(F.col("order_id"))).agg(
        F.count_if(F.col("source") == "drop").alias("drop"), F.count_if(F.col("source") == "feed").alias("feed"),
        (F.min("_order")["source"] == 0).alias("keeps_drop"))
    keeps = {"drop": F.col("keeps_drop"), "feed": ~F.col("keeps_drop")}

    def total(rows, when):
        return F.coalesce(F.sum(F.when(when, rows)), F.lit(0)).cast("bigint")

    counted = groups.agg(*(F.struct(
        F.lit(source).alias("source"), total(F.col(source), F.lit(True)).alias("records"),
        total(F.col(source) - 1, own).alias("dropped_same_source"),
        total(F.col(source), ~own).alias("dropped_other_source")).alias(source) for source, own in keeps.items()))
    judged = _unified(spark, folder).groupBy("source").agg(
        F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("rejected"))
    return counted.select(F.inline(F.array(*keeps))).join(judged, "source", "left").fillna(0).select(
        "source", "records", "valid", "rejected", "dropped_same_source", "dropped_other_source")


def load_feed(spark: SparkSession, feed_lines: DataFrame, target_root: str) -> dict[str, int]:
    """Write parsed feed records, malformed lines (file and line) and per-file drift as one version."""
    result = feed.ingest_feed_lines(feed_lines)
    tables = {"feed_records": result.records, "feed_malformed": result.malformed,
              "feed_drift": result.drift}
    return VersionedTables(spark, target_root).publish(tables, list(tables))
