"""Continuous ingestion of sales drop files with deduplication across the whole stream.

Each micro-batch keeps the first row (lowest ``src_pos``) of every order id inside the batch, then
drops the ids recorded by earlier batches in a seen-keys table.  The kept rows are checked against
the contract; valid rows go to the sink, rejected rows with their reasons to a quarantine table, and
the batch's new ids to the seen-keys table.  Every output is written under its batch id and
overwritten if the batch runs again, so a restart from the checkpoint replays the unfinished batch
without losing or duplicating rows.  Drop files must arrive in file order, as they are produced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.contract import FIELDS
from starmart.functions.money import net_amount
from starmart.operators import quality
from starmart.operators.dedup import first_positions
from starmart.operators.joins import join_small

# Fixed schema of a sales drop: source columns and the 25 contract fields as text.
DROP_SCHEMA = T.StructType(
    [T.StructField("src_pos", T.LongType()), T.StructField("src_file", T.StringType()),
     T.StructField("src_line", T.IntegerType()), T.StructField("ingest_ts", T.TimestampNTZType())]
    + [T.StructField(f, T.StringType()) for f in FIELDS]
)

_KEY = "_dedup_key"


@dataclass
class IngestPaths:
    """Folders of one ingestion stream: sink, quarantine, seen keys and the stream checkpoint."""

    root: str

    @property
    def valid(self) -> str:
        return f"{self.root}/valid"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen_keys"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def process_batch(batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Deduplicate one micro-batch against earlier ones, check it and write its outputs."""
    spark = batch.sparkSession
    firsts = first_positions(batch)
    if path_exists(spark, paths.seen):
        seen = spark.read.parquet(paths.seen).where(F.col("batch_id") < batch_id).select(_KEY)
        firsts = firsts.join(seen, firsts[_KEY].eqNullSafe(seen[_KEY]), "left_anti")
    firsts = firsts.cache()
    kept = join_small(batch, firsts.select("src_pos"), ["src_pos"], "left_semi")
    checked = quality.with_raw_rejects(kept).cache()
    valid = checked.where(F.size("errors") == 0).drop("errors", "raw")
    valid = valid.withColumn("net_amount", net_amount())
    valid.write.mode("overwrite").parquet(f"{paths.valid}/batch_id={batch_id}")
    rejected = checked.where(F.size("errors") > 0)
    quarantined = rejected.select(*quality.SOURCE_COLUMNS, "raw.*", "errors")
    quarantined.write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")
    firsts.select(_KEY).write.mode("overwrite").parquet(f"{paths.seen}/batch_id={batch_id}")
    checked.unpersist()
    firsts.unpersist()


def start_ingest(spark: SparkSession, landing: str, paths: IngestPaths, files_per_batch: int | None = 1,
                 available_now: bool = True):
    """Start the ingestion stream over drop files under ``landing``; returns the running query.

    With ``files_per_batch`` None a micro-batch takes all files that have arrived, so a backlog of many
    small files costs one batch, and files of one batch may have been written in any order.
    """
    source = spark.readStream.schema(DROP_SCHEMA)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    stream = source.parquet(landing)
    writer = (stream.writeStream.foreachBatch(lambda df, i: process_batch(df, i, paths))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_valid(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Everything the stream has appended to its sink."""
    return spark.read.parquet(paths.valid)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rejected rows with their raw values and reasons."""
    return spark.read.parquet(paths.quarantine)
