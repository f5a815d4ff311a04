"""Sales drop files in CSV form.

Fields bind by header name, never by position: the reader takes the header row, keeps every value
as text (no type inference that would turn ``007`` into ``7``), and the contract's typing happens
later in one projection.  A source position column records file order, which Spark rows otherwise
lack.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.contract import FIELDS


class MissingColumnsError(ValueError):
    """A source lacks contract columns."""


def _files_by_header(spark: SparkSession, paths: str | list[str]) -> list[list[str]]:
    """Files that share a header line, as the CSV reader takes one file's header for all it reads."""
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("row"),
        F.col("_metadata.file_block_start").alias("block")).where("block = 0")
    headers = lines.groupBy("path").agg(F.min_by("value", "row").alias("header"))
    return [r.files for r in headers.groupBy("header").agg(
        F.sort_array(F.collect_list("path")).alias("files")).orderBy("header").collect()]


def read_sales_csv(spark: SparkSession, paths: str | Sequence[str], fields: Sequence[str] = FIELDS,
                   multiline: bool = False) -> DataFrame:
    """Read CSV drop files with a header into ``src_pos``, ``src_file`` and the contract fields as text.

    ``src_pos`` orders rows by file, then by position inside the file; it is taken at the scan,
    before any shuffle, from the file path, the split offset and the row id within the split.
    Quoted fields may contain commas; a doubled quote is one quote.  Multi-line quoted fields are
    opt-in because they stop Spark from splitting large files.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("escape", '"').option("multiLine", multiline).option("mode", "PERMISSIVE"))

    def scan(files: str | list[str]) -> DataFrame:
        df = reader.csv(files)
        missing = [f for f in fields if f not in df.columns]
        if missing:
            raise MissingColumnsError(f"missing contract columns: {', '.join(missing)}")
        return df.select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("_metadata.file_name").alias("src_file"),
            *[F.col(f"`{f}`").alias(f) for f in fields],
        )

    given = paths if isinstance(paths, str) else list(paths)
    groups = _files_by_header(spark, given)
    scanned = reduce(DataFrame.union, map(scan, groups or [given]))
    # Within one split the row id follows file order.  Splits are ranked by (path, offset) in a
    # table with one row per split, so no pass sorts the records themselves.
    splits = (scanned.groupBy("_path", "_block").agg(F.min("_row").alias("_first"))
              .withColumn("_split", F.row_number().over(Window.orderBy("_path", "_block")) - 1))
    positioned = scanned.join(splits, ["_path", "_block"])
    src_pos = F.col("_split").cast("bigint") * F.lit(1 << 32) + (F.col("_row") - F.col("_first"))
    return positioned.select(src_pos.alias("src_pos"), "src_file", *fields)
