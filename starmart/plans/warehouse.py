"""Targets the star is loaded into: versioned Parquet table sets, JDBC tables and a load ledger.

Spark has no multi-table transaction, so a Parquet load writes every table of the set into a new
version folder, dimensions first, and commits the version by writing a marker file last.  Readers
take the newest version with a marker, so they never see a mix of old and new tables, and a load
that fails part-way leaves the previous version current.  Paths go through the Hadoop file system
API, so the same code works on local disks, HDFS or object stores.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.star import STAR_TABLES
from starmart.session import ensure_checkpoint_dir

COMMIT_MARKER = "_COMMITTED"

# Stored schema of each star table, in stored column order; the first column is the primary key.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": T.StructType([
        T.StructField("customer_id", T.StringType()), T.StructField("customer_name", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("first_purchase_date", T.DateType()),
        T.StructField("last_purchase_date", T.DateType()),
        T.StructField("monthly_burn", T.DoubleType()), T.StructField("churn_flag", T.IntegerType()),
    ]),
    "dim_product": T.StructType([
        T.StructField("product_id", T.StringType()), T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()), T.StructField("sub_category", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]),
    "dim_sales_rep": T.StructType([
        T.StructField("sales_rep_id", T.IntegerType()), T.StructField("sales_rep", T.StringType()),
    ]),
    "dim_channel": T.StructType([
        T.StructField("channel_id", T.IntegerType()), T.StructField("sales_channel", T.StringType()),
        T.StructField("payment_method", T.StringType()),
    ]),
    "dim_region": T.StructType([
        T.StructField("region_id", T.IntegerType()), T.StructField("region", T.StringType()),
    ]),
    "dim_date": T.StructType([
        T.StructField("date_id", T.DateType()), T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()), T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()), T.StructField("month_name", T.StringType()),
    ]),
    "fact_sales": T.StructType([
        T.StructField("order_id", T.StringType()), T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()), T.StructField("channel_id", T.IntegerType()),
        T.StructField("sales_rep_id", T.IntegerType()), T.StructField("region_id", T.IntegerType()),
        T.StructField("date_id", T.DateType()), T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()), T.StructField("discount_pct", T.DoubleType()),
        T.StructField("gross_amount", T.DoubleType()), T.StructField("net_amount", T.DoubleType()),
        T.StructField("operating_expenses", T.DoubleType()),
        T.StructField("cash_balance", T.DoubleType()), T.StructField("debt_balance", T.DoubleType()),
        T.StructField("customer_type", T.StringType()),
    ]),
}

# Foreign keys declared on a relational target: (fact column, dimension, dimension key).
STAR_FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("customer_id", "dim_customer", "customer_id"), ("product_id", "dim_product", "product_id"),
    ("channel_id", "dim_channel", "channel_id"), ("sales_rep_id", "dim_sales_rep", "sales_rep_id"),
    ("region_id", "dim_region", "region_id"), ("date_id", "dim_date", "date_id"),
]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the stored columns in stored order, cast to the stored types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def default_root(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` under the shared storage the session names for lineage cuts."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/starmart/{name}"


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = self._Path(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, rel: str) -> bool:
        return bool(self.fs.exists(self._Path(self.root, rel)))

    def touch(self, rel: str, text: str = "") -> None:
        out = self.fs.create(self._Path(self.root, rel), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def children(self, rel: str = "") -> list[str]:
        p = self._Path(self.root, rel) if rel else self.root
        if not self.fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(p) if s.isDirectory())


class VersionedTables:
    """A set of tables replaced together: each load is a new version folder committed by a marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def versions(self) -> list[str]:
        """Committed versions, oldest first."""
        return [v for v in self._fs.children("versions")
                if self._fs.exists(f"versions/{v}/{COMMIT_MARKER}")]

    def current(self) -> str | None:
        committed = self.versions()
        return committed[-1] if committed else None

    def table_path(self, table: str, version: str | None = None) -> str:
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return f"{self.root}/versions/{version}/{table}"

    def read(self, table: str, version: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self.table_path(table, version))

    def publish(self, tables: dict[str, DataFrame], order: Sequence[str],
                schemas: dict[str, T.StructType] | None = None,
                partition_by: dict[str, list[str]] | None = None) -> dict[str, int]:
        """Write ``tables`` in ``order`` as a new version and commit it; return rows written."""
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        written: dict[str, int] = {}
        for name in order:
            df = tables[name]
            if schemas and name in schemas:
                df = conform(df, schemas[name])
            obs = Observation(f"rows_{name}_{version}")
            writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
            parts = (partition_by or {}).get(name)
            if parts:
                writer = writer.partitionBy(*parts)
            writer.parquet(f"{self.root}/versions/{version}/{name}")
            written[name] = int(obs.get["rows"])
        self._fs.touch(f"versions/{version}/{COMMIT_MARKER}", version)
        return written


def load_report(spark: SparkSession, counts: dict[str, int], loaded: bool,
                tables: Sequence[str] = STAR_TABLES) -> DataFrame:
    """One row per star table: rows written (0 when the load was refused) and whether it loaded."""
    rows = [(t, int(counts.get(t, 0)) if loaded else 0, loaded) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, loaded boolean")


def jdbc_create_statements(schemas: dict[str, T.StructType] = STAR_SCHEMAS,
                           foreign_keys: list[tuple[str, str, str]] = STAR_FOREIGN_KEYS,
                           fact: str = "fact_sales") -> dict[str, str]:
    """``CREATE TABLE`` statements with primary and foreign keys for a relational target."""
    sql_types = {T.StringType: "VARCHAR(1000)", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE PRECISION",
                 T.DateType: "DATE"}
    out = {}
    for name, schema in schemas.items():
        cols = [f"{f.name} {sql_types[type(f.dataType)]}"
                + (" NOT NULL" if i == 0 else "") for i, f in enumerate(schema.fields)]
        cols.append(f"PRIMARY KEY ({schema.fields[0].name})")
        if name == fact:
            cols += [f"FOREIGN KEY ({c}) REFERENCES {d} ({k})" for c, d, k in foreign_keys]
        out[name] = f"CREATE TABLE {name} ({', '.join(cols)})"
    return out


def jdbc_load(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
              order: Sequence[str] = STAR_TABLES,
              schemas: dict[str, T.StructType] = STAR_SCHEMAS, batchsize: int = 10_000,
              num_partitions: int = 8) -> dict[str, int]:
    """Replace the contents of existing relational tables, dimensions first, without cascading.

    The tables must exist with their keys (see ``jdbc_create_statements``).  The fact is emptied
    first so no dimension row is still referenced when its table is replaced; each table is then
    truncated and appended to.  A relational target is not replaced atomically across tables: run
    the key checks first, as the load jobs do.
    """
    written: dict[str, int] = {}
    conformed = {n: conform(tables[n], schemas[n]) for n in order}
    opts = {**properties, "batchsize": str(batchsize), "numPartitions": str(num_partitions),
            "truncate": "true", "cascadeTruncate": "false"}
    fact = order[-1]
    empty_fact = conformed[fact].limit(0)
    empty_fact.write.mode("overwrite").options(**opts).jdbc(url, fact)
    for name in order:
        obs = Observation(f"jdbc_{name}_{uuid.uuid4().hex[:8]}")
        df = conformed[name].observe(obs, F.count(F.lit(1)).alias("rows"))
        df.write.mode("overwrite").options(**opts).jdbc(url, name)
        written[name] = int(obs.get["rows"])
    return written


def register_tables(spark: SparkSession, tables: VersionedTables, database: str,
                    names: Sequence[str] = STAR_TABLES) -> list[str]:
    """Create catalog tables for ``names`` over the current committed version, or repoint them.

    A table that does not exist yet is created as an external Parquet table; one that exists is
    moved to the new version's location, so catalog readers switch tables by metadata only.
    """
    version = tables.current()
    if version is None:
        raise FileNotFoundError(f"no committed version under {tables.root}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name in names:
        full = f"`{database}`.`{name}`"
        location = tables.table_path(name, version)
        if spark.catalog.tableExists(name, database):
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {full}")
        else:
            spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")
        created.append(f"{database}.{name}")
    return created
