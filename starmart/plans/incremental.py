"""Incremental loading of drop files, driven by a ledger of load attempts.

The ledger is append-only Parquet: an attempt is written as ``running`` before its files are
loaded and again with its final status afterwards, so a job that stops half-way leaves a visible
``running`` attempt and its files stay pending.  Loading adds the pending files' valid orders that the
fact doesn't have yet as new files beside the stored ones; drop files already committed are never read
again, and a rerun with no pending files changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import arrivals, quality
from starmart.operators.star import with_amounts
from starmart.plans.appended import AppendedTables

LEDGER_SCHEMA = ("attempt_id bigint, src_file string, started_at timestamp_ntz, "
                 "finished_at timestamp_ntz, status string")

FACT_COLUMNS = ["order_id", "origin", "src_pos", "src_file", "customer_id", "date_id", "quantity",
                "net_amount"]


class LoadLedger:
    """Load attempts: an optional earlier ledger plus the attempts this ledger records itself."""

    def __init__(self, spark: SparkSession, path: str, earlier: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.earlier = earlier

    def _own(self) -> DataFrame | None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path) if files.exists(path) else None

    def read(self) -> DataFrame:
        """One row per attempt: its final row when it finished, else its ``running`` row."""
        parts = [df for df in (self.earlier, self._own()) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        rows = parts[0].select(*[c.split()[0] for c in LEDGER_SCHEMA.split(", ")])
        for extra in parts[1:]:
            rows = rows.unionByName(extra)
        latest = F.max_by(F.struct(*rows.columns), F.col("finished_at").isNotNull())
        return rows.groupBy("attempt_id").agg(latest.alias("_r")).select("_r.*")

    def _write(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(self.path)

    def start(self, files: Sequence[str]) -> list[int]:
        """Record a running attempt per file before loading it; returns the attempt ids."""
        top = self.read().agg(F.max("attempt_id")).first()[0] or 0
        now = dt.datetime.now()
        ids = [top + i + 1 for i in range(len(files))]
        self._write([(i, f, now, None, "running") for i, f in zip(ids, files)])
        return ids

    def finish(self, ids: Sequence[int], files: Sequence[str], status: str,
               started: dt.datetime | None = None) -> None:
        """Record the final status of attempts after their files were written or failed."""
        now = dt.datetime.now()
        self._write([(i, f, started or now, now, status) for i, f in zip(ids, files)])


def load_pending(spark: SparkSession, raw: DataFrame, ledger: LoadLedger, fact_root: str) -> DataFrame:
    """Merge the valid orders of pending drop files into the fact, insert-only, and commit them.

    The first load starts the fact from the files the ledger already marks committed.  Returns the
    fact as it stands afterwards.
    """
    fact = AppendedTables(spark, fact_root)

    def orders(rows: DataFrame, origin: str) -> DataFrame:
        valid = quality.validated(rows).where(F.size("errors") == 0)
        return with_amounts(valid).withColumn("origin", F.lit(origin)).select(*FACT_COLUMNS)

    if not fact.version():
        done = raw.join(arrivals.committed_files(ledger.read()), "src_file", "left_semi")
        fact.commit({"fact_orders": orders(done, "target")})
    files = arrivals.pending_files(raw, ledger.read()).select("src_file")
    pending = [r["src_file"] for r in files.collect()]
    if not pending:
        return fact.read("fact_orders")
    started = dt.datetime.now()
    ids = ledger.start(pending)
    try:
        source = orders(raw.join(files, "src_file", "left_semi"), "source")
        stored = fact.read("fact_orders").select("order_id")
        fact.commit({"fact_orders": source.join(stored, "order_id", "left_anti").select(*FACT_COLUMNS)})
    except Exception:
        ledger.finish(ids, pending, "failed", started)
        raise
    ledger.finish(ids, pending, "committed", started)
    return fact.read("fact_orders")
