"""Ordered scans within groups that may be very large.

A window partitioned by a key sorts each key's rows in one task, so one key holding a third of the
data becomes one enormous task.  Here rows are range-partitioned on ``(key, order...)`` and written
to reliable storage: a hot key spreads over many partitions, each holding a contiguous slice of its
order.  Work inside a slice is a window over ``(partition, key)``; the link between slices goes
through a table with one row per (partition, key) slice, which is at most partitions + keys rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import join_small
from starmart.session import stored


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


# Largest key group, in rows, that a window partitioned by the key may sort in one task.
WINDOW_MAX_GROUP_ROWS = 5_000_000


def number_changes(df: DataFrame, key: str, order: Sequence[str], attrs: Sequence[str],
                   partitions: int | None = None,
                   max_group_rows: int = WINDOW_MAX_GROUP_ROWS) -> DataFrame:
    """Add ``version``: 1 at each key's first row, plus one at every row whose ``attrs`` differ
    (nulls equal) from the previous row of the same key in ``order``.

    The input is written once; if its largest key group has at most ``max_group_rows`` rows, a
    window partitioned by the key does the work, else the range-partitioned scan below.
    """
    order, attrs = list(order), list(attrs)
    base = stored(df)
    biggest = base.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if biggest <= max_group_rows:
        w = Window.partitionBy(key).orderBy(*order)
        cur = F.struct(*[F.col(c) for c in attrs])
        prev = F.lag(cur).over(w)
        changed = (F.row_number().over(w) == 1) | ~prev.eqNullSafe(cur)
        flagged = base.withColumn("_chg", changed.cast("int"))
        running = F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))
        return flagged.withColumn("version", running.cast("int")).drop("_chg")
    return _number_changes_ranged(base, key, order, attrs, partitions)


def _number_changes_ranged(df: DataFrame, key: str, order: list[str], attrs: list[str],
                           partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, key, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    in_slice = Window.partitionBy("_part", key).orderBy(*order)
    prev = F.struct(*[F.lag(c).over(in_slice).alias(c) for c in attrs])
    cur = F.struct(*[F.col(c) for c in attrs])
    rows = ranged.withColumn("_prev", prev).withColumn("_cur", cur).withColumn(
        "_i", F.row_number().over(in_slice))
    # Last row of every slice, and the last row of the previous slice of the same key.
    last = F.max(F.struct(*[F.col(c) for c in order], F.col("_cur").alias("_attrs")))
    slices = ranged.withColumn("_cur", cur).groupBy("_part", key).agg(last.alias("_last"))
    by_key = Window.partitionBy(key).orderBy("_part")
    slices = slices.select("_part", key, F.lag("_last._attrs").over(by_key).alias("_before"))
    rows = join_small(rows, slices, ["_part", key], "inner")
    before = F.when(F.col("_i") == 1, F.col("_before")).otherwise(F.col("_prev"))
    first_of_key = (F.col("_i") == 1) & F.col("_before").isNull()
    changed = first_of_key | ~before.eqNullSafe(F.col("_cur"))
    flagged = rows.withColumn("_chg", changed.cast("int")).checkpoint(eager=True)
    counts = flagged.groupBy("_part", key).agg(F.sum("_chg").alias("_n"))
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", key, F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                            .alias("_off"))
    local = F.sum("_chg").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    out = join_small(flagged.withColumn("_local", local), offsets, ["_part", key], "inner")
    return out.withColumn("version", (F.col("_off") + F.col("_local")).cast("int")).drop(
        "_part", "_prev", "_cur", "_i", "_before", "_chg", "_local", "_off")


def running_sums(df: DataFrame, groups: Sequence[str], order: Sequence[str], sums: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """``df`` with each column of ``sums`` replaced by its sum over the group's rows up to this one.

    ``order`` must tell the rows of a group apart; ``groups`` must not be null.  Rows are range-partitioned,
    so a group spreads over many tasks, and each range starts at the sum of the ranges before it.
    """
    groups, parts = list(groups), partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *groups, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_part", *groups).agg(*[F.sum(c).alias(f"_{c}") for c in sums]).select(
        "_part", *groups, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    so_far = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = join_small(ranged, before, ["_part", *groups])
    totals = {c: F.col(f"_{c}") + F.sum(c).over(so_far) for c in sums}
    return rows.select(*[totals[c].alias(c) if c in totals else F.col(c) for c in df.columns])
