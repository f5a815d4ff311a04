"""Duplicate orders: keep the first copy in file order, and count the copies.

The key is the order id stripped of outer whitespace with NA tokens as missing; all rows with a
missing id form one group.  Instead of a window partitioned by the key (which would put a hot key,
such as the missing-id group, in one sorted task), the first position of each key comes from a hash
aggregate with map-side partial aggregation, and the rows are then picked by their unique position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalize

_KEY = "_dedup_key"


def first_positions(raw: DataFrame, key: str = "order_id", order: str = "src_pos") -> DataFrame:
    """One row per key: ``order`` of its first row and ``copies``, the group's row count."""
    return (raw.select(normalize(F.col(key)).alias(_KEY), F.col(order))
            .groupBy(_KEY)
            .agg(F.min(order).alias(order), F.count(F.lit(1)).alias("copies")))


def dedup_keep_first(raw: DataFrame, key: str = "order_id", order: str = "src_pos") -> DataFrame:
    """Rows of ``raw`` that come first in ``order`` for their key, unchanged, plus ``copies``.

    Validity plays no part: if the first copy of an order is bad, the order is later lost.
    """
    firsts = first_positions(raw, key, order).select(order, "copies")
    # Hash-partitioning the rows by position is the exchange a shuffle join on it needs anyway; it
    # also spreads the per-row work after the join over all tasks when the other side is broadcast.
    return raw.repartition(order).join(firsts, order, "inner")


def duplicate_group_rows(raw: DataFrame, key: str = "order_id", order: str = "src_pos") -> DataFrame:
    """One row: ``rows`` in groups of two or more rows (three copies count 3) and ``groups``."""
    groups = first_positions(raw, key, order).where(F.col("copies") > 1)
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("groups"),
    )


def duplicate_surplus_rows(raw: DataFrame, key: str = "order_id", order: str = "src_pos") -> DataFrame:
    """One row: ``surplus``, the rows beyond the first of each key (three copies count 2)."""
    return first_positions(raw, key, order).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("surplus")
    )


def mark_surplus(raw: DataFrame, key: str = "order_id", order: str = "src_pos") -> DataFrame:
    """All rows of ``raw`` with ``is_first``: true on the row that deduplication keeps."""
    firsts = first_positions(raw, key, order).select(order, F.lit(True).alias("is_first"))
    return raw.join(firsts, order, "left").withColumn(
        "is_first", F.coalesce(F.col("is_first"), F.lit(False))
    )
