"""Dense surrogate keys: number rows 1..N in sort order.

The rows are range-partitioned on the sort columns and written to reliable storage, so each partition
holds a contiguous, stable slice of the order; rows are numbered inside their partition and shifted by
the row count of all earlier partitions (a table with one row per partition).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target rows per partition.
ROWS_PER_PARTITION = 2_000_000


def number_rows(df: DataFrame, order_cols: Sequence[str], id_col: str, distinct: bool = True,
                rows_per_partition: int = ROWS_PER_PARTITION) -> tuple[DataFrame, int]:
    """Return ``df`` (its distinct ``order_cols`` when ``distinct``) with ``id_col`` = 1..N, and N.

    Strings sort by Unicode code point, so case and accents give different keys and ``'Z'`` comes
    before ``'a'``.
    """
    values = (df.select(*order_cols).distinct() if distinct else df).checkpoint()
    n = values.count()
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    parts = max(1, math.ceil(n / rows_per_partition))
    ranged = (values.repartitionByRange(parts, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))))
    # One row per partition: a proven small side.
    numbered = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    numbered = numbered.withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("int"))
    return numbered.select(id_col, *[c for c in values.columns]), n
