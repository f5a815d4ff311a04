"""Hash buckets as short lists, so that a frequent key is many rows and never one task's group."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Most items of one bucket in a row; larger buckets take several rows.
LIST_ITEMS = 512
ROWS_PER_PARTITION = 1_000_000


def bucket_lists(rows: DataFrame, count: int, values: Sequence[str],
                 items: int = LIST_ITEMS) -> DataFrame:
    """Gather the long columns ``values`` of each ``bucket`` in lists of at most ``items``.

    ``count`` is the number of ``rows``.  They are range-partitioned by bucket and value, which
    deals a large bucket over several tasks.
    """
    parts = max(1, math.ceil(count / ROWS_PER_PARTITION),
                rows.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = batch.column("bucket").to_numpy()
            new = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
            inside = np.arange(len(bucket)) - np.repeat(new, np.diff([*new, len(bucket)]))
            starts = np.flatnonzero(inside % items == 0)
            offsets = pa.array([*starts, len(bucket)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[starts]),
                 *(pa.ListArray.from_arrays(offsets, batch.column(v)) for v in values)],
                ["bucket", *values])

    return (rows.repartitionByRange(parts, "bucket", *values)
            .sortWithinPartitions("bucket", *values)
            .mapInArrow(run, ", ".join(["bucket long", *(f"{v} array<long>" for v in values)])))
