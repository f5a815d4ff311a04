"""Joins against tables whose size is only known at run time.

A side is broadcast only after counting it and finding it under a row bound, so a dimension that
grows with the data falls back to a shuffle join instead of exhausting executor memory.  Beyond the
bound, adaptive execution still re-plans from the real shuffle sizes and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | Column, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, small_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most ``max_rows`` rows.

    ``small_rows`` skips the count when the caller already knows the size.
    """
    n = small.count() if small_rows is None else small_rows
    right = F.broadcast(small) if n <= max_rows else small
    on_arg = list(on) if not isinstance(on, Column) else on
    return big.join(right, on_arg, how)
