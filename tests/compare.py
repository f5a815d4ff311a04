"""Compare a Spark result with rows from DuckDB, order-insensitively and with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["sales_raw", "feed_lines", "prior_customers", "load_ledger"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with each landing table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (int, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _sort_key(row):
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.6g}")
        return (2, str(x))
    return tuple(k(x) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_df, duck_rows, rel: float = 1e-9) -> None:
    """Spark rows equal DuckDB rows as multisets, numbers within a relative tolerance."""
    got = canon_rows(spark_df.collect())
    want = canon_rows(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"\n got  {g}\n want {w}"
