"""DuckDB statements of the profiling jobs over the raw sales table."""

from __future__ import annotations

import math

from starmart.contract import CATEGORICAL_FIELDS, FIELDS, MEASURES
from starmart.plans.sales_sql import DECIMAL_PATTERN_SQL as _DEC
from starmart.plans.sales_sql import NA_TOKENS_SQL as _TOKENS
from starmart.plans.sales_sql import WHITESPACE_SQL as _WS
from starmart.plans.star_sql import with_star

_RAW_COLUMNS = ["src_pos", "src_file", "src_line", "ingest_ts", *FIELDS]


def _measure(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DEC}) THEN try_cast({c} AS DOUBLE) END AS {c}"


_LONG = f"""
wide AS (SELECT {", ".join(_measure(m) for m in MEASURES)} FROM sales_n),
long AS (SELECT column_name, value FROM wide
         UNPIVOT (value FOR column_name IN ({", ".join(MEASURES)})))"""

PROFILE_DESCRIBE_SQL = with_star(f"""
WITH {_LONG}
SELECT column_name, count(*) AS count, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY column_name""")

PROFILE_OUTLIERS_SQL = with_star(f"""
WITH {_LONG},
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM long GROUP BY 1),
f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT f.column_name, q1, q3, low, high, count(*) FILTER (WHERE value < low) AS below,
       count(*) FILTER (WHERE value > high) AS above
FROM long JOIN f USING (column_name) GROUP BY ALL""")


def _pair(a: str, b: str) -> str:
    x = f"CASE WHEN {b} IS NOT NULL THEN {a} END"
    y = f"CASE WHEN {a} IS NOT NULL THEN {b} END"
    denom = f"(stddev_samp({x}) * stddev_samp({y}))"
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, count({x}) AS n, "
            f"CASE WHEN count({x}) >= 2 AND {denom} > 0 THEN "
            f"greatest(-1.0, least(1.0, covar_samp({x}, {y}) / {denom})) END AS r FROM wide")


PROFILE_CORRELATION_SQL = with_star(
    f"WITH {_LONG}\n"
    + "\nUNION ALL ".join(_pair(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:])
)


def _nulls(c: str) -> str:
    v = f"CAST({c} AS VARCHAR)"
    missing = f"({v} IS NULL OR {v} IN ({_TOKENS}))"
    unparseable = "0"
    if c in MEASURES:
        s = f"trim({v}, {_WS})"
        unparseable = (f"count(*) FILTER (WHERE NOT {missing} AND trim({v}, {_WS}) <> '' AND "
                       f"(NOT regexp_full_match({s}, {_DEC}) OR try_cast({s} AS DOUBLE) IS NULL))")
    return (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {missing}) AS missing, "
            f"{unparseable} AS unparseable FROM sales_raw")


PROFILE_NULLS_SQL = "\nUNION ALL ".join(_nulls(c) for c in _RAW_COLUMNS)

PROFILE_WHITESPACE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, {_WS}) <> {c}) "
    f"AS changed FROM sales_raw" for c in FIELDS)

PROFILE_DISTINCT_VALUES_SQL = f"""
WITH long AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS value, src_pos "
    f"FROM sales_raw" for c in CATEGORICAL_FIELDS)}),
per AS (SELECT column_name, value, min(src_pos) AS first_src_pos, count(*) AS rows FROM long GROUP BY 1, 2)
SELECT column_name, value, first_src_pos,
       row_number() OVER (PARTITION BY column_name ORDER BY first_src_pos) AS appearance, rows
FROM per"""

NA_TOKEN_AUDIT_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS token, count(*) AS rows FROM sales_raw "
    f"WHERE {c} IS NULL OR {c} IN ({_TOKENS}) GROUP BY {c}" for c in FIELDS)

HEAD_ROWS_SQL = "SELECT * FROM sales_raw ORDER BY src_pos LIMIT 10"

PROFILE_HISTOGRAM_SQL = with_star(f"""
WITH {_LONG},
s AS (SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1),
w AS (SELECT *, least((hi - lo) / (log2(n) + 1),
                      greatest(2 * (q3 - q1) * pow(n, -1.0 / 3.0), (hi - lo) / sqrt(n) / 2)) AS width FROM s),
k AS (SELECT column_name,
             CASE WHEN hi = lo THEN 1 ELSE greatest(1, CAST(ceil((hi - lo) / width) AS INTEGER)) END AS k,
             CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS hi FROM w),
e AS (SELECT *, list_transform(range(k), lambda i: lo + i * ((hi - lo) / k)) AS edges FROM k),
b AS (SELECT column_name, greatest(0, len(list_filter(edges, lambda x: x <= value)) - 1) AS bin
      FROM long JOIN e USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS count FROM b GROUP BY 1, 2),
g AS (SELECT column_name, k, lo, hi, unnest(range(k)) AS bin FROM k)
SELECT g.column_name, g.bin, lo + g.bin * ((hi - lo) / k) AS lower,
       CASE WHEN g.bin = k - 1 THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / k) END AS upper,
       coalesce(c.count, 0) AS count
FROM g LEFT JOIN c USING (column_name, bin)""")

PROFILE_DENSITY_SQL = with_star(f"""
WITH {_LONG},
s AS (SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
             stddev_samp(value) * pow(count(*), -0.2) AS h
      FROM long GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT column_name, n, h, unnest(range(200)) AS point, lo, hi FROM s),
x AS (SELECT column_name, n, h, point, lo + point * ((hi - lo) / 199) AS x FROM g)
SELECT x.column_name, x.point, x.x,
       sum(exp(-pow((x.x - long.value) / x.h, 2) / 2)) / (x.n * x.h * {math.sqrt(2 * math.pi)!r}) AS density
FROM x JOIN long USING (column_name) GROUP BY x.column_name, x.point, x.x, x.n, x.h""")


_CELLS = "\nUNION ALL ".join(
    [f"SELECT month, '{m}' AS column_name, {m} AS number, NULL AS label FROM by_month" for m in MEASURES]
    + [f"SELECT month, '{c}', NULL, {c} FROM by_month" for c in CATEGORICAL_FIELDS])

PROFILE_DRIFT_SQL = with_star(f"""
WITH by_month AS (SELECT CAST(date_trunc('month', ingest_ts) AS DATE) AS month,
                         {", ".join(_measure(m) for m in MEASURES)}, {", ".join(CATEGORICAL_FIELDS)} FROM sales_n),
cells AS ({_CELLS}),
totals AS (SELECT month, column_name, count(number) + count(label) AS present, 1 - present / count(*) AS missing
           FROM cells GROUP BY 1, 2),
pairs AS (SELECT *, lag(month) OVER w AS prev_month, lag(present) OVER w AS prev_present,
                 lag(missing) OVER w AS prev_missing
          FROM totals WINDOW w AS (PARTITION BY column_name ORDER BY month)),
rows AS (
  SELECT p.month, column_name, number, label, count(*) FILTER (c.month = p.month) / any_value(present) AS now,
         count(*) FILTER (c.month = prev_month) / any_value(prev_present) AS before
  FROM pairs p JOIN cells c USING (column_name)
  WHERE c.month IN (p.month, prev_month) AND (number IS NOT NULL OR label IS NOT NULL)
    AND present > 0 AND prev_present > 0
  GROUP BY ALL),
gaps AS (SELECT month, column_name, label, abs(now - before) AS change,
                abs(sum(now - before) OVER (PARTITION BY month, column_name ORDER BY number)) AS gap FROM rows),
distances AS (SELECT month, column_name, CASE WHEN count(label) > 0 THEN sum(change) / 2 ELSE max(gap) END AS distance
              FROM gaps GROUP BY 1, 2)
SELECT p.month, column_name, present, missing, prev_missing, distance
FROM pairs p LEFT JOIN distances d USING (month, column_name) WHERE prev_month IS NOT NULL""")
