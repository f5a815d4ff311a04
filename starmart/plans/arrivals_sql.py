"""DuckDB statements of the arrival, ledger and incremental-merge jobs."""

from __future__ import annotations

import re

from starmart.plans.sales_sql import EVERY_ROW_CTE, TIMESTAMP_PATTERN_SQL, checked_sales_cte
from starmart.plans.star_sql import with_star

_LATENESS = f"""
parsed AS (SELECT src_pos, src_file, raw_order_id, ingest_ts,
                  CASE WHEN regexp_full_match(order_date, {TIMESTAMP_PATTERN_SQL})
                       THEN try_cast(order_date AS TIMESTAMP) END AS od FROM sales_n),
lateness AS (SELECT *, date_diff('second', od, ingest_ts) AS lag_s,
                    date_diff('second', od, ingest_ts) > 3 * 86400 AS late
             FROM parsed WHERE od IS NOT NULL)"""

LATE_ROWS_QUARANTINE_SQL = with_star(f"""
WITH {_LATENESS}
SELECT src_pos, src_file, raw_order_id AS order_id, od AS order_date, ingest_ts,
       CAST(floor(lag_s / 86400) AS INTEGER) AS late_days
FROM lateness WHERE late""")

LATE_ARRIVAL_REPORT_SQL = with_star(f"""
WITH {_LATENESS}
SELECT CAST(ingest_ts AS DATE) AS ingest_day, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       CAST(floor(max(lag_s) FILTER (WHERE late) / 86400) AS INTEGER) AS max_late_days,
       quantile_cont(lag_s / 3600.0, 0.5) AS median_lag_hours
FROM lateness GROUP BY 1""")

FILE_QUALITY_SCORECARD_SQL = with_star(f"""
WITH {_LATENESS},
files AS (SELECT src_file, count(*) AS rows FROM sales_raw GROUP BY 1),
k AS (SELECT src_file, count(*) AS kept, count(*) FILTER (WHERE len(errors) > 0) AS rejected
      FROM checked GROUP BY 1),
l AS (SELECT src_file, count(*) FILTER (WHERE late) AS late FROM lateness GROUP BY 1)
SELECT f.src_file, f.rows, f.rows - coalesce(k.kept, 0) AS surplus, coalesce(k.rejected, 0) AS rejected,
       coalesce(k.kept, 0) - coalesce(k.rejected, 0) AS valid,
       CASE WHEN coalesce(k.kept, 0) > 0 THEN k.rejected / k.kept END AS reject_rate,
       coalesce(l.late, 0) AS late
FROM files f LEFT JOIN k USING (src_file) LEFT JOIN l USING (src_file)""")

RESTART_PENDING_FILES_SQL = """
WITH files AS (SELECT src_file, count(*) AS row_count FROM sales_raw GROUP BY 1),
done AS (SELECT DISTINCT src_file FROM load_ledger WHERE status = 'committed'),
att AS (SELECT src_file, count(*) AS attempts, arg_max(status, (started_at, attempt_id)) AS last_status
        FROM load_ledger GROUP BY 1)
SELECT f.src_file, f.row_count, coalesce(a.attempts, 0) AS attempts, a.last_status
FROM files f LEFT JOIN att a USING (src_file) WHERE f.src_file NOT IN (SELECT src_file FROM done)"""

_CHAIN = ["sales_n", "firsts", "kept", "typed", "checked", "clean", "orders"]


def _prefixed_chain(prefix: str, source: str) -> str:
    text = checked_sales_cte(source)
    for name in _CHAIN:
        text = re.sub(rf"\b{name}\b", f"{prefix}{name}", text)
    return text


_COMMITTED = "(SELECT * FROM sales_raw WHERE src_file IN (SELECT src_file FROM load_ledger WHERE status = 'committed'))"
_PENDING = "(SELECT * FROM sales_raw WHERE src_file NOT IN (SELECT src_file FROM load_ledger WHERE status = 'committed'))"

INCREMENTAL_FACT_MERGE_SQL = f"""
WITH {_prefixed_chain("t_", _COMMITTED)},
{_prefixed_chain("s_", _PENDING)}
SELECT m.order_id, m.origin, m.src_pos, r.src_file, m.customer_id, m.date_id, m.quantity, m.net_amount
FROM (SELECT order_id, 'target' AS origin, src_pos, customer_id, date_id, quantity, net_amount FROM t_orders
      UNION ALL
      SELECT order_id, 'source', src_pos, customer_id, date_id, quantity, net_amount FROM s_orders
      WHERE order_id NOT IN (SELECT order_id FROM t_orders)) m
JOIN sales_raw r USING (src_pos)"""

# A star keeps the numbers of its committed part; what only new orders have is numbered on from there.
_KEYS = {"region": "region", "rep": "sales_rep", "channel": "sales_channel, payment_method"}


def _numbered(name: str, columns: str) -> str:
    return f"""
t_{name} AS (SELECT *, row_number() OVER (ORDER BY {columns}) AS {name}_key
             FROM (SELECT DISTINCT {columns} FROM t_orders)),
{name}_keys AS (
  SELECT * FROM t_{name} UNION ALL
  SELECT *, row_number() OVER (ORDER BY {columns}) + (SELECT coalesce(max({name}_key), 0) FROM t_{name})
  FROM (SELECT DISTINCT {columns} FROM added EXCEPT SELECT {columns} FROM t_{name}))"""


INCREMENTAL_STAR_LOAD_SQL = f"""
WITH {_prefixed_chain("t_", _COMMITTED)},
{_prefixed_chain("s_", _PENDING)},
added AS (SELECT * FROM s_orders WHERE order_id NOT IN (SELECT order_id FROM t_orders)),
every AS (SELECT *, false AS is_new FROM t_orders UNION ALL SELECT *, true FROM added),
{",".join(_numbered(name, columns) for name, columns in _KEYS.items())},
states AS (
  SELECT customer_id, customer_segment, is_new, CAST(last_purchase_date AS DATE) AS last_day FROM every
  QUALIFY row_number() OVER (PARTITION BY customer_id, is_new ORDER BY last_purchase_date DESC, src_pos) = 1),
customers AS (SELECT customer_id, customer_segment FROM states
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_day DESC, is_new DESC) = 1),
products AS (SELECT product_id, brand FROM every
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY is_new, src_pos) = 1)
SELECT o.order_id, o.is_new, o.customer_id, c.customer_segment, o.product_id, p.brand, h.channel_key, r.rep_key,
       g.region_key, o.date_id, o.quantity, o.net_amount
FROM every o JOIN customers c USING (customer_id) JOIN products p USING (product_id)
JOIN channel_keys h USING (sales_channel, payment_method) JOIN rep_keys r USING (sales_rep)
JOIN region_keys g USING (region)"""

REVENUE_RESTATEMENT_SQL = f"""
WITH {EVERY_ROW_CTE},
months AS (SELECT unnest(generate_series(date_trunc('month', min(ingest_ts)), date_trunc('month', max(ingest_ts)),
                                         INTERVAL 1 MONTH)) AS k FROM sales_raw),
known_rows AS (SELECT k, min(src_pos) AS src_pos FROM months JOIN sales_n ON ingest_ts < k + INTERVAL 1 MONTH
               GROUP BY k, order_id),
known AS (SELECT CAST(date_trunc('month', date_id) AS DATE) AS order_month, CAST(k AS DATE) AS known_month,
                 count(*) AS orders, coalesce(sum(CAST(net_amount AS DECIMAL(38, 2))), 0) AS revenue
          FROM known_rows JOIN orders USING (src_pos) GROUP BY ALL)
SELECT a.order_month, a.known_month, a.orders, a.revenue, a.revenue - b.revenue
FROM known a LEFT JOIN known b
  ON b.order_month = a.order_month AND b.known_month = a.known_month - INTERVAL 1 MONTH"""

_FIRST_FILE = ("(SELECT min(src_file) FROM sales_raw WHERE src_file IN "
               "(SELECT src_file FROM load_ledger WHERE status = 'committed'))")

WITHDRAW_DROP_FILE_SQL = f"""
WITH {_prefixed_chain("b_", _COMMITTED)},
{_prefixed_chain("a_", f"(SELECT * FROM {_COMMITTED} WHERE src_file <> {_FIRST_FILE})")}
SELECT order_id, CASE WHEN a.src_pos IS NULL THEN 'removed' WHEN b.src_pos IS NULL THEN 'restored' ELSE 'replaced' END,
       b.src_pos, a.src_pos, b.net_amount, a.net_amount
FROM b_orders b FULL JOIN a_orders a USING (order_id) WHERE a.src_pos IS DISTINCT FROM b.src_pos"""
