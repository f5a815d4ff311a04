"""DuckDB SQL that states independently what the cleaning jobs compute.

The tests run these statements over the same Parquet tables, registered as views under their
names, and compare them with the Spark jobs.  ``CHECKED_SALES_CTE`` is the common prefix: the raw
rows normalized, deduplicated by order id and typed, with the sorted list of broken rules.
"""

from __future__ import annotations

from starmart.contract import (
    DATE_FIELDS, FIELDS, MONEY_FIELDS, NA_TOKENS, NON_NEGATIVE_FIELDS, TEXT_FIELDS, WHITESPACE,
    WHOLE_FIELDS,
)

WHITESPACE_SQL = _WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
NA_TOKENS_SQL = _TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
TIMESTAMP_PATTERN_SQL = _TS = r"'\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?'"
DECIMAL_PATTERN_SQL = _DEC = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def _norm(f: str) -> str:
    return (f"CASE WHEN {f} IS NULL OR {f} IN ({_TOKENS}) OR trim({f}, {_WS}) = '' "
            f"THEN NULL ELSE trim({f}, {_WS}) END AS {f}")


def _typed(f: str) -> str:
    if f in DATE_FIELDS:
        return f"CASE WHEN regexp_full_match({f}, {_TS}) THEN try_cast({f} AS TIMESTAMP) END AS t_{f}"
    num = f"CASE WHEN regexp_full_match({f}, {_DEC}) THEN try_cast({f} AS DOUBLE) END"
    if f in WHOLE_FIELDS:
        return (f"CASE WHEN ({num}) = floor({num}) AND ({num}) BETWEEN -2147483648 AND 2147483647 "
                f"THEN CAST({num} AS INTEGER) END AS t_{f}")
    if f in MONEY_FIELDS:
        return f"{num} AS t_{f}"
    return f"{f} AS t_{f}"


def _rules() -> str:
    rules = []
    for f in FIELDS:
        if f in TEXT_FIELDS or f in DATE_FIELDS or f in WHOLE_FIELDS:
            rules.append(f"CASE WHEN {f} IS NULL THEN 'missing:{f}' END")
        if f not in TEXT_FIELDS:
            rules.append(f"CASE WHEN {f} IS NOT NULL AND t_{f} IS NULL THEN 'type:{f}' END")
    for f in NON_NEGATIVE_FIELDS:
        rules.append(f"CASE WHEN t_{f} < 0 THEN 'negative:{f}' END")
    rules.append("CASE WHEN t_quantity <= 0 THEN 'quantity_not_positive' END")
    rules.append("CASE WHEN t_first_purchase_date > t_last_purchase_date THEN 'first_after_last' END")
    rules.append("CASE WHEN t_order_date < t_first_purchase_date THEN 'order_before_first' END")
    return "list_sort(list_filter([" + ",\n    ".join(rules) + "], lambda e: e IS NOT NULL))"


def checked_sales_cte(source: str = "sales_raw") -> str:
    """The CTE chain over ``source``, a table or parenthesized query with the landing columns."""
    return _CHECKED_TEMPLATE.replace("__SOURCE__", source)


_CHECKED_TEMPLATE = f"""
sales_n AS (
  SELECT src_pos, src_file, src_line, ingest_ts, order_id AS raw_order_id,
    {", ".join(_norm(f) for f in FIELDS)}
  FROM __SOURCE__
),
firsts AS (SELECT min(src_pos) AS src_pos, count(*) AS copies FROM sales_n GROUP BY order_id),
kept AS (SELECT s.*, f.copies FROM sales_n s JOIN firsts f USING (src_pos)),
typed AS (SELECT kept.*, {", ".join(_typed(f) for f in FIELDS)} FROM kept),
checked AS (SELECT typed.*, {_rules()} AS errors FROM typed),
clean AS (
  SELECT src_pos, {", ".join(f"t_{f} AS {f}" for f in FIELDS)}
  FROM checked WHERE len(errors) = 0
),
orders AS (
  SELECT clean.*,
    round(unit_price * quantity * 100) / 100 AS gross_amount,
    round(unit_price * quantity * (1 - discount_pct) * 100) / 100 AS net_amount,
    CAST(order_date AS DATE) AS date_id
  FROM clean
)"""


CHECKED_SALES_CTE = checked_sales_cte()

# The same chain with every row judged alone, copies of an order included.
EVERY_ROW_CTE = CHECKED_SALES_CTE.replace(
    "SELECT min(src_pos) AS src_pos, count(*) AS copies FROM sales_n GROUP BY order_id",
    "SELECT src_pos, 1 AS copies FROM sales_n")


def with_checked_sales(select: str) -> str:
    """A full statement: the checked-sales CTE chain followed by ``select``."""
    return f"WITH {CHECKED_SALES_CTE}\n{select}"


CLEAN_SALES_SQL = with_checked_sales("SELECT * FROM clean")

REJECTED_ROWS_SQL = with_checked_sales(
    "SELECT src_pos, src_file, order_id, errors FROM checked WHERE len(errors) > 0"
)

DEDUP_KEEP_FIRST_SQL = with_checked_sales(
    "SELECT src_pos, raw_order_id AS order_id, src_file, copies FROM kept"
)

DUPLICATE_GROUP_ROWS_SQL = with_checked_sales(
    "SELECT coalesce(sum(n), 0) AS rows, count(*) AS groups "
    "FROM (SELECT count(*) AS n FROM sales_n GROUP BY order_id HAVING count(*) > 1)"
)

DUPLICATE_SURPLUS_ROWS_SQL = with_checked_sales(
    "SELECT coalesce(sum(n - 1), 0) AS surplus FROM (SELECT count(*) AS n FROM sales_n GROUP BY order_id)"
)

REJECT_COUNT_SQL = with_checked_sales(
    "SELECT count(*) FILTER (WHERE len(errors) > 0) AS rejected, count(*) AS kept, "
    "count(*) FILTER (WHERE len(errors) = 0) AS valid FROM checked"
)

REJECT_REASON_COUNTS_SQL = with_checked_sales(
    "SELECT error, count(*) AS rows, count(*) / (SELECT count(*) FROM checked) AS share "
    "FROM (SELECT unnest(errors) AS error FROM checked) GROUP BY error"
)

COERCE_CONTRACT_SQL = with_checked_sales(
    "SELECT src_pos, t_order_id AS order_id, t_customer_id AS customer_id, "
    "t_order_date AS order_date, t_first_purchase_date AS first_purchase_date, "
    "t_last_purchase_date AS last_purchase_date, t_quantity AS quantity, "
    "t_unit_price AS unit_price, t_discount_pct AS discount_pct, t_churn_flag AS churn_flag, "
    "list_sort(list_filter(["
    + ", ".join(f"CASE WHEN {f} IS NOT NULL AND t_{f} IS NULL THEN '{f}' END"
                for f in FIELDS if f not in TEXT_FIELDS)
    + "], lambda e: e IS NOT NULL)) AS failed FROM typed"
)

RESENT_ORDER_CHANGES_SQL = f"""
WITH {EVERY_ROW_CTE},
kept_rows AS (SELECT order_id, min(src_pos) AS kept_src_pos FROM sales_n WHERE order_id IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT c.src_pos, c.order_id, f.kept_src_pos, list_sort(list_filter([
      {", ".join(f"CASE WHEN c.{f} IS DISTINCT FROM k.{f} THEN '{f}' END" for f in FIELDS)}
    ], lambda e: e IS NOT NULL)) AS changed_fields, len(k.errors) = 0 AS kept_valid, len(c.errors) = 0 AS copy_valid
  FROM checked c JOIN kept_rows f USING (order_id) JOIN checked k ON k.src_pos = f.kept_src_pos
  WHERE c.src_pos != f.kept_src_pos)
WHERE len(changed_fields) > 0"""
