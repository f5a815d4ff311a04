"""DuckDB statements of the star tables and their key checks, over the checked-sales CTE chain."""

from __future__ import annotations

from starmart.plans.sales_sql import CHECKED_SALES_CTE

_DIMS = """
dim_customer AS (
  SELECT customer_id, customer_name, customer_segment,
         CAST(first_purchase_date AS DATE) AS first_purchase_date,
         CAST(last_purchase_date AS DATE) AS last_purchase_date, monthly_burn, churn_flag
  FROM clean
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_purchase_date DESC, src_pos) = 1
),
dim_product AS (SELECT DISTINCT product_id, product_name, category, sub_category, brand FROM clean),
dim_sales_rep AS (
  SELECT CAST(row_number() OVER (ORDER BY sales_rep) AS INTEGER) AS sales_rep_id, sales_rep
  FROM (SELECT DISTINCT sales_rep FROM clean)
),
dim_channel AS (
  SELECT CAST(row_number() OVER (ORDER BY sales_channel, payment_method) AS INTEGER) AS channel_id,
         sales_channel, payment_method
  FROM (SELECT DISTINCT sales_channel, payment_method FROM clean)
),
dim_region AS (
  SELECT CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS region_id, region
  FROM (SELECT DISTINCT region FROM clean)
),
dim_date AS (
  SELECT date_id, year(date_id) AS year, quarter(date_id) AS quarter, month(date_id) AS month,
         day(date_id) AS day, dayofweek(date_id) AS day_of_week, dayname(date_id) AS day_name,
         monthname(date_id) AS month_name
  FROM (SELECT DISTINCT date_id FROM orders)
),
fact_sales AS (
  SELECT o.order_id, o.customer_id, o.product_id, c.channel_id, r.sales_rep_id, g.region_id,
         o.date_id, o.quantity, o.unit_price, o.discount_pct, o.gross_amount, o.net_amount,
         o.operating_expenses, o.cash_balance, o.debt_balance, o.customer_type
  FROM orders o
  JOIN dim_channel c USING (sales_channel, payment_method)
  JOIN dim_sales_rep r USING (sales_rep)
  JOIN dim_region g USING (region)
)"""


def with_star(select: str) -> str:
    """A statement that can use the seven star tables as CTEs; ``select`` may add its own ``WITH``."""
    body = select.lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH {CHECKED_SALES_CTE},{_DIMS},\n{body[5:]}"
    return f"WITH {CHECKED_SALES_CTE},{_DIMS}\n{body}"


DIM_CUSTOMER_SQL = with_star("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")
DIM_SALES_REP_SQL = with_star("SELECT * FROM dim_sales_rep")
DIM_CHANNEL_SQL = with_star("SELECT * FROM dim_channel")
DIM_REGION_SQL = with_star("SELECT * FROM dim_region")
DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")

STAR_SCHEMA_SQL = with_star(
    "SELECT order_id, customer_id, product_id, date_id, quantity, gross_amount, net_amount, "
    "sales_channel, payment_method, sales_rep, region FROM orders"
)

PRIMARY_KEY_VIOLATIONS_SQL = with_star("""
SELECT * FROM (
  SELECT 'dim_customer' AS table_name, 'customer_id' AS key_column, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_customer GROUP BY customer_id
  UNION ALL SELECT 'dim_product', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM dim_product GROUP BY product_id
  UNION ALL SELECT 'dim_sales_rep', 'sales_rep_id', CAST(sales_rep_id AS VARCHAR), count(*) FROM dim_sales_rep GROUP BY sales_rep_id
  UNION ALL SELECT 'dim_channel', 'channel_id', CAST(channel_id AS VARCHAR), count(*) FROM dim_channel GROUP BY channel_id
  UNION ALL SELECT 'dim_region', 'region_id', CAST(region_id AS VARCHAR), count(*) FROM dim_region GROUP BY region_id
  UNION ALL SELECT 'dim_date', 'date_id', CAST(date_id AS VARCHAR), count(*) FROM dim_date GROUP BY date_id
  UNION ALL SELECT 'fact_sales', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM fact_sales GROUP BY order_id
) WHERE key_value IS NULL OR occurrences > 1""")

FOREIGN_KEY_VIOLATIONS_SQL = with_star("""
SELECT order_id, 'customer_id' AS key_column, customer_id AS missing_value FROM fact_sales
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
UNION ALL SELECT order_id, 'product_id', product_id FROM fact_sales
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)
UNION ALL SELECT order_id, 'channel_id', CAST(channel_id AS VARCHAR) FROM fact_sales
  WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM dim_channel)
UNION ALL SELECT order_id, 'sales_rep_id', CAST(sales_rep_id AS VARCHAR) FROM fact_sales
  WHERE sales_rep_id IS NOT NULL AND sales_rep_id NOT IN (SELECT sales_rep_id FROM dim_sales_rep)
UNION ALL SELECT order_id, 'region_id', CAST(region_id AS VARCHAR) FROM fact_sales
  WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region)
UNION ALL SELECT order_id, 'date_id', CAST(date_id AS VARCHAR) FROM fact_sales
  WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date)""")

SELECT_BY_TYPE_SQL = with_star(
    "SELECT src_pos, quantity, unit_price, discount_pct, operating_expenses, cash_balance, "
    "debt_balance, monthly_burn, churn_flag FROM clean"
)

ROW_COUNT_AUDIT_SQL = with_star("""
SELECT 'input' AS stage, (SELECT count(*) FROM sales_raw) AS row_count
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM checked)
UNION ALL SELECT 'rejected', (SELECT count(*) FROM checked WHERE len(errors) > 0)
UNION ALL SELECT 'valid', (SELECT count(*) FROM clean)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_channel', (SELECT count(*) FROM dim_channel)
UNION ALL SELECT 'dim_sales_rep', (SELECT count(*) FROM dim_sales_rep)
UNION ALL SELECT 'dim_region', (SELECT count(*) FROM dim_region)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)""")

EXPORT_FACT_PARTITIONED_SQL = with_star(
    "SELECT year(date_id) AS year, month(date_id) AS month, count(*) AS rows_written "
    "FROM fact_sales GROUP BY 1, 2"
)

_STAGE_COUNTS = ROW_COUNT_AUDIT_SQL[ROW_COUNT_AUDIT_SQL.index("SELECT 'input'"):]

SALES_ETL_RUN_SQL = with_star(
    f"SELECT stage, row_count, (SELECT count(*) FROM ({PRIMARY_KEY_VIOLATIONS_SQL[PRIMARY_KEY_VIOLATIONS_SQL.index('SELECT * FROM ('):]})) = 0 "
    f"AS loaded FROM ({_STAGE_COUNTS})"
)

FULL_REFRESH_LOAD_SQL = with_star(
    "SELECT stage AS table_name, row_count AS rows_written, true AS loaded "
    f"FROM ({_STAGE_COUNTS}) WHERE stage LIKE 'dim_%' OR stage = 'fact_sales'"
)
