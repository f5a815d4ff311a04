"""DuckDB statements of the business-question jobs over the valid orders."""

from __future__ import annotations

from starmart.plans.star_sql import with_star

REVENUE_BY_CHANNEL_SQL = with_star("""
SELECT sales_channel, count(*) AS orders, coalesce(sum(net_amount), 0) AS net_revenue,
       rank() OVER (ORDER BY coalesce(sum(net_amount), 0) DESC) AS rank
FROM orders GROUP BY sales_channel""")

DASHBOARD_CUBE_SQL = with_star("""
SELECT CAST(date_trunc('month', date_id) AS DATE) AS month, sales_channel, region, category,
       count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(gross_amount), 0) AS gross_revenue, coalesce(sum(net_amount), 0) AS net_revenue
FROM orders GROUP BY CUBE (1, 2, 3, 4)""")

DISCOUNT_VOLUME_RESPONSE_SQL = with_star("""
SELECT category, discount_pct, count(*) AS orders, avg(quantity) AS avg_quantity, avg(q) AS expected_quantity,
       CASE WHEN avg(q) <> 0 THEN avg(quantity) / avg(q) END AS quantity_ratio,
       avg(net_amount) AS avg_net, avg(m) AS expected_net,
       CASE WHEN avg(m) <> 0 THEN avg(net_amount) / avg(m) END AS net_ratio
FROM orders JOIN (SELECT product_id, avg(quantity) AS q, avg(net_amount) AS m FROM orders
                  WHERE discount_pct = 0 AND net_amount IS NOT NULL GROUP BY 1) USING (product_id)
WHERE discount_pct > 0 AND net_amount IS NOT NULL GROUP BY 1, 2""")

REGION_REP_PERFORMANCE_SQL = with_star("""
SELECT sales_rep, region, orders, net_revenue,
       CASE WHEN sum(net_revenue) OVER (PARTITION BY sales_rep) <> 0
            THEN net_revenue / sum(net_revenue) OVER (PARTITION BY sales_rep) END AS share,
       rank() OVER (PARTITION BY sales_rep ORDER BY net_revenue DESC) AS rank_in_rep
FROM (SELECT sales_rep, region, count(*) AS orders, coalesce(sum(net_amount), 0) AS net_revenue
      FROM orders GROUP BY 1, 2)""")

DISCOUNT_IMPACT_SQL = with_star("""
SELECT category, count(*) AS orders, count(*) FILTER (WHERE discount_pct > 0) AS discounted_orders,
       sum(gross_amount) AS gross, sum(net_amount) AS net,
       sum(gross_amount) - sum(net_amount) AS discount,
       CASE WHEN sum(gross_amount) <> 0 THEN (sum(gross_amount) - sum(net_amount)) / sum(gross_amount) END
         AS discount_share,
       avg(discount_pct) AS avg_discount_pct
FROM orders WHERE gross_amount IS NOT NULL AND net_amount IS NOT NULL GROUP BY category""")

CUSTOMER_RFM_SQL = with_star("""
SELECT customer_id, min(date_id) AS first_order, max(date_id) AS last_order,
       date_diff('day', max(date_id), (SELECT max(date_id) FROM orders)) AS recency_days,
       count(*) AS frequency, coalesce(sum(net_amount), 0) AS monetary,
       coalesce(sum(net_amount), 0) / count(*) AS avg_order_value
FROM orders GROUP BY customer_id""")

CHURN_RISK_SQL = with_star("""
SELECT row_number() OVER (ORDER BY churn_flag DESC, days_inactive DESC, net_revenue DESC, customer_id)
         AS risk_rank, *
FROM (
  SELECT o.customer_id, c.churn_flag,
         date_diff('day', max(o.date_id), (SELECT max(date_id) FROM orders)) AS days_inactive,
         coalesce(sum(o.net_amount), 0) AS net_revenue, count(*) AS orders, max(o.date_id) AS last_order
  FROM orders o JOIN dim_customer c USING (customer_id) GROUP BY o.customer_id, c.churn_flag)
ORDER BY risk_rank LIMIT 100""")

SALES_TREND_SQL = with_star("""
SELECT level, year, quarter, month, orders, net_revenue,
       lag(net_revenue) OVER (PARTITION BY level ORDER BY year, quarter, month) AS prev_net_revenue,
       net_revenue - lag(net_revenue) OVER (PARTITION BY level ORDER BY year, quarter, month) AS change
FROM (
  SELECT CASE WHEN quarter IS NULL THEN 'year' WHEN month IS NULL THEN 'quarter' ELSE 'month' END AS level,
         year, quarter, month, count(*) AS orders, coalesce(sum(net_amount), 0) AS net_revenue
  FROM (SELECT year(date_id) AS year, quarter(date_id) AS quarter, month(date_id) AS month, net_amount
        FROM orders)
  GROUP BY GROUPING SETS ((year), (year, quarter), (year, quarter, month)))""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_star("""
WITH m AS (SELECT customer_id, CAST(date_trunc('month', date_id) AS DATE) AS month FROM orders),
f AS (SELECT customer_id, min(month) AS month FROM m GROUP BY 1)
SELECT month, count(DISTINCT customer_id) AS active_customers,
       (SELECT count(*) FROM f WHERE f.month = m.month) AS new_customers, count(*) AS orders
FROM m GROUP BY month""")

COHORT_RETENTION_SQL = with_star("""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', date_id) AS DATE) AS month FROM orders),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_month, cohort_size,
             unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM a)) + 1)) AS "offset"
      FROM s),
act AS (SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month) AS "offset", count(*) AS active
        FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, g."offset", g.cohort_size, coalesce(act.active, 0) AS active,
       coalesce(act.active, 0) / g.cohort_size AS retention
FROM g LEFT JOIN act USING (cohort_month, "offset")""")

NEW_VS_RETURNING_REVENUE_SQL = with_star("""
SELECT month, customer_type, orders, net_revenue,
       CASE WHEN sum(net_revenue) OVER (PARTITION BY month) <> 0
            THEN net_revenue / sum(net_revenue) OVER (PARTITION BY month) END AS share
FROM (SELECT CAST(date_trunc('month', date_id) AS DATE) AS month, customer_type, count(*) AS orders,
             coalesce(sum(net_amount), 0) AS net_revenue FROM orders GROUP BY 1, 2)""")

PAYMENT_MIX_BY_REGION_SQL = with_star("""
SELECT region, payment_method, orders, net_revenue,
       orders / sum(orders) OVER (PARTITION BY region) AS order_share
FROM (SELECT region, payment_method, count(*) AS orders, coalesce(sum(net_amount), 0) AS net_revenue
      FROM orders GROUP BY 1, 2)""")

CATEGORY_YOY_GROWTH_SQL = with_star("""
WITH y AS (SELECT category, year(date_id) AS year, count(*) AS orders,
                  coalesce(sum(net_amount), 0) AS net_revenue FROM orders GROUP BY 1, 2)
SELECT a.category, a.year, a.orders, a.net_revenue, b.net_revenue AS prev_year_revenue,
       CASE WHEN b.net_revenue <> 0 THEN (a.net_revenue - b.net_revenue) / b.net_revenue END AS growth
FROM y a LEFT JOIN y b ON a.category = b.category AND b.year = a.year - 1""")

CONTRIBUTION_MARGIN_BY_CATEGORY_SQL = with_star("""
SELECT category, year, orders, net_revenue, operating_expenses, net_revenue - operating_expenses AS margin,
       CASE WHEN net_revenue <> 0 THEN (net_revenue - operating_expenses) / net_revenue END AS margin_share
FROM (SELECT category, year(date_id) AS year, count(*) AS orders, sum(net_amount) AS net_revenue,
             sum(operating_expenses) AS operating_expenses
      FROM orders WHERE net_amount IS NOT NULL AND operating_expenses IS NOT NULL GROUP BY 1, 2)""")

TOP_PRODUCTS_BY_CATEGORY_SQL = with_star("""
SELECT category, rank, product_id, orders, units, net_revenue FROM (
  SELECT category, product_id, count(*) AS orders, sum(quantity) AS units,
         coalesce(sum(net_amount), 0) AS net_revenue,
         row_number() OVER (PARTITION BY category ORDER BY coalesce(sum(net_amount), 0) DESC, product_id) AS rank
  FROM orders GROUP BY 1, 2) WHERE rank <= 10""")

_DAILY = """
per AS (SELECT sales_channel, date_id AS day, count(*) AS orders, coalesce(sum(net_amount), 0) AS net_revenue
        FROM orders GROUP BY 1, 2),
span AS (SELECT sales_channel, min(day) AS a, max(day) AS b FROM per GROUP BY 1),
days AS (SELECT sales_channel, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
series AS (SELECT d.sales_channel, d.day, coalesce(p.orders, 0) AS orders,
                  coalesce(p.net_revenue, 0) AS net_revenue
           FROM days d LEFT JOIN per p USING (sales_channel, day))"""

DAILY_REVENUE_ROLLING_SQL = with_star(f"""
WITH {_DAILY}
SELECT sales_channel, day, orders, net_revenue,
       sum(net_revenue) OVER (PARTITION BY sales_channel ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS rolling_7d
FROM series""")

REVENUE_ANOMALIES_SQL = with_star(f"""
WITH {_DAILY},
w AS (SELECT sales_channel, day, net_revenue,
             count(*) OVER p AS n, avg(net_revenue) OVER p AS mean_28d, stddev_samp(net_revenue) OVER p AS stddev_28d
      FROM series
      WINDOW p AS (PARTITION BY sales_channel ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT sales_channel, day, net_revenue, mean_28d, stddev_28d, (net_revenue - mean_28d) / stddev_28d AS z
FROM w WHERE n = 28 AND stddev_28d > 0 AND abs((net_revenue - mean_28d) / stddev_28d) >= 3""")

PURCHASE_DATE_CONSISTENCY_SQL = with_star("""
SELECT c.customer_id, c.first_purchase_date AS declared_first, o.observed_first,
       c.last_purchase_date AS declared_last, o.observed_last,
       date_diff('day', o.observed_first, c.first_purchase_date) AS first_gap_days,
       date_diff('day', o.observed_last, c.last_purchase_date) AS last_gap_days
FROM dim_customer c JOIN (SELECT customer_id, min(date_id) AS observed_first, max(date_id) AS observed_last
                          FROM orders GROUP BY 1) o USING (customer_id)
WHERE c.first_purchase_date <> o.observed_first OR c.last_purchase_date < o.observed_last""")

PRODUCT_DESCRIPTION_CONFLICTS_SQL = with_star("""
SELECT product_id, product_name, category, sub_category, brand, count(*) AS rows, min(src_pos) AS first_src_pos
FROM clean WHERE product_id IN (
  SELECT product_id FROM (SELECT DISTINCT product_id, product_name, category, sub_category, brand FROM clean)
  GROUP BY 1 HAVING count(*) > 1)
GROUP BY 1, 2, 3, 4, 5""")

CUSTOMER_ID_VARIANTS_SQL = with_star("""
SELECT upper(customer_id) AS canonical, list_sort(list(DISTINCT customer_id)) AS variants, count(*) AS rows
FROM sales_n WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) > 1""")

ORDER_VALUE_PERCENTILES_BY_SEGMENT_SQL = with_star("""
SELECT customer_segment, count(*) AS orders, avg(net_amount) AS mean,
       quantile_cont(net_amount, 0.25) AS p25, quantile_cont(net_amount, 0.5) AS p50,
       quantile_cont(net_amount, 0.75) AS p75, quantile_cont(net_amount, 0.9) AS p90
FROM orders WHERE net_amount IS NOT NULL GROUP BY 1""")

PRODUCT_PAIR_AFFINITY_SQL = with_star("""
WITH cp AS (SELECT DISTINCT customer_id, product_id FROM orders),
buyers AS (SELECT product_id, count(*) AS n FROM cp GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
          FROM cp a JOIN cp b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.product_a, p.product_b, p.customers, ba.n AS customers_a, bb.n AS customers_b,
       p.customers * (SELECT count(DISTINCT customer_id) FROM cp) / (ba.n * bb.n) AS lift
FROM pairs p JOIN buyers ba ON ba.product_id = p.product_a JOIN buyers bb ON bb.product_id = p.product_b""")

REVENUE_CHANGE_DRIVERS_SQL = with_star("""
WITH sold AS (SELECT category, CAST(date_trunc('quarter', date_id) AS DATE) AS quarter, product_id,
                     sum(quantity) AS q, coalesce(sum(gross_amount), 0) AS g, sum(net_amount) AS n
              FROM orders WHERE net_amount IS NOT NULL GROUP BY ALL),
past AS (SELECT category, CAST(quarter + INTERVAL 1 YEAR AS DATE) AS quarter, product_id, q AS pq, g AS pg, n AS pn
         FROM sold)
SELECT category, quarter, round(coalesce(sum(n), 0), 6), round(coalesce(sum(pn), 0), 6),
       round(coalesce(sum(n) FILTER (pq IS NULL), 0), 6), round(coalesce(-sum(pn) FILTER (q IS NULL), 0), 6),
       round(coalesce(sum(pn * (q / pq - 1)), 0), 6), round(coalesce(sum(g - pg * q / pq), 0), 6),
       round(coalesce(sum((n - g) - (pn - pg) * q / pq), 0), 6)
FROM sold FULL JOIN past USING (category, quarter, product_id)
WHERE quarter - INTERVAL 1 YEAR >= (SELECT min(quarter) FROM sold) AND quarter <= (SELECT max(quarter) FROM sold)
GROUP BY ALL""")

CHURN_SURVIVAL_CURVE_SQL = with_star("""
WITH tenures AS (
  SELECT customer_segment, churn_flag = 1 AS gone,
         CASE WHEN gone THEN last_purchase_date ELSE (SELECT max(date_id) FROM orders) END - first_purchase_date AS days
  FROM dim_customer),
steps AS (SELECT customer_segment, days, count(*) AS churned,
                 (SELECT count(*) FROM tenures a
                  WHERE a.customer_segment = t.customer_segment AND a.days >= t.days) AS at_risk
          FROM tenures t WHERE gone GROUP BY 1, 2)
SELECT customer_segment, days, at_risk, churned,
       (SELECT product(1 - s.churned / s.at_risk) FROM steps s
        WHERE s.customer_segment = steps.customer_segment AND s.days <= steps.days)
FROM steps""")
