"""DuckDB statements of the customer history jobs."""

from __future__ import annotations

from starmart.plans.star_sql import with_star

SCD2_CUSTOMER_HISTORY_SQL = with_star("""
WITH r AS (
  SELECT customer_id, order_date, src_pos, customer_name, customer_segment, churn_flag,
         CASE WHEN row_number() OVER w = 1
                OR (customer_name, customer_segment, churn_flag) IS DISTINCT FROM
                   (lag(customer_name) OVER w, lag(customer_segment) OVER w, lag(churn_flag) OVER w)
              THEN 1 ELSE 0 END AS chg
  FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, src_pos)),
v AS (SELECT *, sum(chg) OVER (PARTITION BY customer_id ORDER BY order_date, src_pos
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM r),
g AS (SELECT customer_id, version, arg_min(customer_name, (order_date, src_pos)) AS customer_name,
             arg_min(customer_segment, (order_date, src_pos)) AS customer_segment,
             arg_min(churn_flag, (order_date, src_pos)) AS churn_flag,
             min(order_date) AS valid_from, count(*) AS rows
      FROM v GROUP BY 1, 2)
SELECT customer_id, version, customer_name, customer_segment, churn_flag, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current, rows
FROM g""")

_ATTRS = ["customer_name", "customer_segment", "first_purchase_date", "last_purchase_date",
          "monthly_burn", "churn_flag"]

CUSTOMER_CHANGES_VS_PRIOR_SQL = with_star(f"""
WITH j AS (SELECT coalesce(n.customer_id, p.customer_id) AS customer_id, n.customer_id IS NOT NULL AS in_new,
                  p.customer_id IS NOT NULL AS in_prior,
                  list_filter([{", ".join(f"CASE WHEN n.{a} IS DISTINCT FROM p.{a} THEN '{a}' END" for a in _ATTRS)}],
                              lambda x: x IS NOT NULL) AS diffs
           FROM dim_customer n FULL JOIN prior_customers p USING (customer_id))
SELECT customer_id,
       CASE WHEN NOT in_prior THEN 'new' WHEN NOT in_new THEN 'absent'
            WHEN len(diffs) = 0 THEN 'unchanged' ELSE 'changed' END AS status,
       CASE WHEN in_prior AND in_new AND len(diffs) > 0 THEN list_sort(diffs) ELSE [] END AS changed_columns
FROM j""")

MERGE_CUSTOMERS_UPSERT_SQL = with_star(f"""
WITH j AS (SELECT n.customer_id IS NOT NULL AND (p.customer_id IS NULL OR n.last_purchase_date >= p.last_purchase_date)
                    AS take_new, {", ".join(f"n.{a} AS n_{a}, p.{a} AS p_{a}" for a in ["customer_id", *_ATTRS])}
           FROM dim_customer n FULL JOIN prior_customers p USING (customer_id))
SELECT {", ".join(f"CASE WHEN take_new THEN n_{a} ELSE p_{a} END AS {a}" for a in ["customer_id", *_ATTRS])},
       CASE WHEN take_new THEN 'new' ELSE 'prior' END AS source
FROM j""")
