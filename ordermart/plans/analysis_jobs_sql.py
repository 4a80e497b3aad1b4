"""Check SQL (DuckDB dialect) for the jobs in ``analysis_jobs.py``, over the landed tables."""

from __future__ import annotations

from ordermart.plans.jobs_sql import DIM_MENU_ITEM_SQL, FACT_ORDERS_SQL, REVENUE_DAILY_SQL, STAGE_ORDER_LINES_SQL

_LINES = f"""lines AS (SELECT *, CAST(qty * unit_price - qty * unit_price * discount_pct * 0.01 AS DECIMAL(38,6)) AS net_amount
  FROM ({STAGE_ORDER_LINES_SQL}))"""

ITEMS_ORDERED_TOGETHER_SQL = f"""WITH items AS (SELECT DISTINCT order_id, menu_item_id AS item FROM ({STAGE_ORDER_LINES_SQL})
  WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL),
n AS (SELECT item, count(*) AS orders FROM items GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders_together, any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
  count(*) * (SELECT count(DISTINCT order_id) FROM items)::DOUBLE / (any_value(na.orders)::DOUBLE * any_value(nb.orders)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.item < b.item JOIN n na ON na.item = a.item JOIN n nb ON nb.item = b.item
GROUP BY ALL"""

PRICE_CHANGE_EFFECT_SQL = f"""WITH versions AS (SELECT menu_item_id, eff_start_ts AS changed_at, list_price AS new_price,
  lag(list_price) OVER (PARTITION BY menu_item_id ORDER BY eff_start_ts) AS old_price FROM ({DIM_MENU_ITEM_SQL})),
{_LINES}
SELECT v.menu_item_id, v.changed_at, v.old_price, v.new_price,
  CAST(coalesce(sum(l.qty) FILTER (WHERE l.order_date < CAST(v.changed_at AS DATE)), 0) AS BIGINT) AS qty_before,
  CAST(coalesce(sum(l.qty) FILTER (WHERE l.order_date >= CAST(v.changed_at AS DATE)), 0) AS BIGINT) AS qty_after,
  CAST(coalesce(sum(l.net_amount) FILTER (WHERE l.order_date < CAST(v.changed_at AS DATE)), 0) AS DECIMAL(38,6)) AS net_before,
  CAST(coalesce(sum(l.net_amount) FILTER (WHERE l.order_date >= CAST(v.changed_at AS DATE)), 0) AS DECIMAL(38,6)) AS net_after
FROM versions v LEFT JOIN lines l ON l.menu_item_id = v.menu_item_id
  AND l.order_date BETWEEN CAST(v.changed_at AS DATE) - 28 AND CAST(v.changed_at AS DATE) + 27
WHERE v.old_price <> v.new_price GROUP BY ALL"""

CUSTOMER_RETENTION_SQL = f"""WITH months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM ({STAGE_ORDER_LINES_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INT) AS month_number, cohort_customers, count(*) AS active_customers,
  count(*) / cohort_customers AS retention
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_customers"""

REVENUE_RECONCILIATION_SQL = f"""WITH {_LINES},
latest AS (SELECT order_date, net_amount FROM lines WHERE order_id IS NULL OR order_line_id IS NULL UNION ALL
  SELECT order_date, net_amount FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_line_id ORDER BY load_ts DESC NULLS LAST,
    source_file_name DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST, menu_item_id DESC NULLS LAST,
    restaurant_id DESC NULLS LAST, order_channel DESC NULLS LAST, qty DESC NULLS LAST, unit_price DESC NULLS LAST,
    discount_pct DESC NULLS LAST, payment_type DESC NULLS LAST, order_status DESC NULLS LAST) AS place
  FROM lines WHERE order_id IS NOT NULL AND order_line_id IS NOT NULL) WHERE place = 1),
published AS (SELECT full_date AS order_date, net_revenue AS net FROM ({REVENUE_DAILY_SQL})),
listed AS (SELECT order_date, coalesce(sum(net_amount), 0) AS net, coalesce(sum(net_amount) FILTER (WHERE date_key IS NULL), 0) AS outside
  FROM ({FACT_ORDERS_SQL}) GROUP BY order_date),
staged AS (SELECT order_date, coalesce(sum(net_amount), 0) AS net FROM lines GROUP BY order_date),
restated AS (SELECT order_date, coalesce(sum(net_amount), 0) AS net FROM latest GROUP BY order_date)
SELECT order_date, coalesce(p.net, 0) AS published_net, coalesce(r.net, 0) AS restated_net, s.net - coalesce(r.net, 0) AS repeated_net,
  l.net - s.net AS relisted_net, l.outside AS outside_calendar_net
FROM staged s JOIN listed l USING (order_date) LEFT JOIN restated r USING (order_date) LEFT JOIN published p USING (order_date)"""
