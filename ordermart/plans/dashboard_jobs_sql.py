"""Check SQL (DuckDB dialect) for the dashboard jobs in ``dashboard_jobs.py``.

An independent statement of the dashboard rules for testing, over views
named like the project tables. Filter resolution is written as five
sequential steps with correlated EXISTS checks, the literal reading of the
rule; the Spark jobs answer the same question with index joins.
"""

from __future__ import annotations

from ordermart.plans.jobs_sql import DIMENSION_CTES, FACT_CTES, HISTORY_CTES, RAW_CTES, STAGING_CTES

_FACETS = ["region", "restaurant_name", "cuisine", "loyalty_tier", "order_channel"]

WIDE_CTE = """
wide AS (SELECT f.order_id, f.order_line_id, d.full_date, d.month_name, d.quarter, d.year,
  r.restaurant_id, r.restaurant_name, r.region, r.city, r.state,
  m.menu_item_id, m.item_name, m.item_type, m.cuisine, m.diet_type,
  c.customer_id, c.loyalty_tier, f.order_channel, f.qty, f.unit_price, f.discount_pct,
  f.gross_amount, f.discount_amount, f.net_amount, strftime(d.full_date, '%A') AS day_of_week
  FROM fact_orders f
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_restaurant r ON f.restaurant_key = r.restaurant_key
  JOIN dim_menu_item m ON f.menu_item_key = m.menu_item_key
  JOIN dim_customer c ON f.customer_key = c.customer_key)"""

REQUEST_CTE = """
bounds AS (SELECT min(full_date) AS lo, max(full_date) AS hi FROM wide),
s0 AS (SELECT q.request_id,
  CASE WHEN q.date_from IS NULL AND q.date_to IS NULL THEN b.lo WHEN q.date_to IS NULL THEN q.date_from
       WHEN q.date_from IS NULL THEN q.date_to ELSE least(q.date_from, q.date_to) END AS date_from,
  CASE WHEN q.date_from IS NULL AND q.date_to IS NULL THEN b.hi WHEN q.date_to IS NULL THEN q.date_from
       WHEN q.date_from IS NULL THEN q.date_to ELSE greatest(q.date_from, q.date_to) END AS date_to,
  q.region, q.restaurant_name, q.cuisine, q.loyalty_tier, q.order_channel
  FROM filter_requests q, bounds b)"""


def _step(i: int, facet: str) -> str:
    match = " AND ".join(f"(s.{g} IS NULL OR w.{g} = s.{g})" for g in _FACETS)
    cols = ", ".join(
        (f"CASE WHEN s.{g} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wide w WHERE w.full_date BETWEEN s.date_from "
         f"AND s.date_to AND {match}) THEN NULL ELSE s.{g} END AS {g}") if g == facet else f"s.{g}"
        for g in _FACETS
    )
    return f"s{i + 1} AS (SELECT s.request_id, s.date_from, s.date_to, {cols} FROM s{i} s)"


RESOLVE_CTE = ",\n".join(_step(i, f) for i, f in enumerate(_FACETS)) + ",\nresolved AS (SELECT * FROM s5)"

MATCH_CTE = """
x AS (SELECT s.request_id, w.* FROM resolved s JOIN wide w ON w.full_date BETWEEN s.date_from AND s.date_to
  AND (s.region IS NULL OR w.region = s.region) AND (s.restaurant_name IS NULL OR w.restaurant_name = s.restaurant_name)
  AND (s.cuisine IS NULL OR w.cuisine = s.cuisine) AND (s.loyalty_tier IS NULL OR w.loyalty_tier = s.loyalty_tier)
  AND (s.order_channel IS NULL OR w.order_channel = s.order_channel)),
kpis AS (SELECT q.request_id, CAST(coalesce(sum(x.net_amount), 0) AS DOUBLE) AS net_revenue,
  CAST(coalesce(sum(x.gross_amount), 0) AS DOUBLE) AS gross_revenue, count(DISTINCT x.order_id) AS total_orders,
  CAST(coalesce(sum(x.qty), 0) AS BIGINT) AS total_qty,
  CASE WHEN count(DISTINCT x.order_id) > 0 THEN CAST(coalesce(sum(x.net_amount), 0) AS DOUBLE) / count(DISTINCT x.order_id) ELSE 0.0 END AS avg_order_value,
  CAST(coalesce(sum(x.discount_amount), 0) AS DOUBLE) AS discount_amount
  FROM filter_requests q LEFT JOIN x ON x.request_id = q.request_id GROUP BY q.request_id)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",\n".join(b.strip() for b in blocks) + "\n"


_WIDE = _with(RAW_CTES, STAGING_CTES, HISTORY_CTES, DIMENSION_CTES, FACT_CTES, WIDE_CTE)
_DASH = _with(RAW_CTES, STAGING_CTES, HISTORY_CTES, DIMENSION_CTES, FACT_CTES, WIDE_CTE, REQUEST_CTE, RESOLVE_CTE, MATCH_CTE)

_REV = "CAST(coalesce(sum(net_amount), 0) AS DOUBLE) AS revenue"
_ORD = "count(DISTINCT order_id) AS orders"

ORDER_LINES_WIDE_SQL = _WIDE + "SELECT * FROM wide"
DATE_BOUNDS_SQL = _WIDE + "SELECT min(full_date) AS min_date, max(full_date) AS max_date FROM wide"
RESOLVE_FILTERS_SQL = _DASH + "SELECT * FROM resolved"
FILTERED_ORDER_LINES_SQL = _DASH + "SELECT * FROM x"
DASHBOARD_KPIS_SQL = _DASH + "SELECT * FROM kpis"


def _options_for(i: int, facet: str) -> str:
    conds = []
    for j, g in enumerate(_FACETS):
        if g == facet:
            continue
        src = "s" if j < i else "q"
        conds.append(f"({src}.{g} IS NULL OR w.{g} = {src}.{g})")
    return (
        f"SELECT DISTINCT s.request_id, '{facet}' AS facet, w.{facet} AS value FROM resolved s "
        f"JOIN filter_requests q ON q.request_id = s.request_id JOIN wide w ON w.full_date BETWEEN s.date_from AND s.date_to "
        f"AND w.{facet} IS NOT NULL AND " + " AND ".join(conds)
    )


def _ranked(options: list[str]) -> str:
    return (
        "SELECT *, CAST(row_number() OVER (PARTITION BY request_id, facet ORDER BY value) AS INTEGER) AS position FROM ("
        + " UNION ALL ".join(options) + ")"
    )


FACET_OPTIONS_SQL = _DASH + _ranked([_options_for(i, f) for i, f in enumerate(_FACETS)])
# At the first facet, no selection has been resolved yet.
FACET_OPTIONS_UNRESOLVED_SQL = _DASH + _ranked([_options_for(0, f) for f in _FACETS])

REVENUE_TREND_SQL = _DASH + f"""SELECT request_id, full_date, {_REV}, {_ORD},
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY full_date) AS INTEGER) AS position
  FROM x WHERE full_date IS NOT NULL GROUP BY request_id, full_date"""

CUISINE_MIX_SQL = _DASH + f"""SELECT request_id, cuisine, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY request_id) <> 0 THEN 100.0 * revenue / sum(revenue) OVER (PARTITION BY request_id) END AS share,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY exact DESC, cuisine) AS INTEGER) AS position
  FROM (SELECT request_id, cuisine, {_REV}, coalesce(sum(net_amount), 0) AS exact FROM x WHERE cuisine IS NOT NULL GROUP BY ALL)"""

CHANNEL_REVENUE_SQL = _DASH + f"""SELECT request_id, order_channel, revenue, orders,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY exact, order_channel) AS INTEGER) AS position
  FROM (SELECT request_id, order_channel, {_REV}, {_ORD}, coalesce(sum(net_amount), 0) AS exact
  FROM x WHERE order_channel IS NOT NULL GROUP BY ALL)"""

TOP_MENU_ITEMS_SQL = _DASH + f"""SELECT g.request_id, item_name, cuisine, revenue, qty, orders,
  CASE WHEN k.net_revenue <> 0 THEN 100.0 * revenue / k.net_revenue ELSE 0.0 END AS contribution, position FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY exact DESC, item_name, cuisine) AS INTEGER) AS position
  FROM (SELECT request_id, item_name, cuisine, {_REV}, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty, {_ORD},
  coalesce(sum(net_amount), 0) AS exact FROM x WHERE item_name IS NOT NULL AND cuisine IS NOT NULL GROUP BY ALL)) g
  JOIN kpis k ON k.request_id = g.request_id WHERE position <= 5"""

TOP_RESTAURANTS_SQL = _DASH + f"""SELECT request_id, restaurant_name, region, revenue, orders, position FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY exact DESC, restaurant_name, region) AS INTEGER) AS position
  FROM (SELECT request_id, restaurant_name, region, {_REV}, {_ORD}, coalesce(sum(net_amount), 0) AS exact
  FROM x WHERE restaurant_name IS NOT NULL AND region IS NOT NULL GROUP BY ALL)) WHERE position <= 6"""

REGION_COMPARISON_SQL = _DASH + f"""SELECT request_id, region, revenue, orders,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY exact DESC, region) AS INTEGER) AS position
  FROM (SELECT request_id, region, {_REV}, {_ORD}, coalesce(sum(net_amount), 0) AS exact FROM x WHERE region IS NOT NULL GROUP BY ALL)"""

PEAK_DAYS_SQL = _DASH + f"""SELECT request_id, day_of_week, CAST(isodow(full_date) AS INTEGER) AS weekday_number, {_REV}, {_ORD}
  FROM x WHERE full_date IS NOT NULL GROUP BY request_id, day_of_week, isodow(full_date)"""

LOYALTY_ANALYSIS_SQL = _DASH + f"""SELECT request_id, loyalty_tier, revenue, orders,
  CASE WHEN sum(revenue) OVER (PARTITION BY request_id) <> 0 THEN 100.0 * revenue / sum(revenue) OVER (PARTITION BY request_id) END AS share,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY loyalty_tier) AS INTEGER) AS position
  FROM (SELECT request_id, loyalty_tier, {_REV}, {_ORD} FROM x WHERE loyalty_tier IS NOT NULL GROUP BY ALL)"""

_EXPLORER_KEY = "full_date, restaurant_name, item_name, loyalty_tier, region, cuisine"

DATA_EXPLORER_SQL = _DASH + f"""SELECT request_id, {_EXPLORER_KEY}, orders, quantity, revenue, position FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY exact DESC, {_EXPLORER_KEY}) AS INTEGER) AS position
  FROM (SELECT request_id, {_EXPLORER_KEY}, {_ORD}, CAST(coalesce(sum(qty), 0) AS BIGINT) AS quantity, {_REV},
  coalesce(sum(net_amount), 0) AS exact FROM x
  WHERE full_date IS NOT NULL AND restaurant_name IS NOT NULL AND item_name IS NOT NULL AND loyalty_tier IS NOT NULL
    AND region IS NOT NULL AND cuisine IS NOT NULL GROUP BY ALL)) WHERE position <= 7"""

DASHBOARD_REPORT_SQL = _DASH + """SELECT s.request_id, s.date_from, s.date_to, s.region, s.restaurant_name, s.cuisine, s.loyalty_tier,
  s.order_channel, k.net_revenue, k.gross_revenue, k.total_orders, k.total_qty, k.avg_order_value, k.discount_amount
  FROM resolved s JOIN kpis k ON k.request_id = s.request_id"""
