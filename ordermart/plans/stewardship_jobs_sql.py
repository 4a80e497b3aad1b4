"""Check SQL (DuckDB dialect) for the jobs in ``stewardship_jobs.py``, over the landed tables."""

from __future__ import annotations

from ordermart.plans import jobs_sql as sql

_NET = "CAST(coalesce(sum(net_amount), 0) AS DECIMAL(38,6)) AS net_amount"


def _versioned(dimension: str, id_column: str, versions: str, dim: str) -> str:
    """Lines without a version in force, by cause; ``versions`` gives the version found for each line."""
    return f"""SELECT '{dimension}' AS dimension, CASE WHEN l.{id_column} IS NULL THEN 'no_value'
    WHEN l.{id_column} NOT IN (SELECT {id_column} FROM ({dim}) WHERE {id_column} IS NOT NULL) THEN
      CASE WHEN lower(l.{id_column}) IN (SELECT lower({id_column}) FROM ({dim}) WHERE {id_column} IS NOT NULL) THEN 'other_case' ELSE 'unknown' END
    WHEN l.order_date IS NULL THEN 'no_date' ELSE 'no_version' END AS cause, l.{id_column} AS value, net_amount
  FROM lines l JOIN (SELECT DISTINCT {id_column}, order_date FROM ({versions}) WHERE {dimension}_key IS NULL) v
    ON v.{id_column} IS NOT DISTINCT FROM l.{id_column} AND v.order_date IS NOT DISTINCT FROM l.order_date"""


_RESTAURANT_IDS = f"SELECT restaurant_id FROM ({sql.DIM_RESTAURANT_SQL}) WHERE restaurant_id IS NOT NULL"

MISSING_KEY_CAUSES_SQL = f"""WITH lines AS (SELECT *, CAST(qty * unit_price - qty * unit_price * discount_pct * 0.01 AS DECIMAL(38,6)) AS net_amount
  FROM ({sql.STAGE_ORDER_LINES_SQL})),
missing AS (
  SELECT 'date' AS dimension, CASE WHEN order_date IS NULL THEN 'no_value' ELSE 'outside_calendar' END AS cause,
    CAST(order_date AS VARCHAR) AS value, net_amount
  FROM lines WHERE order_date IS NULL OR order_date NOT IN (SELECT full_date FROM ({sql.DIM_DATE_SQL}))
  UNION ALL {_versioned("customer", "customer_id", sql.CUSTOMER_VERSION_AT_ORDER_SQL, sql.DIM_CUSTOMER_SQL)}
  UNION ALL {_versioned("menu_item", "menu_item_id", sql.MENU_ITEM_VERSION_AT_ORDER_SQL, sql.DIM_MENU_ITEM_SQL)}
  UNION ALL SELECT 'restaurant', CASE WHEN restaurant_id IS NULL THEN 'no_value'
    WHEN lower(restaurant_id) IN (SELECT lower(restaurant_id) FROM ({_RESTAURANT_IDS})) THEN 'other_case' ELSE 'unknown' END, restaurant_id, net_amount
  FROM lines WHERE restaurant_id IS NULL OR restaurant_id NOT IN ({_RESTAURANT_IDS}))
SELECT dimension, cause, value, count(*) AS lines, {_NET} FROM missing GROUP BY ALL"""


def _lost(table: str, landed: str, column: str, typed: str) -> str:
    """Texts of one column that are neither absent nor a null token, but NULL once typed; ``typed`` reads ``value``."""
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, value, count(*) AS lines, count(DISTINCT source_file_name) AS files
FROM (SELECT {sql._clean(column)} AS value, source_file_name FROM {landed}) WHERE value IS NOT NULL AND ({typed}) IS NULL GROUP BY ALL"""


VALUES_LOST_IN_LOADING_SQL = "\nUNION ALL ".join([
    _lost("raw_orders", "landed_order_lines", "order_date", sql._date("value")),
    _lost("raw_orders", "landed_order_lines", "qty", sql._whole("value")),
    _lost("raw_orders", "landed_order_lines", "unit_price", sql._decimal("value", 10, 2)),
    _lost("raw_orders", "landed_order_lines", "discount_pct", sql._decimal("value", 5, 2)),
    _lost("raw_customers", "landed_customers", "updated_at", sql._ts("value")),
    _lost("raw_menu_items", "landed_menu_items", "list_price", sql._decimal("value", 10, 2)),
    _lost("raw_menu_items", "landed_menu_items", "updated_at", sql._ts("value")),
    _lost("raw_restaurants", "landed_restaurants", "open_date", sql._date("value")),
])

_LISTED = ["restaurant_name", "region", "city", "state", "country", "open_date", "service_modes", "status"]
_TYPED = {"open_date": sql._date("open_date"), "status": "upper(status)"}
_VALUES = ", ".join(_LISTED)

RESTAURANT_HISTORY_SQL = f"""WITH cleaned AS (SELECT {", ".join(f"{sql._clean(c)} AS {c}" for c in ["restaurant_id", *_LISTED])}, landed_at
  FROM landed_restaurant_updates),
listings AS (SELECT restaurant_id, {_VALUES}, load_ts FROM ({sql.STAGE_RESTAURANTS_SQL}) UNION ALL
  SELECT restaurant_id, {", ".join(_TYPED.get(c, c) for c in _LISTED)}, CAST(landed_at AS TIMESTAMP) FROM cleaned),
offered AS (SELECT * FROM listings WHERE restaurant_id IS NOT NULL AND load_ts IS NOT NULL QUALIFY row_number() OVER (
  PARTITION BY restaurant_id, load_ts ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _LISTED)}) = 1),
versions AS (SELECT * FROM offered WINDOW w AS (PARTITION BY restaurant_id ORDER BY load_ts)
  QUALIFY lag(load_ts) OVER w IS NULL OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _LISTED)})
SELECT restaurant_id, {_VALUES}, load_ts AS valid_from, lead(load_ts) OVER (PARTITION BY restaurant_id ORDER BY load_ts) AS valid_to FROM versions"""
