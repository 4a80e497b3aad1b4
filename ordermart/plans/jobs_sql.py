"""Check SQL (DuckDB dialect) for the warehouse jobs in ``jobs.py``.

Each constant states in plain SQL what the matching job returns, over views
named like the landed tables. They are an independent statement of the
rules for testing: the jobs are the Spark implementation, these are not
used at run time. Shared steps are written once as CTE text and composed.
"""

from __future__ import annotations

_WS = r"'^\s+|\s+$'"


def _clean(c: str) -> str:
    v = f"regexp_replace({c}, {_WS}, '', 'g')"
    return f"CASE WHEN {v} IN ('NULL', 'null', '') THEN NULL ELSE {v} END"


_NUM = r"'[+-]?(\d+\.?\d*|\.\d+)'"


def _decimal(c: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST({c} AS DECIMAL({p},{s})) END"


def _whole(c: str) -> str:
    return f"CAST(CAST({_decimal(c, 38, 0)} AS DECIMAL(38,0)) AS BIGINT)"


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({c}, '\\d{{2}}-[A-Za-z]{{3}}-\\d{{4}}') THEN CAST(try_strptime({c}, '%d-%b-%Y') AS DATE) END"
    )


def _ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN TRY_CAST({c} AS TIMESTAMP) "
        f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) "
        f"WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%m/%d/%Y %H:%M') END"
    )


def _raw(name: str, landed: str, fields: list[tuple[str, str]]) -> str:
    cleaned = ", ".join(f"{_clean(n)} AS {n}" for n, _ in fields)
    conv = {
        "text": lambda n: n,
        "date": _date,
        "ts": _ts,
        "whole": _whole,
        "d10": lambda n: _decimal(n, 10, 2),
        "d5": lambda n: _decimal(n, 5, 2),
    }
    typed = ", ".join(f"{conv[k](n)} AS {n}" for n, k in fields)
    return (
        f"{name} AS (SELECT {typed}, load_ts, source_file_name FROM ("
        f"SELECT {cleaned}, f.load_ts, l.source_file_name FROM {landed} l "
        f"LEFT JOIN (SELECT file_path, CAST(landed_at AS TIMESTAMP) AS load_ts FROM landed_files) f "
        f"ON f.file_path = l.source_file_name))"
    )


_ORDER_FIELDS = [
    ("order_id", "text"), ("order_line_id", "text"), ("order_date", "date"), ("customer_id", "text"),
    ("menu_item_id", "text"), ("restaurant_id", "text"), ("order_channel", "text"), ("qty", "whole"),
    ("unit_price", "d10"), ("discount_pct", "d5"), ("payment_type", "text"), ("order_status", "text"),
]
_CUSTOMER_FIELDS = [(n, "text") for n in (
    "customer_id", "first_name", "last_name", "email", "phone", "loyalty_tier", "city", "state", "country")] + [("updated_at", "ts")]
_MENU_FIELDS = [
    ("menu_item_id", "text"), ("item_name", "text"), ("item_type", "text"), ("cuisine", "text"),
    ("diet_type", "text"), ("list_price", "d10"), ("status", "text"), ("updated_at", "ts"),
]
_RESTAURANT_FIELDS = [
    ("restaurant_id", "text"), ("restaurant_name", "text"), ("region", "text"), ("city", "text"), ("state", "text"),
    ("country", "text"), ("open_date", "date"), ("service_modes", "text"), ("status", "text"),
]

RAW_CTES = ",\n".join([
    _raw("raw_orders", "landed_order_lines", _ORDER_FIELDS),
    _raw("raw_customers", "landed_customers", _CUSTOMER_FIELDS),
    _raw("raw_menu_items", "landed_menu_items", _MENU_FIELDS),
    _raw("raw_restaurants", "landed_restaurants", _RESTAURANT_FIELDS),
])

STAGING_CTES = """
stg_orders AS (SELECT trim(order_id) AS order_id, trim(order_line_id) AS order_line_id, order_date,
  trim(customer_id) AS customer_id, trim(menu_item_id) AS menu_item_id, trim(restaurant_id) AS restaurant_id,
  upper(trim(order_channel)) AS order_channel, qty, unit_price, discount_pct, upper(trim(payment_type)) AS payment_type,
  upper(trim(order_status)) AS order_status, load_ts, source_file_name FROM raw_orders),
stg_customers AS (SELECT trim(customer_id) AS customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
  lower(trim(email)) AS email, trim(phone) AS phone, upper(trim(loyalty_tier)) AS loyalty_tier, trim(city) AS city,
  trim(state) AS state, trim(country) AS country, updated_at, load_ts, source_file_name FROM raw_customers),
stg_menu_items AS (SELECT trim(menu_item_id) AS menu_item_id, trim(item_name) AS item_name, upper(trim(item_type)) AS item_type,
  trim(cuisine) AS cuisine, upper(trim(diet_type)) AS diet_type, list_price, upper(trim(status)) AS status, updated_at,
  load_ts, source_file_name FROM raw_menu_items),
stg_restaurants AS (SELECT trim(restaurant_id) AS restaurant_id, trim(restaurant_name) AS restaurant_name, trim(region) AS region,
  trim(city) AS city, trim(state) AS state, trim(country) AS country, open_date, trim(service_modes) AS service_modes,
  upper(trim(status)) AS status, load_ts, source_file_name FROM raw_restaurants)"""


def _history(name: str, src: str, key: str, attrs: list[str]) -> str:
    tie = ", ".join(f"{a} DESC NULLS LAST" for a in attrs)
    cols = ", ".join(attrs)
    return f"""
{name}_cand AS (SELECT * FROM (SELECT {key}, {cols}, updated_at, load_ts, source_file_name,
  row_number() OVER (PARTITION BY {key}, load_ts, source_file_name ORDER BY updated_at DESC, {tie}) AS rn
  FROM {src} WHERE {key} IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1),
{name}_acc AS (SELECT *, max(updated_at) OVER (PARTITION BY {key} ORDER BY load_ts NULLS FIRST, source_file_name NULLS FIRST
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM {name}_cand),
{name} AS (SELECT {key}, {cols}, updated_at, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY {key} ORDER BY updated_at) AS valid_to
  FROM {name}_acc WHERE prev IS NULL OR updated_at > prev)"""


_CUSTOMER_ATTRS = ["first_name", "last_name", "email", "phone", "loyalty_tier", "city", "state", "country"]
_MENU_ATTRS = ["item_name", "item_type", "cuisine", "diet_type", "list_price", "status"]

HISTORY_CTES = ",".join([
    _history("snap_customers", "stg_customers", "customer_id", _CUSTOMER_ATTRS),
    _history("snap_menu_items", "stg_menu_items", "menu_item_id", _MENU_ATTRS),
])

DIMENSION_CTES = """
dim_customer AS (SELECT md5(customer_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g')) AS customer_key,
  customer_id, first_name, last_name, email, phone, loyalty_tier, city, state, country,
  valid_from AS eff_start_ts, valid_to AS eff_end_ts, valid_to IS NULL AS is_current,
  md5(customer_id || '||' || first_name || '||' || last_name || '||' || email || '||' || phone || '||' || loyalty_tier
      || '||' || city || '||' || state || '||' || country) AS hash_diff
  FROM snap_customers),
dim_menu_item AS (SELECT md5(menu_item_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g')) AS menu_item_key,
  menu_item_id, item_name, item_type, cuisine, diet_type, list_price, status,
  valid_from AS eff_start_ts, valid_to AS eff_end_ts, valid_to IS NULL AS is_current,
  md5(menu_item_id || '||' || item_name || '||' || item_type || '||' || cuisine || '||' || diet_type || '||'
      || CAST(list_price AS VARCHAR) || '||' || status) AS hash_diff
  FROM snap_menu_items),
dim_restaurant AS (SELECT md5(restaurant_id) AS restaurant_key, restaurant_id, restaurant_name, region, city, state, country,
  open_date, service_modes, status FROM stg_restaurants),
date_bounds_ AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM stg_orders),
days_ AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(least(hi, lo + 4999) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM date_bounds_ WHERE lo IS NOT NULL),
dim_date AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(day(d) AS INTEGER) AS day_of_month,
  strftime(d, '%a') AS day_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month,
  strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year FROM days_)"""

FACT_CTES = """
pit_customer AS (SELECT customer_id AS k, customer_key AS v, CAST(eff_start_ts AS DATE) AS lo,
  COALESCE(CAST(eff_end_ts AS DATE), DATE '9999-12-31') AS hi FROM dim_customer),
pit_item AS (SELECT menu_item_id AS k, menu_item_key AS v, CAST(eff_start_ts AS DATE) AS lo,
  COALESCE(CAST(eff_end_ts AS DATE), DATE '9999-12-31') AS hi FROM dim_menu_item),
fact_orders AS (SELECT o.order_id, o.order_line_id, dd.date_key, c.v AS customer_key, r.restaurant_key, m.v AS menu_item_key,
  o.order_channel, o.qty, o.unit_price, o.discount_pct, o.payment_type, o.order_status,
  CAST(o.qty * o.unit_price AS DECIMAL(38,2)) AS gross_amount,
  CAST(o.qty * o.unit_price * o.discount_pct * 0.01 AS DECIMAL(38,6)) AS discount_amount,
  CAST(o.qty * o.unit_price - o.qty * o.unit_price * o.discount_pct * 0.01 AS DECIMAL(38,6)) AS net_amount,
  o.order_date
  FROM stg_orders o
  LEFT JOIN dim_date dd ON dd.full_date = o.order_date
  LEFT JOIN pit_customer c ON c.k = o.customer_id AND c.lo <= o.order_date AND o.order_date < c.hi
  LEFT JOIN pit_item m ON m.k = o.menu_item_id AND m.lo <= o.order_date AND o.order_date < m.hi
  LEFT JOIN dim_restaurant r ON r.restaurant_id = o.restaurant_id)"""

_MEASURES = """count(DISTINCT f.order_id) AS total_orders, CAST(sum(f.qty) AS BIGINT) AS total_qty,
  CAST(sum(f.gross_amount) AS DECIMAL(38,2)) AS gross_revenue, CAST(sum(f.discount_amount) AS DECIMAL(38,6)) AS discount_amount,
  CAST(sum(f.net_amount) AS DECIMAL(38,6)) AS net_revenue"""

VIEW_CTES = f"""
revenue_daily AS (SELECT d.full_date, d.year, d.month, d.month_name, d.quarter, {_MEASURES}, count(*) AS order_lines
  FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key GROUP BY ALL),
item_performance AS (SELECT m.menu_item_id, m.item_name, m.item_type, m.cuisine, m.diet_type, {_MEASURES},
  avg(CAST(f.unit_price AS DOUBLE)) AS avg_unit_price
  FROM fact_orders f JOIN dim_menu_item m ON f.menu_item_key = m.menu_item_key GROUP BY ALL),
restaurant_performance AS (SELECT *, CASE WHEN total_orders > 0 THEN CAST(net_revenue AS DOUBLE) / total_orders END AS avg_order_value
  FROM (SELECT r.restaurant_id, r.restaurant_name, r.region, r.city, r.state, r.status, {_MEASURES}
  FROM fact_orders f JOIN dim_restaurant r ON f.restaurant_key = r.restaurant_key GROUP BY ALL)),
cuisine_performance AS (SELECT m.cuisine, {_MEASURES}
  FROM fact_orders f JOIN dim_menu_item m ON f.menu_item_key = m.menu_item_key GROUP BY ALL),
channel_performance AS (SELECT f.order_channel, {_MEASURES} FROM fact_orders f GROUP BY ALL)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",\n".join(b.strip() for b in blocks) + "\n"


_RAW = _with(RAW_CTES)
_STG = _with(RAW_CTES, STAGING_CTES)
_HIST = _with(RAW_CTES, STAGING_CTES, HISTORY_CTES)
_DIMS = _with(RAW_CTES, STAGING_CTES, HISTORY_CTES, DIMENSION_CTES)
_FACT = _with(RAW_CTES, STAGING_CTES, HISTORY_CTES, DIMENSION_CTES, FACT_CTES)
_VIEWS = _with(RAW_CTES, STAGING_CTES, HISTORY_CTES, DIMENSION_CTES, FACT_CTES, VIEW_CTES)

STAGE_CUSTOMERS_SQL = _STG + "SELECT * FROM stg_customers"
STAGE_RESTAURANTS_SQL = _STG + "SELECT * FROM stg_restaurants"
STAGE_MENU_ITEMS_SQL = _STG + "SELECT * FROM stg_menu_items"
STAGE_ORDER_LINES_SQL = _STG + "SELECT * FROM stg_orders"
SNAPSHOT_CUSTOMERS_SQL = _HIST + "SELECT * FROM snap_customers"
SNAPSHOT_MENU_ITEMS_SQL = _HIST + "SELECT * FROM snap_menu_items"
DIM_CUSTOMER_SQL = _DIMS + "SELECT * FROM dim_customer"
DIM_MENU_ITEM_SQL = _DIMS + "SELECT * FROM dim_menu_item"
DIM_RESTAURANT_SQL = _DIMS + "SELECT * FROM dim_restaurant"
DIM_DATE_SQL = _DIMS + "SELECT * FROM dim_date"
CUSTOMER_VERSION_AT_ORDER_SQL = _FACT + """SELECT o.order_id, o.order_line_id, o.order_date, o.customer_id, c.v AS customer_key
FROM stg_orders o LEFT JOIN pit_customer c ON c.k = o.customer_id AND c.lo <= o.order_date AND o.order_date < c.hi"""
MENU_ITEM_VERSION_AT_ORDER_SQL = _FACT + """SELECT o.order_id, o.order_line_id, o.order_date, o.menu_item_id, m.v AS menu_item_key
FROM stg_orders o LEFT JOIN pit_item m ON m.k = o.menu_item_id AND m.lo <= o.order_date AND o.order_date < m.hi"""
LINE_AMOUNTS_SQL = _STG + """SELECT order_id, order_line_id, qty, unit_price, discount_pct,
  CAST(qty * unit_price AS DECIMAL(38,2)) AS gross_amount,
  CAST(qty * unit_price * discount_pct * 0.01 AS DECIMAL(38,6)) AS discount_amount,
  CAST(qty * unit_price - qty * unit_price * discount_pct * 0.01 AS DECIMAL(38,6)) AS net_amount FROM stg_orders"""
FACT_ORDERS_SQL = _FACT + "SELECT * FROM fact_orders"
REVENUE_DAILY_SQL = _VIEWS + "SELECT * FROM revenue_daily"
ITEM_PERFORMANCE_SQL = _VIEWS + "SELECT * FROM item_performance"
RESTAURANT_PERFORMANCE_SQL = _VIEWS + "SELECT * FROM restaurant_performance"
CUISINE_PERFORMANCE_SQL = _VIEWS + "SELECT * FROM cuisine_performance"
CHANNEL_PERFORMANCE_SQL = _VIEWS + "SELECT * FROM channel_performance"

RAW_ROW_COUNTS_SQL = _RAW + """SELECT 'RAW_CUSTOMERS' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'RAW_RESTAURANTS', count(*) FROM raw_restaurants
UNION ALL SELECT 'RAW_MENU_ITEMS', count(*) FROM raw_menu_items
UNION ALL SELECT 'RAW_ORDERS', count(*) FROM raw_orders"""
DUPLICATE_RAW_LINES_SQL = _RAW + """SELECT order_id, order_line_id, count(*) AS record_count FROM raw_orders
GROUP BY ALL HAVING count(*) > 1"""
RAW_NULL_PROFILE_SQL = _RAW + """SELECT CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_id,
  CAST(count(*) FILTER (WHERE order_line_id IS NULL) AS BIGINT) AS null_order_line_id,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_id,
  CAST(count(*) FILTER (WHERE menu_item_id IS NULL) AS BIGINT) AS null_menu_item_id,
  CAST(count(*) FILTER (WHERE restaurant_id IS NULL) AS BIGINT) AS null_restaurant_id,
  CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_order_date FROM raw_orders"""
ROWS_PER_SOURCE_FILE_SQL = _RAW + "SELECT source_file_name, count(*) AS row_count FROM raw_orders GROUP BY ALL"
FACT_ROW_COUNT_SQL = _FACT + "SELECT count(*) AS fact_count FROM fact_orders"
DUPLICATE_FACT_LINES_SQL = _FACT + "SELECT order_id, order_line_id, count(*) AS cnt FROM fact_orders GROUP BY ALL HAVING count(*) > 1"
AMOUNT_CHECK_SQL = _FACT + """SELECT order_id, order_line_id, qty, unit_price, discount_pct, gross_amount, discount_amount, net_amount
FROM fact_orders ORDER BY ALL ASC NULLS FIRST LIMIT 10"""
MISSING_FACT_KEYS_SQL = _FACT + """SELECT count(*) AS missing_keys FROM fact_orders
WHERE date_key IS NULL OR customer_key IS NULL OR restaurant_key IS NULL OR menu_item_key IS NULL"""
CUSTOMER_HISTORY_PREVIEW_SQL = _DIMS + """SELECT customer_key, customer_id, first_name, last_name, loyalty_tier, eff_start_ts,
  eff_end_ts, is_current, hash_diff FROM dim_customer ORDER BY customer_key NULLS FIRST LIMIT 10"""
RAW_ORDERS_PREVIEW_SQL = _RAW + "SELECT * FROM raw_orders ORDER BY ALL ASC NULLS FIRST LIMIT 10"
RAW_CUSTOMERS_PREVIEW_SQL = _RAW + "SELECT * FROM raw_customers ORDER BY ALL ASC NULLS FIRST LIMIT 10"
FIRST_REVENUE_DAYS_SQL = _VIEWS + """SELECT full_date, year, month, month_name, quarter, gross_revenue, discount_amount, net_revenue,
  total_qty, total_orders, order_lines FROM revenue_daily ORDER BY full_date NULLS FIRST LIMIT 10"""
TOP_ITEMS_BY_REVENUE_SQL = _VIEWS + """SELECT menu_item_id, item_name, item_type, cuisine, diet_type, total_qty, total_orders,
  gross_revenue, discount_amount, net_revenue, avg_unit_price,
  CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS FIRST, menu_item_id NULLS FIRST, item_name NULLS FIRST,
    item_type NULLS FIRST, cuisine NULLS FIRST, diet_type NULLS FIRST) AS INTEGER) AS position
FROM item_performance QUALIFY position <= 10"""
TOP_RESTAURANTS_BY_REVENUE_SQL = _VIEWS + """SELECT *, CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS FIRST,
  restaurant_id NULLS FIRST, restaurant_name NULLS FIRST, region NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
  status NULLS FIRST) AS INTEGER) AS position FROM restaurant_performance QUALIFY position <= 10"""

ROUTE_LANDED_FILES_SQL = r"""SELECT file_path, size_bytes, CAST(landed_at AS TIMESTAMP) AS landed_at,
  CASE WHEN regexp_full_match(file_path, '.*restaurant_orders_expanded[.]csv') THEN 'raw_orders'
       WHEN regexp_full_match(file_path, '.*restaurant_customers_expanded[.]csv') THEN 'raw_customers'
       WHEN regexp_full_match(file_path, '.*menu_items_expanded[.]csv') THEN 'raw_menu_items'
       WHEN regexp_full_match(file_path, '.*restaurant_locations_expanded[.]csv') THEN 'raw_restaurants' END AS table_name
FROM landed_files"""

VALIDATION_SUITE_SQL = _FACT + """SELECT 'raw_count_RAW_CUSTOMERS' AS check_name, count(*) AS value FROM raw_customers
UNION ALL SELECT 'raw_count_RAW_RESTAURANTS', count(*) FROM raw_restaurants
UNION ALL SELECT 'raw_count_RAW_MENU_ITEMS', count(*) FROM raw_menu_items
UNION ALL SELECT 'raw_count_RAW_ORDERS', count(*) FROM raw_orders
UNION ALL SELECT 'raw_duplicate_pairs', count(*) FROM (SELECT order_id, order_line_id FROM raw_orders GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'fact_duplicate_pairs', count(*) FROM (SELECT order_id, order_line_id FROM fact_orders GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'null_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM raw_orders
UNION ALL SELECT 'null_order_line_id', count(*) FILTER (WHERE order_line_id IS NULL) FROM raw_orders
UNION ALL SELECT 'null_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM raw_orders
UNION ALL SELECT 'null_menu_item_id', count(*) FILTER (WHERE menu_item_id IS NULL) FROM raw_orders
UNION ALL SELECT 'null_restaurant_id', count(*) FILTER (WHERE restaurant_id IS NULL) FROM raw_orders
UNION ALL SELECT 'null_order_date', count(*) FILTER (WHERE order_date IS NULL) FROM raw_orders
UNION ALL SELECT 'raw_source_files', count(DISTINCT source_file_name) FROM raw_orders
UNION ALL SELECT 'fact_count', count(*) FROM fact_orders
UNION ALL SELECT 'missing_keys', count(*) FILTER (WHERE date_key IS NULL OR customer_key IS NULL OR restaurant_key IS NULL
  OR menu_item_key IS NULL) FROM fact_orders"""

# The stored build returns the fact; the history runs over the default
# cutoffs end in the history of all runs.
WAREHOUSE_BUILD_SQL = FACT_ORDERS_SQL

LATE_ORDER_LINES_SQL = _STG + """SELECT source_file_name, count(*) AS lines,
  count(*) FILTER (WHERE date_diff('day', order_date, CAST(load_ts AS DATE)) > 7) AS late_lines,
  CAST(max(date_diff('day', order_date, CAST(load_ts AS DATE))) AS INTEGER) AS max_delay_days
FROM stg_orders GROUP BY source_file_name"""
