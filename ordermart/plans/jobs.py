"""Warehouse jobs over a folder of project tables.

Each job takes a Spark session and the folder holding the landed tables
(``landed_order_lines``, ``landed_customers``, ``landed_menu_items``,
``landed_restaurants``, ``landed_files``) and returns a DataFrame. Histories,
dimensions and the fact are published as tables and read back. The views and
checks take a stored warehouse as ``published`` to read its star instead. Raw
rows are converted from the landed tables exactly as the CSV loader would
append them, so these jobs need no landing folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import fact as fact_ops
from ordermart.operators import quality
from ordermart.plans.build import DIMENSIONS, WarehouseStore
from ordermart.plans.warehouse import Warehouse
from ordermart.session import checkpoint_root

RAW_ORDER_KEY = ["order_id", "order_line_id"]


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.from_landed(spark, tables_dir)


def _star(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> Warehouse:
    """The star schema: as published in a stored warehouse, or else computed from the landed tables."""
    if published is not None:
        return Warehouse.from_tables({name: published.table(name).read() for name in (*DIMENSIONS, "fact_orders")})
    return Warehouse.from_landed(spark, tables_dir, store_dimensions=True)


def published_tables(spark: SparkSession, tables_dir: str) -> WarehouseStore:
    """Where the tables computed from one folder are published, each run as a new version."""
    name = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return WarehouseStore(spark, f"{checkpoint_root(spark)}/ordermart/published/{name}")


def _published(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Publish the named warehouse table in place of its previous version and read that version back."""
    table = published_tables(spark, tables_dir).table(name)
    wh = _star(spark, tables_dir) if name == "fact_orders" else _wh(spark, tables_dir)
    return table.read(table.publish(getattr(wh, name)))


# Staging -------------------------------------------------------------------

def stage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers trimmed, e-mail lower-cased and tier upper-cased."""
    return _wh(spark, tables_dir).stg_customers


def stage_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw restaurants trimmed and status upper-cased."""
    return _wh(spark, tables_dir).stg_restaurants


def stage_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw menu items trimmed; type, diet and status upper-cased."""
    return _wh(spark, tables_dir).stg_menu_items


def stage_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines trimmed; channel, payment and status upper-cased."""
    return _wh(spark, tables_dir).stg_orders


# History and dimensions ----------------------------------------------------

def snapshot_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history replayed file by file in load order."""
    return _published(spark, tables_dir, "snap_customers")


def snapshot_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu item history replayed file by file in load order."""
    return _published(spark, tables_dir, "snap_menu_items")


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_customer")


def dim_menu_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_menu_item")


def dim_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_restaurant")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_date")


# Fact ----------------------------------------------------------------------

def customer_version_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _star(spark, tables_dir)
    return fact_ops.customer_version_at_order(wh.stg_orders, wh.dim_customer)


def menu_item_version_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _star(spark, tables_dir)
    return fact_ops.menu_item_version_at_order(wh.stg_orders, wh.dim_menu_item)


def line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.line_amounts(_wh(spark, tables_dir).stg_orders)


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "fact_orders")


# Semantic views ------------------------------------------------------------

def revenue_daily(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    return _star(spark, tables_dir, published).revenue_daily()


def item_performance(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    return _star(spark, tables_dir, published).item_performance()


def restaurant_performance(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    return _star(spark, tables_dir, published).restaurant_performance()


def cuisine_performance(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    return _star(spark, tables_dir, published).cuisine_performance()


def channel_performance(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    return _star(spark, tables_dir, published).channel_performance()


# Validation ----------------------------------------------------------------

def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw table, labelled RAW_CUSTOMERS ... RAW_ORDERS."""
    raw = _wh(spark, tables_dir).raw
    ordered = {name: raw[name] for name in ("raw_customers", "raw_restaurants", "raw_menu_items", "raw_orders")}
    return quality.row_counts(ordered)


def duplicate_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(_wh(spark, tables_dir).raw["raw_orders"], RAW_ORDER_KEY, "record_count")


NULL_PROFILE_COLUMNS = ["order_id", "order_line_id", "customer_id", "menu_item_id", "restaurant_id", "order_date"]


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(_wh(spark, tables_dir).raw["raw_orders"], NULL_PROFILE_COLUMNS)


def rows_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rows_per_value(_wh(spark, tables_dir).raw["raw_orders"], "source_file_name")


def fact_row_count(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    return quality.row_count(_star(spark, tables_dir, published).order_facts(), "fact_count")


def duplicate_fact_lines(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    return quality.duplicate_keys(_star(spark, tables_dir, published).order_facts(), RAW_ORDER_KEY, "cnt")


AMOUNT_CHECK_COLUMNS = [
    "order_id", "order_line_id", "qty", "unit_price", "discount_pct", "gross_amount", "discount_amount", "net_amount",
]


def amount_check(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    return quality.sample(_star(spark, tables_dir, published).order_facts(), AMOUNT_CHECK_COLUMNS)


FACT_KEY_COLUMNS = ["date_key", "customer_key", "restaurant_key", "menu_item_key"]


def missing_fact_keys(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    return quality.missing_keys(_star(spark, tables_dir, published).fact_orders, FACT_KEY_COLUMNS)


CUSTOMER_HISTORY_PREVIEW_COLUMNS = [
    "customer_key", "customer_id", "first_name", "last_name", "loyalty_tier",
    "eff_start_ts", "eff_end_ts", "is_current", "hash_diff",
]


def customer_history_preview(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    return quality.sample(
        _star(spark, tables_dir, published).dim_customer, CUSTOMER_HISTORY_PREVIEW_COLUMNS, order=[F.col("customer_key").asc_nulls_first()]
    )


def raw_orders_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _wh(spark, tables_dir).raw["raw_orders"]
    return quality.sample(raw, raw.columns)


def raw_customers_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _wh(spark, tables_dir).raw["raw_customers"]
    return quality.sample(raw, raw.columns)


FIRST_REVENUE_DAY_COLUMNS = [
    "full_date", "year", "month", "month_name", "quarter", "gross_revenue", "discount_amount",
    "net_revenue", "total_qty", "total_orders", "order_lines",
]


def first_revenue_days(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    daily = _star(spark, tables_dir, published).revenue_daily()
    return quality.sample(daily, FIRST_REVENUE_DAY_COLUMNS, order=[F.col("full_date").asc_nulls_first()])


ITEM_KEY = ["menu_item_id", "item_name", "item_type", "cuisine", "diet_type"]
RESTAURANT_KEY = ["restaurant_id", "restaurant_name", "region", "city", "state", "status"]


def top_items_by_revenue(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    items = _star(spark, tables_dir, published).item_performance()
    order = [F.col("net_revenue").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in ITEM_KEY]
    cols = ITEM_KEY + ["total_qty", "total_orders", "gross_revenue", "discount_amount", "net_revenue", "avg_unit_price"]
    return quality.ranked_sample(items, 10, order).select(*cols, "position")


def top_restaurants_by_revenue(spark: SparkSession, tables_dir: str, published: WarehouseStore | None = None) -> DataFrame:
    rest = _star(spark, tables_dir, published).restaurant_performance()
    order = [F.col("net_revenue").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in RESTAURANT_KEY]
    return quality.ranked_sample(rest, 10, order)


# Stored warehouse -----------------------------------------------------------

def route_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with the raw table its path selects (NULL if none)."""
    from ordermart.sources.landing import route_files
    from ordermart.sources.tables import read_table

    return route_files(read_table(spark, tables_dir, "landed_files"))


def _store(spark: SparkSession, purpose: str):
    from ordermart.session import run_folder

    return WarehouseStore(spark, run_folder(spark, purpose))


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed file into the raw tables, then the full stored build."""
    from ordermart.plans.build import build, load_from_landed
    from ordermart.sources.tables import read_table

    store = _store(spark, "warehouse")
    load_from_landed(spark, tables_dir, store, read_table(spark, tables_dir, "landed_files"))
    return build(store)


def _middle_load_time(staged: DataFrame):
    times = sorted(r.load_ts for r in staged.select("load_ts").distinct().collect() if r.load_ts is not None)
    return times[(len(times) - 1) // 2] if times else None


def _history_run(spark: SparkSession, staged: DataFrame, spec, purpose: str, cutoff) -> DataFrame:
    from ordermart.operators.history import merge_run, replay_history
    from ordermart.session import run_folder
    from ordermart.sources.store import VersionedTable

    cutoff = _middle_load_time(staged) if cutoff is None else cutoff
    table = VersionedTable(spark, run_folder(spark, purpose))
    before = staged.where(F.col("load_ts") <= F.lit(cutoff)) if cutoff is not None else staged.limit(0)
    batch = staged.where(F.col("load_ts") > F.lit(cutoff)) if cutoff is not None else staged
    table.publish(replay_history(before, spec))
    table.publish(merge_run(table.read(), batch, spec))
    # Applying the same batch again publishes an identical version.
    table.publish(merge_run(table.read(), batch, spec))
    return table.read()


def scd2_merge_run(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Customer history of files loaded up to ``cutoff``, merged with all later rows as one run.

    The default cutoff is the middle distinct load time.
    """
    from ordermart.operators.history import CUSTOMER_HISTORY

    return _history_run(spark, _wh(spark, tables_dir).stg_customers, CUSTOMER_HISTORY, "customer-history-run", cutoff)


def menu_item_history_run(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Menu item history up to ``cutoff`` merged with all later rows as one run."""
    from ordermart.operators.history import MENU_ITEM_HISTORY

    return _history_run(spark, _wh(spark, tables_dir).stg_menu_items, MENU_ITEM_HISTORY, "menu-item-history-run", cutoff)


def ingest_and_build_cycle(spark: SparkSession, tables_dir: str, cutoffs: list | None = None, store_folder: str | None = None) -> DataFrame:
    """The production loop: per cutoff, load newly landed files, one history run, rebuild.

    Default cutoffs split the landing period in three; the last is the
    latest arrival. Returns the customer history after the last cycle. Called again
    with the same ``store_folder`` (a fresh one by default), it goes on after a stop.
    """
    from ordermart.plans.build import run_cycles
    from ordermart.sources.tables import read_table

    if cutoffs is None:
        b = read_table(spark, tables_dir, "landed_files").agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
        step = (b.hi - b.lo) / 3
        cutoffs = [b.lo + step, b.lo + 2 * step, b.hi]
    store = WarehouseStore(spark, store_folder) if store_folder else _store(spark, "cycle")
    run_cycles(store, tables_dir, cutoffs)
    return store.customers.versions()


# Validation suite -----------------------------------------------------------

def validation_suite(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Every data-quality figure as one labelled table; detail tables are written beside it.

    Raw orders and the fact are written once and shared by all checks.
    """
    from functools import reduce

    from ordermart.session import run_folder

    wh = _star(spark, tables_dir)
    folder = out_folder or run_folder(spark, "validation")
    wh.raw["raw_orders"].write.mode("overwrite").parquet(f"{folder}/raw_orders")
    raw_orders = spark.read.parquet(f"{folder}/raw_orders")
    wh.fact_orders.write.mode("overwrite").parquet(f"{folder}/fact_orders")
    fact = spark.read.parquet(f"{folder}/fact_orders")

    def figure(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col(column).cast("bigint").alias("value"))

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    raw = dict(wh.raw, raw_orders=raw_orders)
    counts = quality.row_counts({n: raw[n] for n in ("raw_customers", "raw_restaurants", "raw_menu_items", "raw_orders")})
    dup_raw = quality.duplicate_keys(raw_orders, RAW_ORDER_KEY, "record_count")
    dup_fact = quality.duplicate_keys(fact, RAW_ORDER_KEY, "cnt")
    nulls = quality.null_profile(raw_orders, NULL_PROFILE_COLUMNS)
    parts = [counts.select(F.concat(F.lit("raw_count_"), "table_name").alias("check_name"), F.col("row_count").alias("value"))]
    parts.append(figure("raw_duplicate_pairs", rows(dup_raw), "n"))
    parts.append(figure("fact_duplicate_pairs", rows(dup_fact), "n"))
    named = ", ".join(f"'null_{c}', cast(null_{c} as bigint)" for c in NULL_PROFILE_COLUMNS)
    parts.append(nulls.selectExpr(f"stack({len(NULL_PROFILE_COLUMNS)}, {named}) as (check_name, value)"))
    parts.append(figure("raw_source_files", rows(quality.rows_per_value(raw_orders, "source_file_name")), "n"))
    parts.append(figure("fact_count", quality.row_count(fact, "fact_count"), "fact_count"))
    parts.append(figure("missing_keys", quality.missing_keys(fact, FACT_KEY_COLUMNS), "missing_keys"))
    suite = reduce(DataFrame.unionByName, parts)

    star = Warehouse.from_tables({**{name: getattr(wh, name) for name in DIMENSIONS}, "fact_orders": fact})
    daily = star.revenue_daily()
    details = {
        "duplicate_raw_lines": dup_raw,
        "duplicate_fact_lines": dup_fact,
        "amount_check": quality.sample(fact, AMOUNT_CHECK_COLUMNS),
        "customer_history_preview": quality.sample(
            star.dim_customer, CUSTOMER_HISTORY_PREVIEW_COLUMNS, order=[F.col("customer_key").asc_nulls_first()]
        ),
        "first_revenue_days": quality.sample(daily, FIRST_REVENUE_DAY_COLUMNS, order=[F.col("full_date").asc_nulls_first()]),
        "top_items_by_revenue": quality.ranked_sample(
            star.item_performance(), 10,
            [F.col("net_revenue").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in ITEM_KEY],
        ),
        "top_restaurants_by_revenue": quality.ranked_sample(
            star.restaurant_performance(), 10,
            [F.col("net_revenue").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in RESTAURANT_KEY],
        ),
    }
    for name, df in details.items():
        df.write.mode("overwrite").parquet(f"{folder}/details/{name}")
    suite.write.mode("overwrite").parquet(f"{folder}/suite")
    return spark.read.parquet(f"{folder}/suite")


def late_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed order file: lines, lines landing over a week after their order date, largest delay."""
    return quality.late_lines(_wh(spark, tables_dir).stg_orders)


def load_rejects_with_line_numbers(spark: SparkSession, tables_dir: str, store_folder: str | None = None) -> DataFrame:
    """Load the delivered file texts and return the malformed lines that were kept out, for their owner to mend.

    All other records go to the raw tables under ``store_folder``, a fresh folder by default.
    """
    from functools import reduce

    from ordermart.schemas import ENTITIES
    from ordermart.session import run_folder
    from ordermart.sources.loader import RawStore, load_file_texts, read_rejects
    from ordermart.sources.tables import read_table

    store = RawStore(store_folder or run_folder(spark, "deliveries"))
    load_file_texts(spark, store, read_table(spark, tables_dir, "landed_file_texts"))
    rejects = reduce(DataFrame.unionByName, [read_rejects(spark, store, spec) for spec in ENTITIES])
    return rejects.select("table_name", F.col("source_file_name").alias("file_name"), "line_number", F.col("record").alias("record_text"))
