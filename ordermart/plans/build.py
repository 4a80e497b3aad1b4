"""The stored warehouse: loads, history runs and published tables.

Layout under one root folder:

* ``raw/``, ``rejects/``, ``ledger/``: the raw tables and load ledger;
* ``history/customers``, ``history/menu_items``: the type-2 histories, one
  folder per run with the versions that it opened;
* ``cycles/``: one entry for each finished cycle of the production loop;
* ``tables/<name>``: dimensions, fact and semantic views.

Every other table is replaced by publishing a new version (see
:mod:`ordermart.sources.store`), so a failed step leaves the previously
published tables readable and rebuilding without new raw rows republishes
identical data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import staging
from ordermart.operators.history import CUSTOMER_HISTORY, MENU_ITEM_HISTORY, RUN_COLUMNS, HistorySpec
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import CUSTOMERS, ENTITIES, LANDED_TABLE, MENU_ITEMS, EntitySpec
from ordermart.sources.history_log import HistoryLog
from ordermart.sources.landing import route_files
from ordermart.sources.loader import RawStore, committed_loads, load_landed_rows, read_raw
from ordermart.sources.store import VersionedTable, matching_paths
from ordermart.sources.tables import read_table

DIMENSIONS = ("dim_customer", "dim_menu_item", "dim_restaurant", "dim_date")
VIEWS = ("revenue_daily", "item_performance", "restaurant_performance", "cuisine_performance", "channel_performance")


@dataclass(frozen=True)
class WarehouseStore:
    spark: SparkSession
    root: str

    @property
    def raw(self) -> RawStore:
        return RawStore(self.root)

    def history(self, name: str, spec: HistorySpec) -> HistoryLog:
        return HistoryLog(self.spark, f"{self.root}/history/{name}", spec)

    @property
    def customers(self) -> HistoryLog:
        return self.history("customers", CUSTOMER_HISTORY)

    @property
    def menu_items(self) -> HistoryLog:
        return self.history("menu_items", MENU_ITEM_HISTORY)

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/tables/{name}")


def load_from_landed(
    spark: SparkSession, tables_dir: str, store: WarehouseStore, files: DataFrame, load_time: dt.datetime | None = None
) -> None:
    """Append the rows of the given landed files to the raw tables (each file once)."""
    when = load_time or dt.datetime.now()
    routed = route_files(files).where(F.col("table_name").isNotNull())
    for spec in ENTITIES:
        landed = read_table(spark, tables_dir, LANDED_TABLE[spec.table])
        load_landed_rows(spark, store.raw, spec, landed, routed.where(F.col("table_name") == spec.table), when)


def apply_new_loads(store: WarehouseStore, log: HistoryLog, entity: EntitySpec, stage: Callable[[DataFrame], DataFrame], one_run: bool) -> DataFrame:
    """Add the loads that no history run has read yet to a stored history; return the history.

    Only those loads' folders are read. ``one_run`` treats them as a single run (a
    production cycle); otherwise every file is its own run, in load order.
    """
    new = sorted(set(committed_loads(store.spark, store.raw, entity)) - log.inputs())
    if new or not log.runs():
        log.append_run(stage(read_raw(store.spark, store.raw, entity, new)), new, () if one_run else RUN_COLUMNS)
    return log.versions()


def build(store: WarehouseStore, one_run_per_cycle: bool = False) -> DataFrame:
    """Stage, run histories, then publish dimensions, fact and views in order.

    Returns the published fact.
    """
    spark = store.spark
    raw = {spec.table: read_raw(spark, store.raw, spec) for spec in ENTITIES}
    cust = apply_new_loads(store, store.customers, CUSTOMERS, staging.stage_customers, one_run_per_cycle)
    items = apply_new_loads(store, store.menu_items, MENU_ITEMS, staging.stage_menu_items, one_run_per_cycle)
    wh = Warehouse(raw, customer_history=cust, menu_item_history=items)
    for name in DIMENSIONS:
        store.table(name).publish(getattr(wh, name))
    published = Warehouse(
        raw, customer_history=cust, menu_item_history=items,
    )
    for name in DIMENSIONS:
        published.__dict__[name] = store.table(name).read()
    store.table("fact_orders").publish(published.fact_orders)
    published.__dict__["fact_orders"] = store.table("fact_orders").read()
    for name, df in published.views().items():
        store.table(name).publish(df)
    return store.table("fact_orders").read()


def run_cycles(store: WarehouseStore, tables_dir: str, cutoffs: list[dt.datetime]) -> None:
    """One production cycle per cutoff: load the files landed by then, run the histories once, rebuild and publish.

    A finished cycle is noted last. After a stop, call this again: finished cycles are
    skipped, and the one that was stopped goes on from the last thing it completed.
    """
    spark = store.spark
    manifest = read_table(spark, tables_dir, "landed_files")
    finished = len(matching_paths(spark, f"{store.root}/cycles/cycle=*/_SUCCESS"))
    for number, cutoff in enumerate(sorted(cutoffs)[finished:], finished + 1):
        load_from_landed(spark, tables_dir, store, manifest.where(F.col("landed_at") <= F.lit(cutoff)))
        build(store, one_run_per_cycle=True)
        entry = spark.createDataFrame([(number, cutoff)], "number int, cutoff timestamp_ntz").coalesce(1)
        entry.write.mode("overwrite").parquet(f"{store.root}/cycles/cycle={number:06d}")
