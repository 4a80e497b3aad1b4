"""Jobs for the owners of the data: what was lost in loading, what matches nothing, who is listed twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import contacts, listings, staging, unmatched
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import ENTITIES, LANDED_TABLE, RESTAURANTS
from ordermart.session import run_folder
from ordermart.sources.store import VersionedTable
from ordermart.sources.tables import read_table


def missing_key_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why order lines miss a dimension key, by cause and value, with the revenue that dashboards leave out."""
    wh = Warehouse.from_landed(spark, tables_dir, store_dimensions=True)
    return unmatched.missing_key_causes(wh.stg_orders, wh.dim_date, wh.dim_customer, wh.dim_restaurant, wh.dim_menu_item)


def values_lost_in_loading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text that the tolerant load turned into NULL, such as ``TBD`` for a date, with its lines and files."""
    tables = [unmatched.lost_values(read_table(spark, tables_dir, LANDED_TABLE[spec.table]), spec) for spec in ENTITIES]
    return reduce(DataFrame.unionByName, tables)


def customers_sharing_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer IDs grouped by shared e-mails and phones, so that nobody is counted or addressed twice."""
    return contacts.customers_sharing_contacts(Warehouse.from_landed(spark, tables_dir).stg_customers)


def restaurant_history(spark: SparkSession, tables_dir: str, store_folder: str | None = None) -> DataFrame:
    """One version per change of a restaurant between listings, so that an order line can match a single one.

    The history is kept under ``store_folder``, a fresh one by default: first from the
    earliest year of listings, then with each later year added. A further call with the
    same folder adds only what is new.
    """
    table = VersionedTable(spark, store_folder or run_folder(spark, "restaurant-history"))
    updates = read_table(spark, tables_dir, "landed_restaurant_updates")
    typed = updates.select(*RESTAURANTS.typed_columns(), F.col("landed_at").cast("timestamp_ntz").alias("load_ts"))
    first = Warehouse.from_landed(spark, tables_dir).stg_restaurants
    rows = first.select(*RESTAURANTS.field_names, "load_ts").union(staging.stage_restaurants(typed))
    years = rows.select(F.year("load_ts").alias("year")).where("year is not null").distinct().orderBy("year").collect()
    for (year,) in years:
        table.publish(listings.apply_listings(table.read(), rows.where(F.year("load_ts") == year)))
    return table.read() if years else listings.apply_listings(None, rows)
