"""Tables published by their own jobs, and views that look up only what they read."""

import pytest
from pyspark.sql import functions as F

from ordermart.plans import jobs
from ordermart.plans.build import DIMENSIONS, WarehouseStore
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.store import VersionedTable


def test_second_run_replaces_the_first(spark, tables_dir):
    table = jobs.published_tables(spark, tables_dir).table("dim_restaurant")
    first = jobs.dim_restaurant(spark, tables_dir)
    before = table.current_version()
    second = jobs.dim_restaurant(spark, tables_dir)
    assert table.current_version() == before + 1
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_failed_write_leaves_the_old_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/numbers")
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="stopped here"):
        table.publish(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped here"))).otherwise(F.col("id")).alias("id")))
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert table.read().count() == 5


def test_channel_view_reads_no_customers_or_items(spark, tables_dir):
    view = Warehouse.from_landed(spark, tables_dir).channel_performance()
    files = " ".join(view.inputFiles())
    assert "landed_restaurants" in files
    assert "landed_customers" not in files and "landed_menu_items" not in files


def test_views_over_a_published_star_read_nothing_else(spark, tables_dir, scratch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    star = Warehouse.from_landed(spark, tables_dir, store_dimensions=True)
    for name in (*DIMENSIONS, "fact_orders"):
        store.table(name).publish(getattr(star, name))
    for job in (
        jobs.revenue_daily, jobs.item_performance, jobs.restaurant_performance, jobs.cuisine_performance, jobs.channel_performance,
        jobs.missing_fact_keys, jobs.first_revenue_days, jobs.top_items_by_revenue, jobs.top_restaurants_by_revenue,
    ):
        view = job(spark, tables_dir, store)
        assert all("/warehouse/tables/" in file for file in view.inputFiles()) and view.inputFiles()
        assert view.exceptAll(job(spark, tables_dir)).isEmpty()
