"""Analyses of orders over a folder of landed tables: what sells together, what a price change does, what comes next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import baskets, demand, price_changes, reconciliation, retention
from ordermart.plans.warehouse import Warehouse
from ordermart.session import stored

#: Past dates on which forecasts are compared with what was sold, counted back from the last one possible.
TESTED_DATES = 4


def items_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of menu items that share an order, and how much more often than chance."""
    return baskets.items_ordered_together(Warehouse.from_landed(spark, tables_dir).stg_orders)


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and revenue in the four weeks before and after each list-price change."""
    wh = Warehouse.from_landed(spark, tables_dir)
    return price_changes.price_change_effect(wh.stg_orders, wh.dim_menu_item)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts: how many customers order again in each month after their first."""
    return retention.customer_retention(Warehouse.from_landed(spark, tables_dir).stg_orders)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why published daily revenue differs from revenue with each order line counted once."""
    wh = Warehouse.from_landed(spark, tables_dir, store_dimensions=True)
    return reconciliation.revenue_reconciliation(wh.stg_orders, wh.order_facts("date_key"), wh.revenue_daily())


def _demand(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dt.date]:
    """Daily demand and the last day on which an order was placed before its file landed."""
    orders = Warehouse.from_landed(spark, tables_dir).stg_orders
    last = orders.where(F.col("order_date") <= F.to_date("load_ts")).agg(F.max("order_date")).first()[0]
    return stored(demand.daily_demand(orders), "daily-demand"), last or dt.date(1970, 1, 1)


def demand_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Quantity that each restaurant will sell on each of the 28 days after ``as_of``, by default the last day with orders."""
    daily, last = _demand(spark, tables_dir)
    return demand.forecast_demand(daily, as_of or last)


def demand_forecast_errors(spark: SparkSession, tables_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """How far forecasts made on past dates were off, beside a plain repeat of the week before."""
    daily, last = _demand(spark, tables_dir)
    return demand.forecast_errors(daily, dates or [last - dt.timedelta(demand.DAYS * k) for k in range(1, TESTED_DATES + 1)])
