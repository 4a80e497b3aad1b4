"""Dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.keys import change_hash, version_key

# The calendar stops this many days after the earliest order date.
CALENDAR_MAX_DAYS = 5000


def _versioned(history: DataFrame, key_name: str, natural_id: str, attributes: list[str], hashed: list) -> DataFrame:
    return history.select(
        version_key(F.col(natural_id), F.col("valid_from")).alias(key_name),
        natural_id,
        *attributes,
        F.col("valid_from").alias("eff_start_ts"),
        F.col("valid_to").alias("eff_end_ts"),
        F.col("valid_to").isNull().alias("is_current"),
        change_hash(*hashed).alias("hash_diff"),
    )


def dim_customer(history: DataFrame) -> DataFrame:
    """One row per customer version with key, interval, current flag and hash."""
    attrs = ["first_name", "last_name", "email", "phone", "loyalty_tier", "city", "state", "country"]
    return _versioned(history, "customer_key", "customer_id", attrs, [F.col(c) for c in ["customer_id", *attrs]])


def dim_menu_item(history: DataFrame) -> DataFrame:
    """One row per menu item version; the hash takes the price as text (250.00)."""
    attrs = ["item_name", "item_type", "cuisine", "diet_type", "list_price", "status"]
    hashed = [F.col(c) if c != "list_price" else F.col(c).cast("string") for c in ["menu_item_id", *attrs]]
    return _versioned(history, "menu_item_key", "menu_item_id", attrs, hashed)


def dim_restaurant(stg_restaurants: DataFrame) -> DataFrame:
    """Every staged restaurant row with an ID-based key; no history, no de-duplication."""
    return stg_restaurants.select(
        F.md5(F.col("restaurant_id")).alias("restaurant_key"),
        "restaurant_id", "restaurant_name", "region", "city", "state", "country",
        "open_date", "service_modes", "status",
    )


def dim_date(stg_orders: DataFrame, max_days: int | None = CALENDAR_MAX_DAYS) -> DataFrame:
    """One row per day from the first to the last order date, capped at ``max_days``.

    The bounds are one global aggregate (partial per partition, one row to
    the final task); the day series is generated from that single row, so
    the calendar never holds more than ``max_days`` rows.
    """
    bounds = stg_orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    hi = F.col("hi") if max_days is None else F.least(F.col("hi"), F.date_add(F.col("lo"), max_days - 1))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(F.col("lo"), hi)).alias("d"))
    d = F.col("d")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayname(d).alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.monthname(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )
