"""Dashboard base: order lines joined to every dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDE_COLUMNS = [
    "order_id", "order_line_id", "full_date", "month_name", "quarter", "year",
    "restaurant_id", "restaurant_name", "region", "city", "state",
    "menu_item_id", "item_name", "item_type", "cuisine", "diet_type",
    "customer_id", "loyalty_tier", "order_channel", "qty", "unit_price", "discount_pct",
    "gross_amount", "discount_amount", "net_amount", "day_of_week",
]

# The five dashboard facets in the order their selections are checked.
FACETS = ("region", "restaurant_name", "cuisine", "loyalty_tier", "order_channel")


# What the base takes from each dimension with versions or listings.
ATTRIBUTES = {
    "restaurant_key": ["restaurant_id", "restaurant_name", "region", "city", "state"],
    "menu_item_key": ["menu_item_id", "item_name", "item_type", "cuisine", "diet_type"],
    "customer_key": ["customer_id", "loyalty_tier"],
}


def described(dim: DataFrame, key: str) -> DataFrame:
    """Each row of a dimension with the base's attributes of every row that has its key.

    Lines looked up here need no second lookup by key: a restaurant with n
    rows has n x n here.
    """
    natural_id = ATTRIBUTES[key][0]
    found_by = [c for c in (natural_id, "eff_start_ts", "eff_end_ts") if c in dim.columns]
    return dim.select(key, *found_by).join(dim.select(key, *ATTRIBUTES[key][1:]), key)


def order_lines_wide(
    fact: DataFrame,
    calendar: DataFrame,
    dim_rest: DataFrame | None = None,
    dim_item: DataFrame | None = None,
    dim_cust: DataFrame | None = None,
) -> DataFrame:
    """Fact lines inner-joined to all four dimensions, plus the weekday name.

    A line missing any key is dropped. Item and customer attributes are
    those of the versions in force on the order date. The calendar is
    broadcast (at most 5,000 rows); the other joins are planned by size.
    A dimension given as None is not joined: the lines already have its
    attributes (see :func:`described`).
    """
    cal = F.broadcast(calendar.select("date_key", "full_date", "month_name", "quarter", "year"))
    wide = fact.drop("order_date").join(cal, "date_key")
    for key, dim in (("restaurant_key", dim_rest), ("menu_item_key", dim_item), ("customer_key", dim_cust)):
        wide = wide.where(F.col(key).isNotNull()) if dim is None else wide.join(dim.select(key, *ATTRIBUTES[key]), key)
    return wide.withColumn("day_of_week", F.date_format("full_date", "EEEE")).select(*WIDE_COLUMNS)


def date_bounds(wide: DataFrame) -> DataFrame:
    """First and last date of the base: the default date range."""
    return wide.agg(F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"))
