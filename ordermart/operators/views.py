"""Semantic revenue views over the star schema.

Each view shares the same measures: distinct orders, quantity and the three
summed amounts. Sums skip NULLs and are NULL when every input is NULL. NULL
group keys form their own group. Distinct order counts are not additive, so
no view is rolled up from another.

A distinct count next to sums plans as two aggregation stages, each with a
map-side partial aggregate: first per (group, order_id), then per group.
Hot groups are therefore reduced before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _measures() -> dict[str, F.Column]:
    return {
        "total_orders": F.count_distinct("order_id").alias("total_orders"),
        "total_qty": F.sum("qty").alias("total_qty"),
        "gross_revenue": F.sum("gross_amount").alias("gross_revenue"),
        "discount_amount": F.sum("discount_amount").alias("discount_amount"),
        "net_revenue": F.sum("net_amount").alias("net_revenue"),
    }


def revenue_daily(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day with orders. The calendar (at most 5,000 rows) is broadcast."""
    m = _measures()
    joined = fact.join(F.broadcast(calendar), "date_key")
    return joined.groupBy("full_date", "year", "month", "month_name", "quarter").agg(
        m["total_orders"], m["total_qty"], m["gross_revenue"], m["discount_amount"], m["net_revenue"],
        F.count(F.lit(1)).alias("order_lines"),
    )


def item_performance(fact: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Per item over the version attributes in force on the order date."""
    m = _measures()
    joined = fact.join(dim_item, "menu_item_key")
    return joined.groupBy("menu_item_id", "item_name", "item_type", "cuisine", "diet_type").agg(
        m["total_orders"], m["total_qty"], m["gross_revenue"], m["discount_amount"], m["net_revenue"],
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
    )


def restaurant_performance(fact: DataFrame, dim_rest: DataFrame) -> DataFrame:
    """Per restaurant with average order value (NULL for no orders or no revenue)."""
    m = _measures()
    joined = fact.join(dim_rest, "restaurant_key")
    agg = joined.groupBy("restaurant_id", "restaurant_name", "region", "city", "state", "status").agg(
        m["total_orders"], m["total_qty"], m["gross_revenue"], m["discount_amount"], m["net_revenue"],
    )
    return agg.withColumn(
        "avg_order_value",
        F.when(F.col("total_orders") > 0, F.col("net_revenue").cast("double") / F.col("total_orders")),
    )


def cuisine_performance(fact: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Per cuisine in force on the order date; cuisine keeps its case."""
    m = _measures()
    joined = fact.join(dim_item.select("menu_item_key", "cuisine"), "menu_item_key")
    return joined.groupBy("cuisine").agg(
        m["total_qty"], m["total_orders"], m["gross_revenue"], m["discount_amount"], m["net_revenue"],
    ).select("cuisine", "total_orders", "total_qty", "gross_revenue", "discount_amount", "net_revenue")


def channel_performance(fact: DataFrame) -> DataFrame:
    """Per order channel over every fact line, matched or not."""
    m = _measures()
    return fact.groupBy("order_channel").agg(
        m["total_orders"], m["total_qty"], m["gross_revenue"], m["discount_amount"], m["net_revenue"],
    )
