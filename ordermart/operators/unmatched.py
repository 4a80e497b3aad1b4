"""Why order lines miss dimension keys, and which landed texts no conversion could read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import landed_text
from ordermart.operators.fact import with_line_amounts
from ordermart.operators.lookup import left_lookup, version_at_date
from ordermart.schemas import EntitySpec


def _lines_and_net() -> list[Column]:
    return [F.sum("lines").alias("lines"), F.sum("net").alias("net")]


def _causes(missing: DataFrame, dim: DataFrame, dimension: str, id_column: str) -> DataFrame:
    """Explain ``missing``: rows (ID, order_date, lines, net) of lines without a key in ``dim``."""
    ids = dim.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("known")).distinct()
    lowered = ids.select(F.lower("known").alias("lowered")).distinct()
    undated = F.col("order_date").isNull().alias("undated")
    values = missing.groupBy(F.col(id_column).alias("value"), undated).agg(*_lines_and_net()).withColumn("lower_value", F.lower("value"))
    salt = F.xxhash64("value", "undated")
    found = left_lookup(values, ids, "value", "known", "known", "same", salt)
    found = left_lookup(found, lowered, "lower_value", "lowered", "lowered", "alike", salt)
    cause = (
        F.when(F.col("value").isNull(), "no_value")
        .when(F.col("same").isNull() & F.col("alike").isNotNull(), "other_case")
        .when(F.col("same").isNull(), "unknown")
        .when(F.col("undated"), "no_date")
        .otherwise("no_version")
    )
    return found.select(F.lit(dimension).alias("dimension"), cause.alias("cause"), "value", "lines", "net")


def missing_key_causes(stg_orders: DataFrame, calendar: DataFrame, customers: DataFrame, restaurants: DataFrame, items: DataFrame) -> DataFrame:
    """Per dimension, cause and value: the order lines without a key, and their net amount.

    Lines are summed per ID and day before any lookup, so popular IDs are not shuffled line by line.
    """
    lines = with_line_amounts(stg_orders)
    sums = [F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net")]

    per_day = lines.groupBy("order_date").agg(*sums)
    outside = per_day.join(F.broadcast(calendar), per_day["order_date"] == calendar["full_date"], "left_anti")
    day_cause = F.when(F.col("order_date").isNull(), "no_value").otherwise("outside_calendar")
    found = outside.select(F.lit("date").alias("dimension"), day_cause.alias("cause"), F.col("order_date").cast("string").alias("value"), "lines", "net")

    for dimension, dim, column in (("customer", customers, "customer_id"), ("menu_item", items, "menu_item_id")):
        days = lines.groupBy(column, "order_date").agg(*sums)
        keyed = version_at_date(days, dim, column, "order_date", column, f"{dimension}_key", "key", F.xxhash64(column, "order_date"))
        found = found.union(_causes(keyed.where("key is null"), dim, dimension, column))

    known = restaurants.select("restaurant_id", "restaurant_key").distinct()
    days = lines.groupBy("restaurant_id", "order_date").agg(*sums)
    keyed = left_lookup(days, known, "restaurant_id", "restaurant_id", "restaurant_key", "key", F.xxhash64("restaurant_id", "order_date"))
    found = found.union(_causes(keyed.where("key is null"), restaurants, "restaurant", "restaurant_id"))

    net = F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(38,6)")
    return found.groupBy("dimension", "cause", "value").agg(F.sum("lines").alias("lines"), net.alias("net_amount"))


def lost_values(landed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Each text that became NULL because it does not fit its column's type, with its lines and files."""
    texts = [(f, landed_text(F.col(f.name))) for f in spec.fields if f.kind != "text"]
    lost = [F.when(text.isNotNull() & f.convert(text).isNull(), F.struct(F.lit(f.name).alias("column_name"), text.alias("value"))) for f, text in texts]
    rows = landed.select("source_file_name", F.explode(F.array_compact(F.array(*lost))).alias("lost"))
    return rows.groupBy(F.lit(spec.table).alias("table_name"), "lost.column_name", "lost.value").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file_name").alias("files"))
