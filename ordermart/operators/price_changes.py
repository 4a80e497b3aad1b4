"""What a list-price change does to an item's sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.fact import with_line_amounts

DAYS = 28


def price_changes(dim_item: DataFrame) -> DataFrame:
    """Versions whose list price differs from that of the item's version before."""
    before = F.lag("list_price").over(Window.partitionBy("menu_item_id").orderBy("eff_start_ts"))
    return dim_item.select("menu_item_id", F.col("eff_start_ts").alias("changed_at"), before.alias("old_price"),
                           F.col("list_price").alias("new_price")).where("old_price != new_price")


def price_change_effect(stg_orders: DataFrame, dim_item: DataFrame, days: int = DAYS) -> DataFrame:
    """Quantity and net revenue of the ``days`` days before and after every price change.

    Lines are summed per item and day, and each change reads the item's running
    totals at the edges of its two windows. So windows may overlap, no line is
    joined to a change, and an item's part of the work is bounded by its days and
    changes, however often it is ordered.
    """
    daily = with_line_amounts(stg_orders).where("order_date is not null and menu_item_id is not null")
    daily = daily.groupBy("menu_item_id", F.col("order_date").alias("day")).agg(F.sum("qty").alias("qty"), F.sum("net_amount").alias("net"))

    changed = F.to_date("changed_at")
    edges = {"start": F.date_sub(changed, days + 1), "middle": F.date_sub(changed, 1), "end": F.date_add(changed, days - 1)}
    edge = F.explode(F.array(*[F.struct(F.lit(name).alias("edge"), day.alias("day")) for name, day in edges.items()]))
    asked = price_changes(dim_item).withColumn("at", edge).select("*", "at.edge", "at.day").drop("at")

    # The sales of an edge's own day come before it.
    until = Window.partitionBy("menu_item_id").orderBy("day", F.col("edge").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = daily.unionByName(asked, allowMissingColumns=True)
    for total in ("qty", "net"):
        rows = rows.withColumn(total, F.coalesce(F.sum(total).over(until), F.lit(0)))

    def at(name: str, total: str) -> Column:
        return F.max(F.when(F.col("edge") == name, F.col(total)))

    def between(first: str, last: str, total: str, kind: str) -> Column:
        return (at(last, total) - at(first, total)).cast(kind)

    return rows.where("edge is not null").groupBy("menu_item_id", "changed_at", "old_price", "new_price").agg(
        between("start", "middle", "qty", "long").alias("qty_before"), between("middle", "end", "qty", "long").alias("qty_after"),
        between("start", "middle", "net", "decimal(38,6)").alias("net_before"),
        between("middle", "end", "net", "decimal(38,6)").alias("net_after"))
