"""Published daily revenue against revenue with each order line counted once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.fact import with_line_amounts

LINE_KEY = ["order_id", "order_line_id"]


def latest_lines(stg_orders: DataFrame) -> DataFrame:
    """Each order line once, in its latest state.

    The latest has the greatest load time, then file name, then other values in
    column order, NULL lowest. Lines without an order or line id all stay.
    """
    first = ["load_ts", "source_file_name"]
    order = first + [c for c in stg_orders.columns if c not in first + LINE_KEY]
    known = F.col("order_id").isNotNull() & F.col("order_line_id").isNotNull()
    latest = stg_orders.where(known).groupBy(*LINE_KEY).agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select(*LINE_KEY, "latest.*").select(stg_orders.columns).union(stg_orders.where(~known))


def revenue_reconciliation(stg_orders: DataFrame, facts: DataFrame, revenue_daily: DataFrame) -> DataFrame:
    """One row per order date that accounts for the whole difference between published and restated revenue.

    ``published_net = restated_net + repeated_net + relisted_net - outside_calendar_net``:
    lines sent more than once, lines doubled by restaurants that are listed more than
    once, and lines dated outside the calendar. ``facts`` needs ``date_key``.
    """
    def daily(rows: DataFrame, **sums: Column) -> DataFrame:
        return rows.where("order_date is not null").groupBy("order_date").agg(*[F.sum(c).alias(name) for name, c in sums.items()])

    net = F.col("net_amount")
    parts = [
        daily(with_line_amounts(stg_orders), staged=net),
        daily(with_line_amounts(latest_lines(stg_orders)), restated=net),
        daily(facts, listed=net, outside=F.when(F.col("date_key").isNull(), net)),
        revenue_daily.select(F.col("full_date").alias("order_date"), F.col("net_revenue").alias("published")),
    ]
    days = reduce(lambda a, b: a.join(b, "order_date", "left"), parts)
    staged, restated, listed, outside, published = (
        F.coalesce(c, F.lit(0)).cast("decimal(38,6)") for c in ("staged", "restated", "listed", "outside", "published"))
    columns = {"published_net": published, "restated_net": restated, "repeated_net": staged - restated,
               "relisted_net": listed - staged, "outside_calendar_net": outside}
    return days.select("order_date", *[c.cast("decimal(38,6)").alias(name) for name, c in columns.items()])
