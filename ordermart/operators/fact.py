"""Order-line amounts and the order-line fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.lookup import left_lookup, version_at_date

FACT_COLUMNS = [
    "order_id", "order_line_id", "date_key", "customer_key", "restaurant_key", "menu_item_key",
    "order_channel", "qty", "unit_price", "discount_pct", "payment_type", "order_status",
    "gross_amount", "discount_amount", "net_amount", "order_date",
]


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add gross, discount and net amounts from the line's own price and discount.

    Exact decimal arithmetic without rounding: gross has two decimals and
    the others six. ``discount_pct`` is in percent. A NULL input makes the
    amounts that depend on it NULL.
    """
    gross = (F.col("qty").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)")
    discount = (F.col("gross_amount") * F.col("discount_pct") / F.lit(100).cast("decimal(3,0)")).cast("decimal(38,6)")
    return (
        lines.withColumn("gross_amount", gross)
        .withColumn("discount_amount", discount)
        .withColumn("net_amount", (F.col("gross_amount") - F.col("discount_amount")).cast("decimal(38,6)"))
    )


def line_amounts(stg_orders: DataFrame) -> DataFrame:
    return with_line_amounts(stg_orders).select(
        "order_id", "order_line_id", "qty", "unit_price", "discount_pct",
        "gross_amount", "discount_amount", "net_amount",
    )


def _row_salt(df: DataFrame) -> F.Column:
    return F.xxhash64("order_id", "order_line_id", "source_file_name")


def customer_version_at_order(stg_orders: DataFrame, dim_cust: DataFrame) -> DataFrame:
    f = version_at_date(stg_orders, dim_cust, "customer_id", "order_date", "customer_id", "customer_key", "customer_key", _row_salt(stg_orders))
    return f.select("order_id", "order_line_id", "order_date", "customer_id", "customer_key")


def menu_item_version_at_order(stg_orders: DataFrame, dim_item: DataFrame) -> DataFrame:
    f = version_at_date(stg_orders, dim_item, "menu_item_id", "order_date", "menu_item_id", "menu_item_key", "menu_item_key", _row_salt(stg_orders))
    return f.select("order_id", "order_line_id", "order_date", "menu_item_id", "menu_item_key")


def fact_orders(
    stg_orders: DataFrame,
    calendar: DataFrame | None,
    dim_cust: DataFrame | None,
    dim_rest: DataFrame,
    dim_item: DataFrame | None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Every staged order line with its dimension keys and amounts.

    A dimension given as None is not looked up and its key column is absent.
    The number of rows does not depend on it: at most one day or version
    matches a line.

    The calendar has at most 5,000 rows by construction, so it is broadcast.
    Restaurants are looked up last because a restaurant listed twice
    multiplies its lines, and the point-in-time lookups should not pay for
    that fan-out.

    ``attributes`` are further columns of the lines or dimensions to keep, for
    results that would otherwise look up the keys again.
    """
    def kept(dim: DataFrame) -> list[str]:
        return [c for c in attributes if c in dim.columns and c not in stg_orders.columns]

    salt = _row_salt(stg_orders)
    f = stg_orders
    if calendar is not None:
        days = F.broadcast(calendar.select(F.col("full_date").alias("_day"), "date_key"))
        f = f.join(days, F.col("order_date") == F.col("_day"), "left").drop("_day")
    if dim_cust is not None:
        f = version_at_date(
            f, dim_cust, "customer_id", "order_date", "customer_id", "customer_key", "customer_key", salt, kept(dim_cust)
        )
    if dim_item is not None:
        f = version_at_date(
            f, dim_item, "menu_item_id", "order_date", "menu_item_id", "menu_item_key", "menu_item_key", salt, kept(dim_item)
        )
    f = left_lookup(f, dim_rest, "restaurant_id", "restaurant_id", "restaurant_key", "restaurant_key", salt, kept(dim_rest))
    return with_line_amounts(f).select(*[c for c in FACT_COLUMNS if c in f.columns or c.endswith("_amount")], *attributes)
