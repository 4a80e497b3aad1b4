"""Staging: row-for-row cleaning of the raw tables.

Nothing is filtered, merged or de-duplicated. Text is trimmed of spaces and
some codes get one case; IDs keep theirs, so a lower-cased customer ID stays
different from its upper-cased form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stage(raw: DataFrame, text_cols: list[str], upper: tuple[str, ...] = (), lower: tuple[str, ...] = ()) -> DataFrame:
    exprs = []
    for name in raw.columns:
        c = F.col(name)
        if name in text_cols:
            c = F.trim(c)
            if name in upper:
                c = F.upper(c)
            elif name in lower:
                c = F.lower(c)
        exprs.append(c.alias(name))
    return raw.select(*exprs)


def stage_customers(raw: DataFrame) -> DataFrame:
    """Trim nine text fields; e-mail lower case, loyalty tier upper case."""
    text = ["customer_id", "first_name", "last_name", "email", "phone", "loyalty_tier", "city", "state", "country"]
    return _stage(raw, text, upper=("loyalty_tier",), lower=("email",))


def stage_restaurants(raw: DataFrame) -> DataFrame:
    """Trim eight text fields; status upper case, region keeps its case."""
    text = ["restaurant_id", "restaurant_name", "region", "city", "state", "country", "service_modes", "status"]
    return _stage(raw, text, upper=("status",))


def stage_menu_items(raw: DataFrame) -> DataFrame:
    """Trim six text fields; type, diet and status upper case, cuisine keeps its case."""
    text = ["menu_item_id", "item_name", "item_type", "cuisine", "diet_type", "status"]
    return _stage(raw, text, upper=("item_type", "diet_type", "status"))


def stage_orders(raw: DataFrame) -> DataFrame:
    """Trim eight text fields; channel, payment type and status upper case."""
    text = [
        "order_id", "order_line_id", "customer_id", "menu_item_id", "restaurant_id",
        "order_channel", "payment_type", "order_status",
    ]
    return _stage(raw, text, upper=("order_channel", "payment_type", "order_status"))
