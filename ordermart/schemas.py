"""Specifications of the four landed entities and their raw tables.

CSV fields bind by position in the order given here. Every field arrives as
text; ``kind`` says how the loader converts it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermart.functions.parse import parse_date, parse_decimal, parse_timestamp, parse_whole_number
from ordermart.functions.text import landed_text

LINEAGE_COLUMNS = ("load_ts", "source_file_name")


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "text"  # text | date | timestamp | whole | decimal(p,s)

    def convert(self, text: Column) -> Column:
        """The typed value of an already cleaned text field."""
        if self.kind == "text":
            return text
        if self.kind == "date":
            return parse_date(text)
        if self.kind == "timestamp":
            return parse_timestamp(text)
        if self.kind == "whole":
            return parse_whole_number(text)
        if self.kind.startswith("decimal("):
            p, s = self.kind[len("decimal("):-1].split(",")
            return parse_decimal(text, int(p), int(s))
        raise ValueError(f"unknown field kind {self.kind!r}")


@dataclass(frozen=True)
class EntitySpec:
    """One landed dataset: its raw table, file-name pattern and fields."""

    table: str
    path_regex: str
    fields: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def text_schema(self) -> StructType:
        """All-text schema used to read the CSV files by position."""
        return StructType([StructField(f.name, StringType(), True) for f in self.fields])

    def typed_columns_for_schema(self) -> list[Column]:
        """Typed NULL columns: the raw table's field types without any data."""
        return [f.convert(F.lit(None).cast("string")).alias(f.name) for f in self.fields]

    def typed_columns(self) -> list[Column]:
        """Clean and convert every field of an all-text row."""
        return [f.convert(landed_text(F.col(f.name))).alias(f.name) for f in self.fields]


def _fields(spec: str) -> tuple[Field, ...]:
    out = []
    for item in re.split(r",(?![^()]*\))", spec):
        name, _, kind = item.strip().partition(":")
        out.append(Field(name, kind or "text"))
    return tuple(out)


ORDERS = EntitySpec(
    table="raw_orders",
    path_regex=r".*restaurant_orders_expanded[.]csv",
    fields=_fields(
        "order_id, order_line_id, order_date:date, customer_id, menu_item_id, restaurant_id, "
        "order_channel, qty:whole, unit_price:decimal(10,2), discount_pct:decimal(5,2), "
        "payment_type, order_status"
    ),
)

CUSTOMERS = EntitySpec(
    table="raw_customers",
    path_regex=r".*restaurant_customers_expanded[.]csv",
    fields=_fields(
        "customer_id, first_name, last_name, email, phone, loyalty_tier, city, state, country, "
        "updated_at:timestamp"
    ),
)

MENU_ITEMS = EntitySpec(
    table="raw_menu_items",
    path_regex=r".*menu_items_expanded[.]csv",
    fields=_fields(
        "menu_item_id, item_name, item_type, cuisine, diet_type, list_price:decimal(10,2), status, "
        "updated_at:timestamp"
    ),
)

RESTAURANTS = EntitySpec(
    table="raw_restaurants",
    path_regex=r".*restaurant_locations_expanded[.]csv",
    fields=_fields(
        "restaurant_id, restaurant_name, region, city, state, country, open_date:date, "
        "service_modes, status"
    ),
)

# Routing order: the first pattern that matches the whole path wins. The
# patterns are disjoint, so the order only fixes the report order.
ENTITIES = (ORDERS, CUSTOMERS, MENU_ITEMS, RESTAURANTS)
ENTITY_BY_TABLE = {e.table: e for e in ENTITIES}

# Landed tables that hold the split but unconverted rows of each entity.
LANDED_TABLE = {
    "raw_orders": "landed_order_lines",
    "raw_customers": "landed_customers",
    "raw_menu_items": "landed_menu_items",
    "raw_restaurants": "landed_restaurants",
}
