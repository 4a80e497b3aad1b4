"""The warehouse build as one lazy plan: raw -> staging -> history -> star.

``Warehouse`` wires the operators in dependency order. Nothing runs until a
result is written or collected, so Catalyst sees the whole plan, prunes the
columns each output needs and pushes filters into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import dashboard, dimensions, fact, staging, views
from ordermart.operators.history import CUSTOMER_HISTORY, MENU_ITEM_HISTORY, replay_history
from ordermart.schemas import CUSTOMERS, MENU_ITEMS, ORDERS, RESTAURANTS, LANDED_TABLE
from ordermart.session import stored
from ordermart.sources.landed import raw_from_landed
from ordermart.sources.tables import read_table


def raw_tables_from_landed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four raw tables computed from the landed tables and file manifest."""
    manifest = read_table(spark, tables_dir, "landed_files")
    return {
        spec.table: raw_from_landed(read_table(spark, tables_dir, LANDED_TABLE[spec.table]), manifest, spec)
        for spec in (CUSTOMERS, RESTAURANTS, MENU_ITEMS, ORDERS)
    }


@dataclass
class Warehouse:
    """Staging, histories, dimensions, fact and views over four raw tables.

    Histories default to a full replay of the raw rows; pass stored
    histories to build the star from an incrementally maintained state.

    With ``store_dimensions``, each dimension is written when it is first needed and
    read back, so that it is computed once and Spark knows its size: small ones
    are then broadcast and the order lines are not shuffled for them.
    """

    raw: dict[str, DataFrame]
    customer_history: DataFrame | None = None
    menu_item_history: DataFrame | None = None
    calendar_max_days: int | None = dimensions.CALENDAR_MAX_DAYS
    store_dimensions: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_landed(cls, spark: SparkSession, tables_dir: str, store_dimensions: bool = False) -> "Warehouse":
        return cls(raw_tables_from_landed(spark, tables_dir), store_dimensions=store_dimensions)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Warehouse":
        """The star as it was published: views read these tables and nothing else."""
        star = cls({})
        star.__dict__.update(tables)
        return star

    def _dimension(self, name: str, df: DataFrame) -> DataFrame:
        return stored(df, name) if self.store_dimensions else df

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw["raw_customers"])

    @cached_property
    def stg_restaurants(self) -> DataFrame:
        return staging.stage_restaurants(self.raw["raw_restaurants"])

    @cached_property
    def stg_menu_items(self) -> DataFrame:
        return staging.stage_menu_items(self.raw["raw_menu_items"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw["raw_orders"])

    @cached_property
    def snap_customers(self) -> DataFrame:
        if self.customer_history is not None:
            return self.customer_history
        return replay_history(self.stg_customers, CUSTOMER_HISTORY)

    @cached_property
    def snap_menu_items(self) -> DataFrame:
        if self.menu_item_history is not None:
            return self.menu_item_history
        return replay_history(self.stg_menu_items, MENU_ITEM_HISTORY)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._dimension("dim_customer", dimensions.dim_customer(self.snap_customers))

    @cached_property
    def dim_menu_item(self) -> DataFrame:
        return self._dimension("dim_menu_item", dimensions.dim_menu_item(self.snap_menu_items))

    @cached_property
    def dim_restaurant(self) -> DataFrame:
        return self._dimension("dim_restaurant", dimensions.dim_restaurant(self.stg_restaurants))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._dimension("dim_date", dimensions.dim_date(self.stg_orders, self.calendar_max_days))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return fact.fact_orders(self.stg_orders, self.dim_date, self.dim_customer, self.dim_restaurant, self.dim_menu_item)

    def order_facts(self, *keys: str) -> DataFrame:
        """The fact for a result that reads only the given dimension keys.

        A fact that is already there, such as a published one, is read as it
        is. Otherwise lookups of other keys are left out; restaurants are
        always looked up because one listed twice doubles its lines.
        """
        if "fact_orders" in self.__dict__:
            return self.fact_orders
        return fact.fact_orders(
            self.stg_orders,
            self.dim_date if "date_key" in keys else None,
            self.dim_customer if "customer_key" in keys else None,
            self.dim_restaurant,
            self.dim_menu_item if "menu_item_key" in keys else None,
        )

    def order_lines_wide(self) -> DataFrame:
        """The dashboard base: order lines with the attributes of all dimensions.

        A fact that is already there is joined to the dimensions by its keys.
        Otherwise lines get keys and attributes in one lookup per dimension,
        so that they are shuffled once for it and not twice.
        """
        if "fact_orders" in self.__dict__:
            return dashboard.order_lines_wide(
                self.fact_orders, self.dim_date, self.dim_restaurant, self.dim_menu_item, self.dim_customer
            )
        dims = {"customer_key": self.dim_customer, "restaurant_key": self.dim_restaurant, "menu_item_key": self.dim_menu_item}
        found = [self._dimension(f"described_{key}", dashboard.described(dim, key)) for key, dim in dims.items()]
        attributes = [c for names in dashboard.ATTRIBUTES.values() for c in names]
        lines = fact.fact_orders(self.stg_orders, self.dim_date, *found, attributes=attributes)
        return dashboard.order_lines_wide(lines, self.dim_date)

    # Semantic views.
    def revenue_daily(self) -> DataFrame:
        return views.revenue_daily(self.order_facts("date_key"), self.dim_date)

    def item_performance(self) -> DataFrame:
        return views.item_performance(self.order_facts("menu_item_key"), self.dim_menu_item)

    def restaurant_performance(self) -> DataFrame:
        return views.restaurant_performance(self.order_facts("restaurant_key"), self.dim_restaurant)

    def cuisine_performance(self) -> DataFrame:
        return views.cuisine_performance(self.order_facts("menu_item_key"), self.dim_menu_item)

    def channel_performance(self) -> DataFrame:
        return views.channel_performance(self.order_facts())

    def views(self) -> dict[str, DataFrame]:
        return {
            "revenue_daily": self.revenue_daily(),
            "item_performance": self.item_performance(),
            "restaurant_performance": self.restaurant_performance(),
            "cuisine_performance": self.cuisine_performance(),
            "channel_performance": self.channel_performance(),
        }


def register_views(wh: Warehouse) -> list[str]:
    """Register staging, dimensions, fact and semantic views as temporary SQL views.

    After this, ``spark.sql("SELECT * FROM revenue_daily")`` and joins over
    the star work in SQL. Views are lazy; nothing is computed here.
    """
    named = {
        "stg_customers": wh.stg_customers,
        "stg_restaurants": wh.stg_restaurants,
        "stg_menu_items": wh.stg_menu_items,
        "stg_orders": wh.stg_orders,
        "snap_customers": wh.snap_customers,
        "snap_menu_items": wh.snap_menu_items,
        "dim_customer": wh.dim_customer,
        "dim_menu_item": wh.dim_menu_item,
        "dim_restaurant": wh.dim_restaurant,
        "dim_date": wh.dim_date,
        "fact_orders": wh.fact_orders,
        **wh.views(),
    }
    for name, df in named.items():
        df.createOrReplaceTempView(name)
    return list(named)
