"""The dashboard for saved filter requests, computed for all requests at once.

The wide base (lines joined to every dimension) is built once and written
under the run folder, which cuts its lineage; each report reads it back.
For the reports, lines are first summed per day, group and the selections that
they pass, then read by the requests. Only aggregated rows leave the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import filters, reports
from ordermart.operators.request_measures import CellMeasures, PairMeasures
from ordermart.operators.dashboard import FACETS, WIDE_COLUMNS, date_bounds
from ordermart.plans.warehouse import Warehouse
from ordermart.session import checkpoint_root, run_folder, stored

CELL_KEYS = ["order_id", "full_date", "restaurant_name", "region", "item_name", "cuisine", "loyalty_tier", "order_channel"]
FILTER_COLUMNS = ["full_date", *FACETS]
REPORT_COLUMNS = [*CELL_KEYS, "qty", "gross_amount", "discount_amount", "net_amount"]


def wide_from_warehouse(wh: Warehouse) -> DataFrame:
    return wh.order_lines_wide()


def line_cells(wide: DataFrame) -> DataFrame:
    """Lines summed per order, date and report attribute. Those of an order stay together, so that later counts of orders need no shuffle."""
    return wide.repartition("order_id").groupBy(*CELL_KEYS).agg(
        F.sum("qty").alias("qty"),
        F.sum("gross_amount").alias("gross_amount"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("net_amount").alias("net_amount"),
    )


@dataclass
class Dashboard:
    """Reports for every row of ``requests`` over the dashboard base ``wide``."""

    spark: SparkSession
    wide: DataFrame
    requests: DataFrame

    @classmethod
    def build(
        cls, spark: SparkSession, wh: Warehouse, requests: DataFrame, materialize: bool = True, columns: Sequence[str] = WIDE_COLUMNS
    ) -> "Dashboard":
        """``columns`` are those of the base that will be needed; the others are neither looked up nor written."""
        wide = wide_from_warehouse(wh).select(*columns)
        if materialize:
            folder = run_folder(spark, "dashboard-wide")
            wide.write.parquet(folder)
            wide = spark.read.parquet(folder)
        return cls(spark, wide, requests)

    @cached_property
    def index(self) -> DataFrame:
        """The facet index, written once: filter resolution reads it five times, and options once more."""
        return stored(filters.facet_index(self.requests, self.wide), "dashboard-facet-index")

    @cached_property
    def resolved(self) -> DataFrame:
        checkpoint_root(self.spark)
        return filters.resolve_filters(self.requests, self.wide, self.index).checkpoint()

    def facet_options(self) -> DataFrame:
        return filters.facet_options(self.requests, self.wide, self.resolved, self.index)

    def facet_options_unresolved(self) -> DataFrame:
        """The options under all other selections as requested, even those that match nothing."""
        return filters.facet_options(self.requests, self.wide, filters.request_ranges(self.requests, self.wide), self.index)

    def filtered_lines(self) -> DataFrame:
        return filters.match_requests(self.resolved, self.wide)

    @cached_property
    def measures(self):
        """Per-request measures from cells."""
        return CellMeasures(self.wide, self.resolved)

    def pair_measures(self) -> PairMeasures:
        """Measures from explicit (request, line) pairs: the brute-force check."""
        return PairMeasures(filters.match_requests(self.resolved, line_cells(self.wide)))

    def date_bounds(self) -> DataFrame:
        return date_bounds(self.wide)

    @cached_property
    def kpis(self) -> DataFrame:
        """Headline figures, one row per request; checkpointed because several reports use them."""
        return reports.kpis(self.measures, self.requests).checkpoint()

    def formatted_kpis(self) -> DataFrame:
        return reports.formatted_kpis(self.kpis)

    def revenue_trend(self) -> DataFrame:
        return reports.revenue_trend(self.measures)

    def cuisine_mix(self) -> DataFrame:
        return reports.cuisine_mix(self.measures)

    def channel_revenue(self) -> DataFrame:
        return reports.channel_revenue(self.measures)

    def top_menu_items(self) -> DataFrame:
        return reports.top_menu_items(self.measures, self.kpis)

    def top_restaurants(self) -> DataFrame:
        return reports.top_restaurants(self.measures)

    def region_comparison(self) -> DataFrame:
        return reports.region_comparison(self.measures)

    def peak_days(self) -> DataFrame:
        return reports.peak_days(self.measures)

    def loyalty_analysis(self) -> DataFrame:
        return reports.loyalty_analysis(self.measures)

    def data_explorer(self) -> DataFrame:
        return reports.data_explorer(self.measures)

    def explorer_rows(self) -> DataFrame:
        return reports.explorer_export_rows(self.data_explorer())

    def breakdowns(self) -> dict[str, DataFrame]:
        return {
            "dashboard_kpis": self.kpis,
            "revenue_trend": self.revenue_trend(),
            "cuisine_mix": self.cuisine_mix(),
            "channel_revenue": self.channel_revenue(),
            "top_menu_items": self.top_menu_items(),
            "top_restaurants": self.top_restaurants(),
            "region_comparison": self.region_comparison(),
            "peak_days": self.peak_days(),
            "loyalty_analysis": self.loyalty_analysis(),
            "data_explorer": self.data_explorer(),
        }

    def summary(self) -> DataFrame:
        """Resolved selection and headline figures, one row per request."""
        return self.resolved.join(self.kpis, "request_id").select(
            "request_id", "date_from", "date_to", *FACETS,
            "net_revenue", "gross_revenue", "total_orders", "total_qty", "avg_order_value", "discount_amount",
        )
