"""Dashboard jobs over a folder of project tables.

Each job builds the warehouse from the landed tables, the dashboard base
from the star, and answers every saved filter request in
``filter_requests`` at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import dashboard as operators
from ordermart.operators import reports
from ordermart.operators.dashboard import FACETS
from ordermart.plans.dashboard import FILTER_COLUMNS, REPORT_COLUMNS, Dashboard, wide_from_warehouse
from ordermart.plans.warehouse import Warehouse
from ordermart.session import run_folder
from ordermart.sources.export import write_explorer_csv
from ordermart.sources.tables import read_table

WIDE_WITH_REQUEST = ["request_id"]


def _dashboard(spark: SparkSession, tables_dir: str, columns: Sequence[str] = REPORT_COLUMNS) -> Dashboard:
    """A dashboard over the tables as they are now, with the columns that its caller needs.

    To ask for several reports on one state, build a
    :class:`~ordermart.plans.dashboard.Dashboard` once and keep it.
    """
    wh = Warehouse.from_landed(spark, tables_dir, store_dimensions=True)
    return Dashboard.build(spark, wh, read_table(spark, tables_dir, "filter_requests"), columns=columns)


def order_lines_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines with calendar, restaurant, item and customer attributes."""
    return wide_from_warehouse(Warehouse.from_landed(spark, tables_dir, store_dimensions=True))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date of the dashboard base, which is not written for it: only dates and keys are read."""
    return operators.date_bounds(order_lines_wide(spark, tables_dir))


def resolve_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir, FILTER_COLUMNS).resolved


def facet_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir, FILTER_COLUMNS).facet_options()


def facet_options_unresolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Options of each facet as the filter widgets first show them, before impossible selections are reset."""
    return _dashboard(spark, tables_dir, FILTER_COLUMNS).facet_options_unresolved()


def filtered_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir, operators.WIDE_COLUMNS).filtered_lines()


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).kpis


def formatted_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).formatted_kpis()


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).revenue_trend()


def cuisine_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).cuisine_mix()


def channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).channel_revenue()


def top_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).top_menu_items()


def top_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).top_restaurants()


def region_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).region_comparison()


def peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).peak_days()


def loyalty_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).loyalty_analysis()


def data_explorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir).data_explorer()


def explorer_csv_export(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Write one explorer CSV per request; return the data lines as text fields."""
    d = _dashboard(spark, tables_dir)
    rows = d.explorer_rows().checkpoint()
    folder = out_folder or run_folder(spark, "explorer-export")
    # The per-file manifest is written, not collected: it has a row per request.
    write_explorer_csv(rows, d.requests, f"{folder}/files").write.mode("overwrite").parquet(f"{folder}/manifest")
    return rows


def dashboard_report(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Every report for every saved request, each written as its own table.

    All reports read the same stored base. Returns the resolved selection with the headline figures, one
    row per request.
    """
    d = _dashboard(spark, tables_dir)
    folder = out_folder or run_folder(spark, "dashboard-report")
    for name, df in d.breakdowns().items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    explorer = spark.read.parquet(f"{folder}/data_explorer")
    write_explorer_csv(reports.explorer_export_rows(explorer), d.requests, f"{folder}/explorer_csv/files").write.mode(
        "overwrite"
    ).parquet(f"{folder}/explorer_csv/manifest")
    summary = d.summary()
    summary.write.mode("overwrite").parquet(f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary").select(
        "request_id", "date_from", "date_to", *FACETS,
        "net_revenue", "gross_revenue", "total_orders", "total_qty", "avg_order_value", "discount_amount",
    )
