"""Dashboard reports equal their check SQL on the smallest table set and the odd-rows set.

One dashboard is built per table set and shared by every case.
"""

import os

import pytest

from ordermart.plans import dashboard_jobs_sql
from ordermart.plans.dashboard import Dashboard, wide_from_warehouse
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = {
    "date_bounds": lambda d: d.date_bounds(),
    "resolve_filters": lambda d: d.resolved,
    "facet_options": lambda d: d.facet_options(),
    "facet_options_unresolved": lambda d: d.facet_options_unresolved(),
    "dashboard_kpis": lambda d: d.kpis,
    "revenue_trend": lambda d: d.revenue_trend(),
    "cuisine_mix": lambda d: d.cuisine_mix(),
    "channel_revenue": lambda d: d.channel_revenue(),
    "top_menu_items": lambda d: d.top_menu_items(),
    "top_restaurants": lambda d: d.top_restaurants(),
    "region_comparison": lambda d: d.region_comparison(),
    "peak_days": lambda d: d.peak_days(),
    "loyalty_analysis": lambda d: d.loyalty_analysis(),
    "data_explorer": lambda d: d.data_explorer(),
    "dashboard_report": lambda d: d.summary(),
}

# Line-level outputs are compared on the smallest set only.
LINE_LEVEL = {
    "order_lines_wide": lambda d: d.wide,
    "filtered_order_lines": lambda d: d.filtered_lines(),
}


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, f) for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(base, f))]


@pytest.fixture(scope="module")
def dashboards(spark):
    out = {}
    for tables in _folders():
        wh = Warehouse.from_landed(spark, tables)
        out[tables] = Dashboard.build(spark, wh, read_table(spark, tables, "filter_requests"))
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(dashboards, name):
    for tables, d in dashboards.items():
        assert_same_rows(CASES[name](d), getattr(dashboard_jobs_sql, f"{name.upper()}_SQL"), tables)


@pytest.mark.parametrize("name", sorted(LINE_LEVEL))
def test_line_level_matches_sql(dashboards, name):
    tables = _folders()[0]
    assert_same_rows(LINE_LEVEL[name](dashboards[tables]), getattr(dashboard_jobs_sql, f"{name.upper()}_SQL"), tables)


def test_wide_job_equals_dashboard_base(spark, dashboards):
    tables = _folders()[0]
    wide = wide_from_warehouse(Warehouse.from_landed(spark, tables))
    assert wide.exceptAll(dashboards[tables].wide).isEmpty()
