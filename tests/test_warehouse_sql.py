"""Every warehouse job equals its check SQL on the smallest table set and the odd-rows set."""

import os

import pytest

from ordermart.plans import jobs, jobs_sql
from tests.compare import assert_same_rows

CASES = [
    ("stage_customers", False), ("stage_restaurants", False), ("stage_menu_items", False), ("stage_order_lines", False),
    ("snapshot_customers", False), ("snapshot_menu_items", False), ("dim_customer", False), ("dim_menu_item", False),
    ("dim_restaurant", False), ("dim_date", False), ("customer_version_at_order", False),
    ("menu_item_version_at_order", False), ("line_amounts", False), ("fact_orders", False), ("revenue_daily", False),
    ("item_performance", False), ("restaurant_performance", False), ("cuisine_performance", False),
    ("channel_performance", False), ("raw_row_counts", False), ("duplicate_raw_lines", False),
    ("raw_null_profile", False), ("rows_per_source_file", False), ("fact_row_count", False),
    ("duplicate_fact_lines", False), ("amount_check", True), ("missing_fact_keys", False),
    ("customer_history_preview", True), ("raw_orders_preview", True), ("raw_customers_preview", True),
    ("first_revenue_days", True), ("top_items_by_revenue", True), ("top_restaurants_by_revenue", True), ("late_order_lines", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
def test_job_matches_sql(spark, name, ordered):
    base = os.environ["TEST_DATA_DIR"]
    for folder in [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(base, f))]:
        tables = os.path.join(base, folder)
        df = getattr(jobs, name)(spark, tables)
        assert_same_rows(df, getattr(jobs_sql, f"{name.upper()}_SQL"), tables, ordered=ordered)
