"""The facet index serves all requests and does not grow with days, months or lines that nobody asks for.

Lines and requests are made up for the tests.
"""

import datetime as dt
import re

import pytest

from ordermart.operators.dashboard import FACETS
from ordermart.operators.filters import facet_index
from ordermart.plans.dashboard import Dashboard

LINES = "full_date date, region string, restaurant_name string, cuisine string, loyalty_tier string, order_channel string"
REQUESTS = "request_id bigint, date_from date, date_to date, " + LINES.split(", ", 1)[1]


def _dashboard(spark, days, requests):
    lines = [(day, "North", f"Diner {i % 2}", "Indian", "GOLD", "KIOSK") for i, day in enumerate(days)]
    return Dashboard(spark, spark.createDataFrame(lines, LINES), spark.createDataFrame(requests, REQUESTS))


def test_index_has_one_row_per_value_however_many_months(spark):
    days = [dt.date(2020 + i // 12, i % 12 + 1, 1 + i % 28) for i in range(60)]
    d = _dashboard(spark, days, [(1, None, None, "North", None, None, None, None)])
    # Under no selection: 6 values of all facets. Under the region: 5 values of the others.
    assert d.index.count() == 11


def test_index_entries_are_merged_per_restaurant_and_shuffled_by_number(spark):
    d = _dashboard(spark, [dt.date(2024, 1, 31)], [(1, None, None, "North", None, None, None, None)])
    plan = facet_index(d.requests, d.wide)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((\w+)#", plan)
    assert keys[-2:] == ["restaurant_name", "region"] and set(keys[:-2]) == {"number"}


@pytest.mark.parametrize("first, last, found", [
    ("2024-01-31", "2024-01-31", True), ("2024-01-30", "2024-01-30", False), ("2024-02-01", "2024-02-28", False),
    ("2024-02-01", "2024-03-01", True), ("2024-03-02", "2024-04-30", False), ("2024-01-01", "2024-12-31", True),
    ("2023-12-31", "2024-01-30", False), ("2024-03-31", "2024-02-29", True),
])
def test_range_ends_within_months(spark, first, last, found):
    days = [dt.date(2024, 1, 31), dt.date(2024, 3, 1)]
    asked = (1, dt.date.fromisoformat(first), dt.date.fromisoformat(last), "North", None, None, None, None)
    d = _dashboard(spark, days, [asked])
    assert d.resolved.first()["region"] == ("North" if found else None)
    assert {r["facet"] for r in d.facet_options().collect()} == (set(FACETS) if found else set())
