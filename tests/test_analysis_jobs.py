"""Order analyses against plain SQL on the given tables, and on small made-up orders."""

import datetime as dt
import os
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermart.operators import demand
from ordermart.operators.baskets import items_ordered_together
from ordermart.plans import analysis_jobs, analysis_jobs_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["items_ordered_together", "price_change_effect", "revenue_reconciliation", "customer_retention"])
def test_job_matches_sql(spark, name):
    base = os.environ["TEST_DATA_DIR"]
    for folder in [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(base, f))]:
        tables = os.path.join(base, folder)
        assert_same_rows(getattr(analysis_jobs, name)(spark, tables), getattr(analysis_jobs_sql, f"{name.upper()}_SQL"), tables)


def test_reconciliation_leaves_nothing_open(spark, tables_dir):
    days = analysis_jobs.revenue_reconciliation(spark, tables_dir)
    assert days.where("published_net != restated_net + repeated_net + relisted_net - outside_calendar_net").isEmpty()
    assert not days.where("relisted_net != 0 and repeated_net != 0").isEmpty()


@pytest.mark.parametrize("block", [2, 3, 1000])
def test_large_orders_are_paired_in_blocks(spark, block):
    orders = {"O1": range(11), "O2": range(5, 9), "O3": [3], "O4": [3, 4]}
    rows = [(o, f"M{k:02}") for o, items in orders.items() for k in items for _ in range(1 + k % 2)] + [(None, "M1"), ("O4", None)]
    found = items_ordered_together(spark.createDataFrame(rows, "order_id string, menu_item_id string"), block)
    expected = {}
    for a, b in combinations(range(11), 2):
        together, na, nb = (sum(want <= set(items) for items in orders.values()) for want in ({a, b}, {a}, {b}))
        expected[f"M{a:02}", f"M{b:02}"] = (together, na, nb, pytest.approx(together * 4 / (na * nb)))
    assert {(r.item_a, r.item_b): tuple(r[2:]) for r in found.collect()} == expected


def _lines(spark, day, qty):
    """Three restaurants, one closed for long, with ``qty(restaurant, date)`` on each day up to ``day``."""
    rows = [(r, d, qty(r, d)) for r in ("R1", "R2") for d in (day - dt.timedelta(k) for k in range(500))]
    rows += [("R3", day - dt.timedelta(400), 5), ("R4", day, None), (None, day, 9), ("R1", None, 9)]
    return demand.daily_demand(spark.createDataFrame(rows, "restaurant_id string, order_date date, qty long"))


def test_forecast_of_a_steady_week_is_that_week(spark):
    day = dt.date(2025, 3, 5)
    found = demand.forecast_demand(_lines(spark, day, lambda r, d: (10 if r == "R1" else 3) * (1 + d.weekday())), day).collect()
    assert {r.restaurant_id for r in found} == {"R1", "R2", "R4"} and len(found) == 3 * 28
    for r in found:
        expected = {"R1": 10, "R2": 3, "R4": 0}[r.restaurant_id] * (1 + r.forecast_date.weekday())
        assert r.forecast_qty == pytest.approx(expected, rel=0.01, abs=0.01) and 0 < (r.forecast_date - day).days <= 28


def test_later_lines_change_no_forecast(spark):
    day = dt.date(2025, 3, 5)
    noisy = _lines(spark, day, lambda r, d: d.toordinal() * 7919 % 13)
    earlier = day - dt.timedelta(40)
    with_later, without = (demand.forecast_demand(x, earlier) for x in (noisy, noisy.where(F.col("day") <= F.lit(earlier))))
    assert sorted(with_later.collect()) == sorted(without.collect())


def test_forecast_beats_repeating_the_last_week(spark, tables_dir):
    errors = analysis_jobs.demand_forecast_errors(spark, tables_dir).collect()
    assert len(errors) == analysis_jobs.TESTED_DATES
    assert all(0 < r.squared_error <= r.repeat_squared_error for r in errors), errors


def test_price_change_without_sales_gives_zeros(spark):
    from ordermart.operators.price_changes import price_change_effect

    at = [dt.datetime(2024, 1, d, 13) for d in (1, 10, 20)] + [dt.datetime(2024, 1, 1)] * 2
    versions = [("M1", at[0], Decimal(5)), ("M1", at[1], Decimal(6)), ("M1", at[2], Decimal(7)), ("M2", at[3], Decimal(1)), ("M2", at[1], Decimal(2))]
    dims = spark.createDataFrame(versions, "menu_item_id string, eff_start_ts timestamp_ntz, list_price decimal(10,2)")
    days = [("M1", dt.date(2024, 1, 9), 1), ("M1", dt.date(2024, 1, 10), 10), ("M1", dt.date(2024, 2, 6), 100), ("M1", dt.date(2024, 2, 7), 1000)]
    lines = spark.createDataFrame([(*d, Decimal(2), Decimal(0)) for d in days],
                                  "menu_item_id string, order_date date, qty long, unit_price decimal(10,2), discount_pct decimal(5,2)")
    found = {(r.menu_item_id, r.changed_at.day): tuple(r[4:]) for r in price_change_effect(lines, dims).collect()}
    assert found == {("M1", 10): (1, 110, 2, 220), ("M1", 20): (11, 1100, 22, 2200), ("M2", 10): (0, 0, 0, 0)}
