"""A small made-up business traced by hand through history, fact, views and dashboard.

One restaurant, two items (one without cuisine), two customers whose tier
changes across three loads, six order lines with a missing discount, a line
without a date and one ordered before its customer's first version.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators.dashboard import described
from ordermart.plans.dashboard import Dashboard, wide_from_warehouse
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import CUSTOMERS, MENU_ITEMS, ORDERS, RESTAURANTS

D = dt.date
T = dt.datetime


def _schema(spec):
    types = {"text": "string", "date": "date", "timestamp": "timestamp_ntz", "whole": "bigint"}
    cols = [f"{f.name} {types.get(f.kind, f.kind)}" for f in spec.fields]
    return ", ".join(cols + ["load_ts timestamp_ntz", "source_file_name string"])


def _run(n):
    return T(2024, 2, n), f"run{n}/file.csv"


@pytest.fixture(scope="module")
def wh(spark):
    cust = [
        ("C1", "Ann", "Lee", "ann@x.test", "555", "SILVER", "Pune", "MH", "IN", T(2024, 1, 1, 9), *_run(1)),
        ("C2", "Bo", "Ng", "bo@x.test", "556", "GOLD", "Pune", "MH", "IN", T(2024, 1, 10), *_run(1)),
        ("C1", "Ann", "Lee", "ann@x.test", "555", "GOLD", "Pune", "MH", "IN", T(2024, 1, 15, 13, 30), *_run(2)),
        ("C2", "Bo", "Ng", "bo@x.test", "556", "BRONZE", "Pune", "MH", "IN", T(2024, 1, 5), *_run(2)),
        ("C1", "Ann", "Lee", "ann@x.test", "555", "PLATINUM", "Pune", "MH", "IN", T(2024, 1, 15, 18), *_run(3)),
    ]
    items = [
        ("I1", "Dal", "MAIN", "Indian", "VEG", Decimal("120.00"), "ACTIVE", T(2024, 1, 1), *_run(1)),
        ("I2", "Cola", "DRINK", None, "VEG", Decimal("40.00"), "ACTIVE", T(2024, 1, 1), *_run(1)),
    ]
    rest = [("R1", "Curry Leaf - Pune", "North", "Pune", "MH", "IN", D(2020, 1, 1), "dine-in", "OPEN", *_run(1))]
    o = [
        ("O1", "1", D(2024, 1, 14), "C1", "I1", "R1", "DINE-IN", 3, Decimal("9.99"), Decimal("12.55"), "CARD", "COMPLETED"),
        ("O1", "2", D(2024, 1, 14), "C1", "I2", "R1", "DINE-IN", 1, Decimal("100.00"), Decimal("0"), "CARD", "COMPLETED"),
        ("O2", "1", D(2024, 1, 15), "C1", "I1", "R1", "DINE-IN", 2, Decimal("50.00"), Decimal("10"), "CARD", "CANCELLED"),
        ("O3", "1", D(2024, 1, 9), "C2", "I1", "R1", "DINE-IN", 1, Decimal("40.00"), Decimal("0"), "CARD", "COMPLETED"),
        ("O4", "1", D(2024, 1, 12), "C2", "I1", "R1", "DINE-IN", 1, Decimal("20.00"), None, "CARD", "COMPLETED"),
        ("O5", "1", None, "C1", "I1", "R1", "DINE-IN", 1, Decimal("10.00"), Decimal("0"), "CARD", "COMPLETED"),
    ]
    raw = {
        "raw_customers": spark.createDataFrame(cust, _schema(CUSTOMERS)),
        "raw_menu_items": spark.createDataFrame(items, _schema(MENU_ITEMS)),
        "raw_restaurants": spark.createDataFrame(rest, _schema(RESTAURANTS)),
        "raw_orders": spark.createDataFrame([(*r, *_run(1)) for r in o], _schema(ORDERS)),
    }
    return Warehouse(raw)


def _tier_of(wh, order_id):
    dim = wh.dim_customer.select("customer_key", "loyalty_tier")
    rows = wh.fact_orders.where(F.col("order_id") == order_id).join(dim, "customer_key", "left").collect()
    return {r.loyalty_tier for r in rows}


def test_fact_keys_and_calendar(wh):
    assert wh.fact_orders.count() == 6
    assert wh.fact_orders.where(F.col("customer_key").isNull() | F.col("date_key").isNull()).count() == 2
    assert wh.dim_date.count() == 7
    assert _tier_of(wh, "O1") == {"SILVER"}
    assert _tier_of(wh, "O2") == {"PLATINUM"}
    assert _tier_of(wh, "O3") == {None}
    assert _tier_of(wh, "O4") == {"GOLD"}
    net = {(r.order_id, r.order_line_id): r.net_amount for r in wh.fact_orders.collect()}
    assert net[("O1", "1")] == Decimal("26.208765") and net[("O4", "1")] is None


def test_view_totals_differ_by_design(wh):
    total = lambda df: df.agg(F.sum("net_revenue")).first()[0]
    assert total(wh.channel_performance()) == Decimal("266.208765")
    assert total(wh.revenue_daily()) == Decimal("256.208765")
    daily = {r.full_date: r.net_revenue for r in wh.revenue_daily().collect()}
    assert daily[D(2024, 1, 12)] is None


def test_dashboard_figures(spark, wh):
    wide = wide_from_warehouse(wh)
    assert wide.count() == 4
    req = spark.createDataFrame(
        [(1, None, None, None, None, None, None, None), (2, D(2024, 1, 20), None, None, None, None, None, None),
         (3, None, None, "South", "Curry Leaf - Pune", None, "GOLD", None),
         (4, None, None, None, "Curry Leaf - Pune", "indian", None, None)],
        "request_id bigint, date_from date, date_to date, region string, restaurant_name string, cuisine string, "
        "loyalty_tier string, order_channel string",
    )
    d = Dashboard(spark, wide, req)
    k = {r.request_id: r for r in d.kpis.collect()}
    assert round(k[1].net_revenue, 6) == 216.208765 and round(k[1].gross_revenue, 2) == 249.97
    assert round(k[1].discount_amount, 6) == 13.761235 and (k[1].total_orders, k[1].total_qty) == (3, 7)
    assert round(k[1].avg_order_value, 6) == 72.069588
    assert (k[2].net_revenue, k[2].total_orders, k[2].avg_order_value) == (0.0, 0, 0.0)
    mix = d.cuisine_mix().where("request_id = 1").collect()
    assert [(r.cuisine, round(r.revenue, 6), r.share) for r in mix] == [("Indian", 116.208765, 100.0)]
    top = {r.item_name: r for r in d.top_menu_items().where("request_id = 1").collect()}
    assert round(top["Dal"].contribution, 2) == 53.75
    trend = {r.full_date: r.revenue for r in d.revenue_trend().where("request_id = 1").collect()}
    assert trend[D(2024, 1, 12)] == 0.0
    resolved = {r.request_id: r for r in d.resolved.collect()}
    # The region conflicts with the restaurant and is reset; the restaurant stays.
    assert (resolved[3].region, resolved[3].restaurant_name, resolved[3].loyalty_tier) == (None, "Curry Leaf - Pune", "GOLD")
    # A wrong-case cuisine matches nothing, so the restaurant checked against it is reset too.
    assert (resolved[4].restaurant_name, resolved[4].cuisine) == (None, None)
    assert d.revenue_trend().where("request_id = 2").isEmpty()


def test_base_from_lines_equals_base_from_fact(wh):
    listed_twice = wh.raw["raw_restaurants"].union(wh.raw["raw_restaurants"])
    from_lines, from_fact = (Warehouse({**wh.raw, "raw_restaurants": listed_twice}) for _ in range(2))
    assert described(from_lines.dim_restaurant, "restaurant_key").count() == 4
    assert from_fact.fact_orders.columns
    found, expected = from_lines.order_lines_wide().collect(), from_fact.order_lines_wide().collect()
    assert len(found) == 16
    assert sorted(map(str, found)) == sorted(map(str, expected))
