"""Cell-based per-request measures equal the brute-force pair aggregation.

The lines are made up for the test. Several orders have lines on more than
one day and in more than one month, some attributes are NULL and one order
id is NULL, so the exact distinct-order correction is exercised.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators import filters
from ordermart.operators.request_measures import STRETCHES, CellMeasures, PairMeasures, _stretches
from ordermart.plans.dashboard import line_cells
from tests.compare import normalized

LINE_SCHEMA = (
    "order_id string, full_date date, restaurant_name string, region string, item_name string, cuisine string, "
    "loyalty_tier string, order_channel string, qty bigint, gross_amount decimal(38,2), "
    "discount_amount decimal(38,6), net_amount decimal(38,6)"
)
REQUEST_SCHEMA = (
    "request_id bigint, date_from date, date_to date, region string, restaurant_name string, cuisine string, "
    "loyalty_tier string, order_channel string"
)


def _lines(seed=7, n=400):
    rnd = random.Random(seed)
    start = dt.date(2024, 1, 20)
    rows = []
    for i in range(n):
        order = f"O{rnd.randint(1, 90)}" if rnd.random() > 0.02 else None
        day = start + dt.timedelta(days=rnd.choice([0, 1, 5, 11, 12, 40, 41, 70]))
        net = None if rnd.random() < 0.05 else Decimal(rnd.randint(-50, 900)) / 4
        rows.append((
            order, day, rnd.choice(["Curry Leaf - A", "Taco Lane - B", None]), rnd.choice(["North", "South", "north"]),
            rnd.choice(["Dal", "Taco", "Kulfi"]), rnd.choice(["Indian", "Mexican", None]), rnd.choice(["GOLD", "SILVER"]),
            rnd.choice(["DELIVERY", "DINE-IN"]), rnd.randint(1, 4), Decimal(rnd.randint(1, 900)) / 4,
            Decimal(1) / 8, net,
        ))
    return rows


REQUESTS = [
    (1, dt.date(2024, 1, 20), dt.date(2024, 4, 30), None, None, None, None, None),
    (2, dt.date(2024, 1, 25), dt.date(2024, 3, 5), "North", None, None, None, None),
    (3, dt.date(2024, 2, 1), dt.date(2024, 2, 29), None, "Curry Leaf - A", "Indian", None, None),
    (4, dt.date(2024, 1, 21), dt.date(2024, 1, 21), None, None, None, "GOLD", "DELIVERY"),
    (5, dt.date(2024, 3, 1), dt.date(2024, 3, 31), "Atlantis", None, None, None, None),
]

KEY_SETS = [[], ["full_date"], ["cuisine"], ["order_channel"], ["restaurant_name", "region"], ["loyalty_tier"],
            ["item_name", "cuisine"], ["day_of_week", "weekday_number"]]


@pytest.fixture(scope="module")
def measures(spark):
    lines = spark.createDataFrame(_lines(), LINE_SCHEMA)
    resolved = spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)
    pairs = filters.match_requests(resolved, lines)
    return CellMeasures(lines, resolved), PairMeasures(pairs)


@pytest.mark.parametrize("keys", KEY_SETS, ids=lambda k: "-".join(k) or "total")
def test_grouped_equals_pairs(measures, keys):
    cells, pairs = measures
    cols = ["request_id", *keys, "net_amount", "gross_amount", "discount_amount", "qty", "orders"]
    assert normalized(cells.grouped(keys).select(*cols).collect()) == normalized(pairs.grouped(keys).select(*cols).collect())


def test_multi_day_orders_exist(measures):
    cells, _ = measures
    assert cells.multi_lines.select("order_id").distinct().count() > 0


def test_top_by_day_keeps_each_request_top(measures):
    cells, pairs = measures
    keys = ["full_date", "restaurant_name", "item_name", "loyalty_tier", "region", "cuisine"]
    order = [F.coalesce(F.col("net_amount"), F.lit(0)).desc(), *[F.col(k) for k in keys]]

    def top(df):
        from pyspark.sql import Window

        present = df.where(F.col("restaurant_name").isNotNull() & F.col("cuisine").isNotNull())
        w = Window.partitionBy("request_id").orderBy(*order)
        return present.withColumn("p", F.row_number().over(w)).where("p <= 3").select("request_id", *keys, "net_amount", "orders", "p")

    assert normalized(top(cells.top_by_day(keys, 3, order)).collect()) == normalized(top(pairs.grouped(keys)).collect())


def test_orders_are_counted_where_their_lines_are(spark):
    lines = line_cells(spark.createDataFrame(_lines(), LINE_SCHEMA))
    keyed = CellMeasures(lines, spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)).lines
    counted = keyed.groupBy("selection", "full_date").agg(F.count_distinct("order_id"))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert ["order_id" in line for line in shuffles] == [False, True]


def test_day_cells_are_shared_by_selections_of_the_group(spark):
    """A group that names a facet needs one series of days, however many values of that facet are requested."""
    lines = spark.createDataFrame(_lines(), LINE_SCHEMA)
    asked = [(i, dt.date(2024, 1, 20), dt.date(2024, 4, 30), r, None, None, None, None) for i, r in enumerate([None, "North", "South", "north"])]
    m = CellMeasures(lines, spark.createDataFrame(asked, REQUEST_SCHEMA))
    cells = m._cells(["region"], m._open_selections(["region"]))
    assert cells.count() == lines.select("region", "full_date").distinct().count()


@pytest.mark.parametrize("first, last", [(0, 0), (3, 700), (7, 8), (8, 15), (-9, 1100), (64, 575), (511, 1023)])
def test_stretches_cover_each_day_once(spark, first, last):
    one = spark.range(1)
    days = []
    for length, longer in zip(STRETCHES, [*STRETCHES[1:], None]):
        found = one.select(_stretches(F.lit(first), F.lit(last + 1), length, longer)).first()[0] or []
        days += [i * length + d for i in found for d in range(length)]
    assert sorted(days) == list(range(first, last + 1))
