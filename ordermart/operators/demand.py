"""Daily demand per restaurant for the coming weeks, forecast from its averages of the past year.

A forecast is a weighted sum of a restaurant's recent averages, each over the last
1, 4, 13 and 52 weeks: of the same weekday, and of all days. The weights are the
same for all restaurants. They are the ones that would have done best on earlier
dates, found by least squares from sums that Spark aggregates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 28
WEEKS = (1, 4, 13, 52)
YEAR = 364
#: Earlier dates, so many days apart, whose forecasts the weights are fitted on.
FITTED_ON = 6
AVERAGES = [f"{kind}_{weeks}" for kind in ("weekday", "all_days") for weeks in WEEKS]
#: How firmly the weights hold to the plain four-week average of a weekday when there is little to learn from.
PRIOR = 1e-4


def daily_demand(stg_orders: DataFrame) -> DataFrame:
    """``(restaurant_id, day, qty)`` for every day on which a restaurant has lines."""
    lines = stg_orders.where("restaurant_id is not null and order_date is not null")
    return lines.groupBy("restaurant_id", F.col("order_date").alias("day")).agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("double").alias("qty"))


def averages(demand: DataFrame, dates: list[dt.date]) -> DataFrame:
    """A row per date in ``dates``, restaurant with lines in the year up to it, and each of the next 28 days.

    The columns named in :data:`AVERAGES` use nothing after the row's ``as_of``.
    """
    as_of = F.explode(F.array(*[F.lit(d) for d in dates]))
    past = demand.withColumn("as_of", as_of).withColumn("ago", F.date_diff("as_of", "day")).where(F.col("ago").between(0, YEAR))

    def mean(weeks: int, weekday: int | None) -> Column:
        counted = (F.col("ago") < 7 * weeks) & (F.lit(True) if weekday is None else F.col("ago") % 7 == weekday)
        return F.sum(F.when(counted, F.col("qty")).otherwise(0.0)) / (weeks * (7 if weekday is None else 1))

    # Day 7k after a date has its weekday, and so on backwards.
    weekdays = [F.array(*[mean(w, k) for k in range(7)]).alias(f"weekday_{w}") for w in WEEKS]
    rows = past.groupBy("as_of", "restaurant_id").agg(*weekdays, *[mean(w, None).alias(f"all_days_{w}") for w in WEEKS])
    rows = rows.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(DAYS)))).withColumn("day", F.date_add("as_of", F.col("ahead")))
    weekday = F.pmod(-F.col("ahead"), F.lit(7))
    return rows.select("restaurant_id", "as_of", "day", *[F.get(f"weekday_{w}", weekday).alias(f"weekday_{w}") for w in WEEKS],
                       *[f"all_days_{w}" for w in WEEKS])


@dataclass(frozen=True)
class DemandModel:
    """The weight of each average."""

    weights: tuple[float, ...]

    def forecast(self) -> Column:
        total = sum((F.col(name) * weight for name, weight in zip(AVERAGES, self.weights)), F.lit(0.0))
        return F.greatest(total, F.lit(0.0))


def fit(demand: DataFrame, as_of: dt.date) -> DemandModel:
    """The weights with the least squared error on the dates before ``as_of`` whose 28 days were over by then."""
    dates = [as_of - dt.timedelta(DAYS * k) for k in range(1, FITTED_ON + 1)]
    known = demand.where(F.col("day") <= F.lit(as_of))
    rows = averages(known, dates).join(known, ["restaurant_id", "day"], "left").fillna(0.0, ["qty"])
    columns = [*AVERAGES, "qty"]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    sums = rows.agg(*[F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs]).first()
    products = np.zeros((len(columns),) * 2)
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0
    prior = np.array([float(name == "weekday_4") for name in AVERAGES])
    firm = PRIOR * max(np.trace(products[:-1, :-1]), 1.0)
    weights = np.linalg.solve(products[:-1, :-1] + firm * np.eye(len(prior)), products[:-1, -1] + firm * prior)
    return DemandModel(tuple(weights.round(9).tolist()))


def forecast_demand(demand: DataFrame, as_of: dt.date) -> DataFrame:
    """``(restaurant_id, forecast_date, forecast_qty)`` for the 28 days after ``as_of``.

    Every restaurant with lines in the year up to that date gets a forecast.
    """
    model = fit(demand, as_of)
    return averages(demand, [as_of]).select("restaurant_id", F.col("day").alias("forecast_date"), model.forecast().alias("forecast_qty"))


def forecast_errors(demand: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Squared errors of forecasts made on past dates, beside those of repeating each restaurant's last week."""
    parts = []
    for as_of in dates:
        rows = averages(demand, [as_of]).withColumn("forecast", fit(demand, as_of).forecast())
        rows = rows.join(demand, ["restaurant_id", "day"], "left").fillna(0.0, ["qty"])
        parts.append(rows.groupBy("as_of").agg(
            F.count("*").alias("forecasts"), F.sum(F.pow(F.col("forecast") - F.col("qty"), 2)).alias("squared_error"),
            F.sum(F.pow(F.col("weekday_1") - F.col("qty"), 2)).alias("repeat_squared_error")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
