"""The calendar stops 5,000 days after the first order date."""

import datetime as dt

from pyspark.sql import functions as F

from ordermart.operators.dimensions import dim_date


def test_calendar_cap_and_names(spark):
    first = dt.date(2010, 1, 1)
    dates = [first, first + dt.timedelta(days=4999), first + dt.timedelta(days=5000), None]
    orders = spark.createDataFrame([(d,) for d in dates], "order_date date")
    cal = dim_date(orders)
    assert cal.count() == 5000
    keys = {r.full_date for r in cal.select("full_date").collect()}
    assert dates[1] in keys and dates[2] not in keys
    uncapped = dim_date(orders, max_days=None)
    assert uncapped.count() == 5001
    row = dim_date(spark.createDataFrame([(dt.date(2021, 1, 3),)], "order_date date")).first()
    assert (row.date_key, row.day_name, row.week_of_year, row.month_name, row.year) == (20210103, "Sun", 53, "Jan", 2021)
    assert dim_date(spark.createDataFrame([(None,)], "order_date date")).count() == 0
