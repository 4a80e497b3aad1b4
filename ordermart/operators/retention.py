"""Monthly customer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention(stg_orders: DataFrame) -> DataFrame:
    """How many of the customers who first ordered in a month order again in each later month.

    Lines are reduced to one row per customer, holding the months with orders, before cohorts are counted.
    """
    known = stg_orders.where("customer_id is not null and order_date is not null")
    customers = known.groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", number.cast("int").alias("month_number")).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer of a cohort is active in its first month.
    cohort = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", cohort).select(
        "cohort_month", "month_number", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))
