"""Data-quality checks after a load and build.

Checks report; they never remove or repair rows. Samples are deterministic:
a full sort order is given, and Spark plans ``orderBy(...).limit(n)`` as a
per-partition top-n followed by one merge of n rows per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table (label upper-cased)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name.upper()).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Key tuples occurring in more than one row; NULL is a value here."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def null_profile(df: DataFrame, columns: list[str], prefix: str = "null_") -> DataFrame:
    """One row of NULL counts per column (0 on an empty table)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(prefix + c) for c in columns])


def rows_per_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def missing_keys(fact: DataFrame, key_columns: list[str]) -> DataFrame:
    """Number of rows with a NULL in any of ``key_columns``."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_columns])
    return fact.agg(F.count_if(cond).alias("missing_keys"))


def sample(df: DataFrame, columns: list[str], n: int = 10, order: list | None = None) -> DataFrame:
    """The first ``n`` rows of the projection in the given (default: all columns) order."""
    proj = df.select(*columns)
    keys = order if order is not None else [F.col(c).asc_nulls_first() for c in columns]
    return proj.orderBy(*keys).limit(n)


def ranked_sample(df: DataFrame, n: int, order: list, position: str = "position") -> DataFrame:
    """Top ``n`` rows in ``order`` with their 1-based position."""
    top = df.orderBy(*order).limit(n)
    from pyspark.sql import Window

    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def late_lines(stg_orders: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per landed file: lines, lines landing more than ``late_after_days`` after their
    order date, and the largest delay in days.

    Late lines restate daily revenue that was already published, so this
    shows which loads changed history. Lines without an order date are not
    counted as late.
    """
    delay = F.datediff(F.to_date("load_ts"), F.col("order_date"))
    return stg_orders.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > late_after_days).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
