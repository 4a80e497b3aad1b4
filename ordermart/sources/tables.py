"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table ``<root>/<name>.parquet``; lazy, so scans prune and push down."""
    return spark.read.parquet(table_path(root, name))
