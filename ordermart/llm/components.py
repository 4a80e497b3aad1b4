"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each value's neighbours at the smallest value among them and itself.

    With ``larger_only`` the neighbours larger than the value are moved, else
    the smaller ones and the value itself; both keep what is connected.
    """
    if larger_only:
        near = links.union(links.select("b", "a")).toDF("v", "n")
    else:
        near = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("n"))
    smallest = near.groupBy("v").agg(F.least("v", F.min("n")).alias("m"))
    moved = near.join(smallest, "v")
    if larger_only:
        out = moved.where("n > v").select(F.col("n").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("n").alias("a"), F.col("m").alias("b")).union(smallest.select("v", "m"))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every value in the two columns of ``links``.

    The component is the smallest value that can be reached. Links of a value
    with itself, repeated links and NULLs are ignored. The loop ends when every
    value points straight at its component's smallest.
    """
    a, b = links.columns
    now = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct()
    now, before = stored(now, "links"), None
    while True:
        now = stored(_towards_smallest(_towards_smallest(now, True), False), "links")
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        before = mark
