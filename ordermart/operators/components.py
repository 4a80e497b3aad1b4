"""Groups of values that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import stored


def linked_groups(members: DataFrame) -> DataFrame:
    """``(member, smallest)`` for every distinct member of a table ``(member, shared)``.

    Members with the same shared value are linked, and links chain. ``smallest`` is the
    smallest member that can be reached. Each round gives the members of a shared value
    the smallest label among them, then follows each label to that label's own, so that
    long chains shrink quickly. No pairs are formed: a value shared by very many
    members costs one row each. A NULL shares nothing.
    """
    member, shared = members.columns
    uses = members.select(F.col(member).alias("member"), F.col(shared).alias("shared")).where("member is not null").distinct()
    links = stored(uses.where("shared is not null"), "links")
    labels = stored(uses.select("member", F.col("member").alias("label")).distinct(), "labels")
    while True:
        lowest = links.join(labels, "member").groupBy("shared").agg(F.min("label").alias("label"))
        offered = links.join(lowest, "shared").select("member", "label")
        # A label's own member hears of the smaller label too, so that whole groups move together.
        near = offered.groupBy("member").agg(F.min("label").alias("near"))
        moved = labels.join(near, "member", "left").select("member", "label", F.least("label", "near").alias("near"))
        hooks = moved.where("near < label").select(F.col("label").alias("member"), F.col("near").alias("label"))
        better = moved.select("member", F.col("near").alias("label")).union(hooks).groupBy("member").agg(F.min("label").alias("label"))
        better = stored(better, "labels")
        onward = better.select(F.col("member").alias("label"), F.col("label").alias("next"))
        following = stored(better.join(onward, "label").select("member", F.col("next").alias("label")), "labels")
        changed = following.join(labels.withColumnRenamed("label", "old"), "member").where("label != old")
        if changed.isEmpty():
            return following.select("member", F.col("label").alias("smallest"))
        labels = following
