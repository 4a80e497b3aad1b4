"""Type-2 history of restaurants, from full listings that carry no change times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LISTED = ["restaurant_name", "region", "city", "state", "country", "open_date", "service_modes", "status"]


def apply_listings(history: DataFrame | None, listings: DataFrame) -> DataFrame:
    """Add staged restaurant rows to a history; all rows with one ``load_ts`` are one listing.

    A listing opens a new version of a restaurant where any value differs from the open
    one. Of several rows for one restaurant the one with the greatest values counts,
    compared in column order, NULL lowest. Restaurants that a listing leaves out stay
    open. Applying the same listings again changes nothing.
    """
    offered = (
        listings.where("restaurant_id is not null and load_ts is not null")
        .groupBy("restaurant_id", F.col("load_ts").alias("valid_from"))
        .agg(F.max(F.struct(*LISTED)).alias("listed"))
    )
    if history is not None:
        still_open = history.where("valid_to is null").select("restaurant_id", "valid_from", F.struct(*LISTED).alias("listed"))
        since = still_open.select("restaurant_id", F.col("valid_from").alias("since"))
        later = offered.join(since, "restaurant_id", "left").where("since is null or valid_from > since").drop("since")
        offered = still_open.union(later.select(still_open.columns))
    # An earlier row either opened a version or equalled the open one, so comparing with the row before is enough.
    by_time = Window.partitionBy("restaurant_id").orderBy("valid_from")
    changed = offered.withColumn("before", F.lag("listed").over(by_time)).where(~F.col("listed").eqNullSafe(F.col("before")))
    versions = changed.select("restaurant_id", "listed.*", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))
    return versions if history is None else history.where("valid_to is not null").unionByName(versions)
