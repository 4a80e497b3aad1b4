"""Key lookups from fact rows into dimensions.

Both lookups are left joins that keep every fact row. Fact rows that cannot
match (NULL key, or NULL date for a point-in-time lookup) would all hash to
one shuffle partition; they are given a spread-out join key that is flagged
as never matching, so no reducer receives them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"


def _salted_key(fact_key: Column, unmatched: Column, salt: Column) -> tuple[Column, Column]:
    return unmatched, F.when(~unmatched, fact_key).otherwise(salt.cast("string"))


def left_lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    value_col: str,
    out_col: str,
    salt: Column,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Add ``out_col`` = ``dim[value_col]`` where ``facts[fact_key] == dim[dim_key]``.

    Every matching dimension row yields a fact row (a key listed twice
    doubles its lines); facts without a match keep one row with NULL.
    ``attributes`` are columns of ``dim`` that come along.
    """
    flag, key = _salted_key(F.col(fact_key), F.col(fact_key).isNull(), salt)
    f = facts.withColumn("_nomatch", flag).withColumn("_jk", key)
    d = dim.where(F.col(dim_key).isNotNull()).select(
        F.lit(False).alias("_d_nomatch"), F.col(dim_key).alias("_d_jk"), F.col(value_col).alias(out_col), *attributes
    )
    cond = (F.col("_nomatch") == F.col("_d_nomatch")) & (F.col("_jk") == F.col("_d_jk"))
    return f.join(d, cond, "left").drop("_nomatch", "_jk", "_d_nomatch", "_d_jk")


def version_at_date(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    on_date: str,
    dim_id: str,
    version_col: str,
    out_col: str,
    salt: Column,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Add ``out_col`` = the version of ``facts[fact_key]`` in force on ``on_date``.

    A version owns the days ``date(start) <= day < date(end)`` with an open
    end counting as 9999-12-31, so a change at 13:30 owns its whole day and
    of several changes in one day only the last can match. Versions that own
    no whole day are dropped before the join. The join is an equi-join on the
    natural ID with the day range as a residual condition, so each fact row
    is compared only with the versions of its own key. ``attributes`` are
    columns of ``dim`` that come along.
    """
    unmatched = F.col(fact_key).isNull() | F.col(on_date).isNull()
    flag, key = _salted_key(F.col(fact_key), unmatched, salt)
    f = facts.withColumn("_nomatch", flag).withColumn("_jk", key)
    d = (
        dim.where(F.col(dim_id).isNotNull())
        .select(
            F.lit(False).alias("_d_nomatch"),
            F.col(dim_id).alias("_d_jk"),
            F.to_date("eff_start_ts").alias("_from"),
            F.coalesce(F.to_date("eff_end_ts"), F.lit(OPEN_END).cast("date")).alias("_to"),
            F.col(version_col).alias(out_col),
            *attributes,
        )
        .where(F.col("_from") < F.col("_to"))
    )
    cond = (
        (F.col("_nomatch") == F.col("_d_nomatch"))
        & (F.col("_jk") == F.col("_d_jk"))
        & (F.col(on_date) >= F.col("_from"))
        & (F.col(on_date) < F.col("_to"))
    )
    return f.join(d, cond, "left").drop("_nomatch", "_jk", "_d_nomatch", "_d_jk", "_from", "_to")
