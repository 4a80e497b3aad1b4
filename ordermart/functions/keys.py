"""Surrogate keys and change hashes of the dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a version's start time inside its surrogate key.
VERSION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def version_key(natural_id: Column, valid_from: Column) -> Column:
    """MD5 hex of the natural ID, ``|`` and the version start as text."""
    return F.md5(F.concat(natural_id, F.lit("|"), F.date_format(valid_from, VERSION_TIME_FORMAT)))


def change_hash(*cols: Column) -> Column:
    """MD5 hex of the columns joined with ``||``; NULL when any input is NULL.

    ``concat`` (unlike ``concat_ws``) propagates NULL, which is the intent.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("||"))
        parts.append(c)
    return F.md5(F.concat(*parts))
