"""Raw tables from rows that were already split out of their CSV files.

The landed tables hold each CSV data line as text fields plus the file it
came from. Converting them gives exactly what the CSV loader appends to the
raw tables, without touching the files again: the same cleaning and
tolerant casts, and ``load_ts`` taken from the file manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.schemas import EntitySpec


def file_load_times(manifest: DataFrame) -> DataFrame:
    """``source_file_name -> load_ts`` from a manifest of landed files."""
    return manifest.select(
        F.col("file_path").alias("source_file_name"),
        F.col("landed_at").cast("timestamp_ntz").alias("load_ts"),
    )


def raw_from_landed(landed: DataFrame, manifest: DataFrame, spec: EntitySpec) -> DataFrame:
    """Typed raw rows of ``spec`` with lineage.

    The manifest join is an equi-join on the file path. It has one row per
    file, so Spark broadcasts it when its measured size is under the
    broadcast threshold and otherwise sort-merges, with adaptive skew
    splitting for a file that holds a large share of the rows.
    """
    rows = landed.select(*spec.typed_columns(), F.col("source_file_name"))
    return rows.join(file_load_times(manifest), "source_file_name", "left").select(
        *spec.field_names, "load_ts", "source_file_name"
    )
