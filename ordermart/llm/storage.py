"""Intermediate tables of the corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before. Spark deletes the shuffle files of finished steps when
    the JVM collects what refers to them, so it is asked to do that here.
    Most of these tables hold whole texts, which Zstandard packs tighter than
    Spark's default.
    """
    jvm = df.sparkSession.sparkContext._jvm
    jvm.System.gc()
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression="zstd")
    jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Sieve:
    """A bitmap of fixed size that tells which 64-bit values are surely not in a table.

    It only saves shuffling rows that an exact join would drop anyway. Its size
    does not depend on the data; with more values it lets more rows through.
    """

    BITS = 26

    def __init__(self, values: DataFrame, column: str):
        slot = F.shiftrightunsigned(F.col(column), 64 - self.BITS)
        cells = (
            values.select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", 6).alias("cell"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
            .toArrow()
        )
        bits = np.zeros(1 << (self.BITS - 6), np.int64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self._bits = values.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    def passes(self, values: np.ndarray) -> np.ndarray:
        slot = values.view(np.uint64) >> np.uint64(64 - self.BITS)
        return (self._bits.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
