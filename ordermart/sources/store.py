"""Versioned Parquet tables with atomic publication.

Each write goes to a fresh ``v=<n>`` folder. Spark's file committer writes
``_SUCCESS`` only after every task has committed, so a version becomes
visible to readers exactly when its data is complete; a failed or stopped
write leaves an incomplete folder that readers ignore, and the next attempt
takes the next number. This gives replace-whole-table semantics on plain Parquet, where
overwriting a table that is being read is not possible.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names and is-directory flags of a folder's entries; empty if it is absent."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), s.isDirectory()) for s in fs.listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, found in one listing."""
    fs, p, _ = _fs(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(p) or []]


class VersionedTable:
    """A table stored as numbered, atomically published versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name, is_dir in list_dir(self.spark, self.root):
            m = _VERSION.match(name)
            if is_dir and m:
                out.append(int(m.group(1)))
        return sorted(out)

    def committed_versions(self) -> list[int]:
        return [v for v in self._versions() if path_exists(self.spark, f"{self.version_path(v)}/_SUCCESS")]

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def current_version(self) -> int | None:
        newest_first = reversed(self._versions())
        return next((v for v in newest_first if path_exists(self.spark, f"{self.version_path(v)}/_SUCCESS")), None)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or latest committed version; None when nothing is committed."""
        v = self.current_version() if version is None else version
        return None if v is None else self.spark.read.parquet(self.version_path(v))

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        nxt = max(self._versions(), default=0) + 1
        df.write.parquet(self.version_path(nxt))
        return nxt
