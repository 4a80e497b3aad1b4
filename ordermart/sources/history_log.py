"""A stored type-2 history that grows run by run.

Each run appends the versions that it opened in a folder of its own and never
rewrites earlier ones: a version ends where the key's next one begins, which is
known when the history is read. So the history after any run can be read at any
time, and a run that was stopped leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.history import HistorySpec, accepted_candidates
from ordermart.sources.store import matching_paths


class HistoryLog:
    """The runs of one history under ``root``; ``run=<n>`` is complete once Spark has written ``_SUCCESS``."""

    def __init__(self, spark: SparkSession, root: str, spec: HistorySpec):
        self.spark, self.root, self.spec = spark, root.rstrip("/"), spec

    def runs(self) -> list[int]:
        return sorted(int(p.rsplit("/", 2)[1][4:]) for p in matching_paths(self.spark, f"{self.root}/run=*/_SUCCESS"))

    def _opened(self, runs: list[int]) -> DataFrame | None:
        paths = [f"{self.root}/run={run:06d}" for run in runs]
        return self.spark.read.parquet(*paths) if paths else None

    def inputs(self) -> set[str]:
        """The names of all inputs that finished runs have read."""
        paths = [f"{self.root}/inputs/run={run:06d}" for run in self.runs()]
        return {r.name for r in self.spark.read.schema("name string").parquet(*paths).collect()} if paths else set()

    def append_run(self, source: DataFrame, inputs: list[str], run_columns: tuple[str, ...] = ()) -> None:
        """Add the versions that ``source`` opens, and note its ``inputs``.

        With ``run_columns`` the source holds several runs, applied in that order.
        A run that offers the same rows again opens nothing.
        """
        done = self.runs()
        opened = self._opened(done)
        prior = None if opened is None else opened.groupBy(self.spec.key).agg(F.max(self.spec.changed_at).alias("_prior"))
        new = accepted_candidates(prior, source, self.spec, run_columns)
        name = f"run={max(done, default=0) + 1:06d}"
        names = self.spark.createDataFrame([(i,) for i in inputs], "name string").coalesce(1)
        names.write.mode("overwrite").parquet(f"{self.root}/inputs/{name}")
        new.select(self.spec.key, *self.spec.attributes, self.spec.changed_at).write.mode("overwrite").parquet(f"{self.root}/{name}")

    def versions(self, run: int | None = None) -> DataFrame | None:
        """The history after the given run, by default the latest; None before the first."""
        opened = self._opened([r for r in self.runs() if run is None or r <= run])
        if opened is None:
            return None
        following = F.lead(self.spec.changed_at).over(Window.partitionBy(self.spec.key).orderBy(self.spec.changed_at))
        return opened.withColumn("valid_from", F.col(self.spec.changed_at)).withColumn("valid_to", following).select(self.spec.columns)
