"""Type-2 history (slowly changing dimension) for customers and menu items.

A *run* offers a batch of source rows. In a run each key's *candidate* is
its row with the latest ``updated_at``; ties go to the greatest attribute
values compared in column order, NULL lowest. A candidate is accepted when
the key has no version yet or its ``updated_at`` is later than every earlier
candidate of the key: equal or earlier times are ignored even when
attributes changed, later ones open a new version even without a change.
Accepting closes the open version at the candidate's time. Keys absent from
a run stay open and nothing is deleted.

Two ways to compute it, with identical results:

* :func:`replay_history` folds all runs in one pass with window functions:
  the full backfill, one shuffle by key.
* :func:`merge_run` applies one new run to a stored history: the nightly
  incremental step.

Both are :func:`apply_runs`, which applies any number of runs to a stored
history in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HistorySpec:
    key: str
    attributes: tuple[str, ...]
    changed_at: str = "updated_at"

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes, self.changed_at, "valid_from", "valid_to"]


CUSTOMER_HISTORY = HistorySpec(
    key="customer_id",
    attributes=("first_name", "last_name", "email", "phone", "loyalty_tier", "city", "state", "country"),
)

MENU_ITEM_HISTORY = HistorySpec(
    key="menu_item_id",
    attributes=("item_name", "item_type", "cuisine", "diet_type", "list_price", "status"),
)

RUN_COLUMNS = ("load_ts", "source_file_name")


def _eligible(source: DataFrame, spec: HistorySpec) -> DataFrame:
    return source.where(F.col(spec.key).isNotNull() & F.col(spec.changed_at).isNotNull())


def _candidate(spec: HistorySpec) -> F.Column:
    # Struct comparison runs field by field with NULL lowest, which is the
    # tie-break rule: latest time first, then greatest attributes in order.
    return F.max(F.struct(spec.changed_at, *spec.attributes)).alias("_c")


def _expand(cand: DataFrame, spec: HistorySpec, *extra: str) -> DataFrame:
    return cand.select(
        spec.key, *extra, *[F.col(f"_c.{a}").alias(a) for a in (spec.changed_at, *spec.attributes)]
    )


def run_candidates(source: DataFrame, spec: HistorySpec, run_columns: tuple[str, ...] = RUN_COLUMNS) -> DataFrame:
    """One candidate row per key and run.

    An aggregate with map-side partial aggregation, so a key that fills a
    large share of the source is reduced in every input partition before
    anything is shuffled.
    """
    cand = _eligible(source, spec).groupBy(spec.key, *run_columns).agg(_candidate(spec))
    return _expand(cand, spec, *run_columns)


def accepted_candidates(
    prior: DataFrame | None, source: DataFrame, spec: HistorySpec, run_columns: tuple[str, ...] = RUN_COLUMNS
) -> DataFrame:
    """The candidates of the runs in ``source`` that open a version, given each key's latest time so far (``_prior``)."""
    cand = run_candidates(source, spec, run_columns)
    if prior is not None:
        cand = cand.join(prior, spec.key, "left")
    else:
        cand = cand.withColumn("_prior", F.lit(None).cast("timestamp_ntz"))
    order = list(run_columns) or [F.lit(0)]
    before = Window.partitionBy(spec.key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.greatest(F.col("_prior"), F.max(spec.changed_at).over(before))
    return cand.withColumn("_prev", prev).where(F.col("_prev").isNull() | (F.col(spec.changed_at) > F.col("_prev")))


def apply_runs(
    history: DataFrame | None,
    source: DataFrame,
    spec: HistorySpec,
    run_columns: tuple[str, ...] = RUN_COLUMNS,
) -> DataFrame:
    """Apply the runs in ``source`` to ``history``, in ``run_columns`` order.

    Equal to applying the runs one after another: a candidate is accepted
    when its time is later than the key's latest version start and every
    earlier candidate of this call. The result is the history with each
    affected open version closed at the key's first accepted time, plus the
    new versions. With no history this is the full replay; with
    ``run_columns=()`` the whole source is one run.

    The candidate aggregate leaves at most one row per key and run, so the
    windows stay small even for a very hot key; the history is joined to the
    accepted versions by key only.
    """
    prior = None if history is None else history.groupBy(spec.key).agg(F.max("valid_from").alias("_prior"))
    accepted = accepted_candidates(prior, source, spec, run_columns)
    by_time = Window.partitionBy(spec.key).orderBy(spec.changed_at)
    opened = accepted.select(
        spec.key,
        *spec.attributes,
        spec.changed_at,
        F.col(spec.changed_at).alias("valid_from"),
        F.lead(spec.changed_at).over(by_time).alias("valid_to"),
    )
    if history is None:
        return opened
    closes = accepted.groupBy(spec.key).agg(F.min(spec.changed_at).alias("_close_at"))
    kept = history.join(closes, spec.key, "left").select(
        spec.key,
        *spec.attributes,
        spec.changed_at,
        "valid_from",
        F.when(F.col("valid_to").isNull() & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
    )
    return kept.unionByName(opened)


def replay_history(source: DataFrame, spec: HistorySpec, run_columns: tuple[str, ...] = RUN_COLUMNS) -> DataFrame:
    """The history after applying every run of ``source`` in load order: the full backfill."""
    return apply_runs(None, source, spec, run_columns)


def merge_run(history: DataFrame, batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """Apply ``batch`` as one run to ``history``; rerunning it changes nothing."""
    return apply_runs(history, batch, spec, run_columns=())


def empty_history(spark, source: DataFrame, spec: HistorySpec) -> DataFrame:
    """A history with no versions and the columns of ``spec`` typed like ``source``."""
    fields = {f.name: f.dataType for f in source.schema.fields}
    cols = [F.lit(None).cast(fields[c]).alias(c) for c in (spec.key, *spec.attributes, spec.changed_at)]
    cols += [F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")]
    return spark.range(0).select(*cols)
