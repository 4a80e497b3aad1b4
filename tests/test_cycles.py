"""The production loop: history run by run, and going on after a stop anywhere."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ordermart.operators.history import CUSTOMER_HISTORY, merge_run, replay_history
from ordermart.plans import build, jobs
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.history_log import HistoryLog


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_every_run_leaves_the_history_that_a_merge_gives(spark, scratch):
    rng = random.Random(5)
    log, merged = HistoryLog(spark, f"{scratch}/h", CUSTOMER_HISTORY), None
    columns = ["customer_id", *CUSTOMER_HISTORY.attributes]
    schema = ", ".join(f"{c} string" for c in columns) + ", updated_at timestamp_ntz"
    after = []
    for run in range(4):
        rows = [(f"C{rng.randrange(8)}", *[rng.choice(["a", "b", None])] * 8, dt.datetime(2024, 1, rng.randrange(1, 28))) for _ in range(12)]
        batch = spark.createDataFrame(rows, schema)
        merged = replay_history(batch, CUSTOMER_HISTORY, ()) if merged is None else merge_run(merged, batch, CUSTOMER_HISTORY)
        after.append(rows_of(merged))
        log.append_run(batch, [f"load {run}"])
        merged = log.versions()
        assert rows_of(merged) == after[-1]
    log.append_run(batch, ["again"])
    assert rows_of(log.versions()) == after[-1]
    assert [rows_of(log.versions(run)) for run in (1, 2, 3, 4)] == after
    assert log.inputs() == {"load 0", "load 1", "load 2", "load 3", "again"}


def test_cycles_go_on_after_a_stop(spark, tables_dir, scratch, monkeypatch):
    expected = rows_of(jobs.ingest_and_build_cycle(spark, tables_dir, store_folder=f"{scratch}/whole"))
    stops = [(HistoryLog, "append_run", 3), (build.VersionedTable, "publish", 27)]
    for place, name, call in stops:
        calls, real = [], getattr(place, name)

        def stopping(*args, **kwargs):
            calls.append(1)
            if len(calls) == call:
                raise KeyboardInterrupt
            return real(*args, **kwargs)

        with monkeypatch.context() as stop:
            stop.setattr(place, name, stopping)
            with pytest.raises(KeyboardInterrupt):
                jobs.ingest_and_build_cycle(spark, tables_dir, store_folder=f"{scratch}/{name}{call}")
        assert rows_of(jobs.ingest_and_build_cycle(spark, tables_dir, store_folder=f"{scratch}/{name}{call}")) == expected
    # The history after the first cycle holds one candidate per customer of the files landed by then.
    log = build.WarehouseStore(spark, f"{scratch}/whole").customers
    assert log.runs() == [1, 2, 3]


def test_one_file_per_cycle_equals_the_replay(spark, tables_dir, scratch):
    staged = Warehouse.from_landed(spark, tables_dir).stg_customers
    cutoffs = [r.load_ts for r in staged.select("load_ts").distinct().orderBy("load_ts").collect()]
    found = jobs.ingest_and_build_cycle(spark, tables_dir, cutoffs, f"{scratch}/files")
    assert rows_of(found) == rows_of(replay_history(staged, CUSTOMER_HISTORY))


@pytest.mark.parametrize("job, name", [(jobs.scd2_merge_run, "customer"), (jobs.menu_item_history_run, "menu_item")])
def test_history_run_offers_each_key_once(spark, tables_dir, job, name):
    """Of all rows after the cutoff, only a key's latest can open a version."""
    key = f"{name}_id"
    staged = getattr(Warehouse.from_landed(spark, tables_dir), f"stg_{name}s").where(f"{key} is not null and updated_at is not null")
    cutoff = staged.agg(F.min("load_ts")).first()[0]
    latest = {}
    for row in staged.collect():
        part = (row.load_ts > cutoff, row[key])
        latest[part] = max(latest.get(part, row.updated_at), row.updated_at)
    expected = {(k, at) for (late, k), at in latest.items() if not late or at > latest.get((False, k), dt.datetime.min)}
    found = job(spark, tables_dir, cutoff)
    # A load of several files is one run here, as all files up to the cutoff landed at once.
    assert {(r[key], r.valid_from) for r in found.collect()} == expected
