"""Type-2 history rules on a made-up customer feed, and properties of the result."""

import datetime as dt

from pyspark.sql import functions as F

from ordermart.operators.history import CUSTOMER_HISTORY, apply_runs, merge_run, replay_history

SCHEMA = (
    "customer_id string, first_name string, last_name string, email string, phone string, loyalty_tier string, "
    "city string, state string, country string, updated_at timestamp_ntz, load_ts timestamp_ntz, source_file_name string"
)


def _row(cid, tier, at, run, email="a@x.test"):
    t = dt.datetime.fromisoformat(at)
    load = dt.datetime(2024, 2, run)
    return (cid, "Ann", "Lee", email, "555", tier, "Pune", "MH", "IN", t, load, f"run{run}/c.csv")


FEED = [
    _row("C1", "SILVER", "2024-01-01 09:00:00", 1),
    _row("C2", "GOLD", "2024-01-10 00:00:00", 1),
    _row("C1", "GOLD", "2024-01-15 13:30:00", 2),
    _row("C2", "BRONZE", "2024-01-05 00:00:00", 2),     # earlier than the open version: ignored
    _row("C2", "PLATINUM", "2024-01-10 00:00:00", 2),   # same time, new tier: ignored
    _row("C1", "PLATINUM", "2024-01-15 18:00:00", 3),
    _row("C1", "PLATINUM", "2024-01-15 18:00:00", 3),   # exact duplicate line
    _row("C3", "GOLD", "2024-01-20 00:00:00", 3, email=None),
    _row("C3", "SILVER", "2024-01-20 00:00:00", 3),     # tie in one run: greatest attributes win
    _row(None, "GOLD", "2024-01-20 00:00:00", 3),       # no key: left out
    (("C4", "Bo", "Ng", None, None, "GOLD", "X", "Y", "Z", None, dt.datetime(2024, 2, 3), "run3/c.csv")),  # no time
]


def test_replay_rules(spark):
    feed = spark.createDataFrame(FEED, SCHEMA)
    h = {(r.customer_id, r.valid_from): r for r in replay_history(feed, CUSTOMER_HISTORY).collect()}
    assert sorted((k[0], str(k[1])) for k in h) == [
        ("C1", "2024-01-01 09:00:00"), ("C1", "2024-01-15 13:30:00"), ("C1", "2024-01-15 18:00:00"),
        ("C2", "2024-01-10 00:00:00"), ("C3", "2024-01-20 00:00:00"),
    ]
    assert h[("C1", dt.datetime(2024, 1, 1, 9))].valid_to == dt.datetime(2024, 1, 15, 13, 30)
    assert h[("C1", dt.datetime(2024, 1, 15, 18))].valid_to is None
    assert h[("C2", dt.datetime(2024, 1, 10))].loyalty_tier == "GOLD"
    assert h[("C3", dt.datetime(2024, 1, 20))].loyalty_tier == "SILVER"


def test_incremental_runs_equal_replay_and_rerun_is_idempotent(spark):
    feed = spark.createDataFrame(FEED, SCHEMA)
    history = None
    for run in (1, 2, 3):
        batch = feed.where(F.col("source_file_name") == f"run{run}/c.csv")
        history = apply_runs(history, batch, CUSTOMER_HISTORY, run_columns=())
        history = spark.createDataFrame(history.collect(), history.schema)
    replayed = replay_history(feed, CUSTOMER_HISTORY)
    assert history.exceptAll(replayed).isEmpty() and replayed.exceptAll(history).isEmpty()
    again = merge_run(history, feed.where(F.col("source_file_name") == "run3/c.csv"), CUSTOMER_HISTORY)
    assert again.exceptAll(history).isEmpty() and history.exceptAll(again).isEmpty()


def test_one_open_version_and_no_overlap(spark):
    feed = spark.createDataFrame(FEED, SCHEMA)
    h = replay_history(feed, CUSTOMER_HISTORY)
    assert h.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).alias("open")).where("open != 1").isEmpty()
    assert h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).isEmpty()
