"""Stored results don't keep the shuffle files of the steps before them."""

import time

from ordermart.session import stored


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.endswith(".data")}


def test_storing_frees_the_shuffle_files_of_the_step_before(spark):
    before = _shuffle_files(spark)
    stored(spark.range(1000).repartition(7, "id"), "numbers")
    first = _shuffle_files(spark) - before
    stored(spark.range(10), "more-numbers")
    waited = time.monotonic() + 10
    while (left := first & _shuffle_files(spark)) and time.monotonic() < waited:
        time.sleep(0.2)
    assert first and not left
