"""Where a job keeps its intermediate tables.

Intermediate tables, checkpoints and history versions live under the shared
folder the cluster names in ``spark.checkpoint.dir``. The setting is read
from the session; only a local session without it (a test or a laptop run)
gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, creating a private one only for local sessions."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if conf:
        if not current:
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="ordermart-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's intermediate data, unique per call."""
    return f"{checkpoint_root(spark)}/ordermart/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for results that several steps read.

    Spark deletes the shuffle files behind it when the JVM collects what refers
    to them, so it is asked to do that here.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(folder)
