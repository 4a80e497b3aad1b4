"""Load-once ingestion of landed CSV files into raw tables, with a load ledger.

Each load of a raw table writes its rows to ``raw/<table>/load_id=<id>`` and
then one ledger entry per file to ``ledger/load_id=<id>``. Readers see a
load only once its ledger entries exist, so a load stopped between the two
writes stays invisible, and its files are taken by the next load.

A file already in the ledger is not loaded again, whichever job offers it: the
batch loader and the stream share the ledger. Loaders need no lock. If two of
them load a file at the same time, both commit, and the entry with the earlier
load time wins, then the smaller load id. Every reader applies that rule, so the
file's rows count once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ordermart.schemas import ENTITIES, ENTITY_BY_TABLE, EntitySpec
from ordermart.sources.csv_records import records_of
from ordermart.sources.csv_scan import read_records, tolerant_load
from ordermart.sources.landing import route_files, route_table
from ordermart.sources.store import matching_paths

LEDGER_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("file_name", StringType()),
    StructField("status", StringType()),
    StructField("row_count", LongType()),
    StructField("rejected_count", LongType()),
    StructField("last_load_time", TimestampNTZType()),
])

REJECT_SCHEMA = StructType([
    StructField("source_file_name", StringType()),
    StructField("line_number", LongType()),
    StructField("record", StringType()),
    StructField("reason", StringType()),
])

LEDGER_COLUMNS = ["table_name", "file_name", "status", "row_count", "last_load_time"]

LOADED, PARTIALLY_LOADED, LOAD_FAILED = "LOADED", "PARTIALLY_LOADED", "LOAD_FAILED"


@dataclass(frozen=True)
class RawStore:
    """Folder layout of the raw tables, their rejects and the load ledger."""

    root: str

    def raw(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def rejects(self, table: str) -> str:
        return f"{self.root}/rejects/{table}"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"


def _ledger_entries(spark: SparkSession, store: RawStore) -> DataFrame:
    """Every committed ledger entry with its ``load_id``, and its ``place`` among the loads of the same file.

    Spark writes ``_SUCCESS`` last, so a folder that has it is complete.
    """
    dirs = [path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{store.ledger}/load_id=*/_SUCCESS")]
    if dirs:
        load_id = F.regexp_extract(F.col("_metadata.file_path"), r"load_id=([^/]+)", 1)
        entries = spark.read.schema(LEDGER_SCHEMA).parquet(*dirs).withColumn("load_id", load_id)
    else:
        entries = spark.createDataFrame([], StructType(LEDGER_SCHEMA.fields + [StructField("load_id", StringType())]))
    first = Window.partitionBy("table_name", "file_name").orderBy("last_load_time", "load_id")
    return entries.withColumn("place", F.row_number().over(first))


def read_ledger(spark: SparkSession, store: RawStore) -> DataFrame:
    """The ledger entry of every loaded file, with the ``load_id`` of the load that counts."""
    return _ledger_entries(spark, store).where("place = 1").drop("place")


def _read_loads(spark: SparkSession, store: RawStore, spec: EntitySpec, folder: str, schema: StructType, only: list[str] | None = None) -> DataFrame:
    """The rows under ``folder`` that committed loads of ``spec`` wrote, each file from one load only."""
    entries = _ledger_entries(spark, store).where(F.col("table_name") == spec.table)
    loads = {r.load_id: r.beaten for r in entries.groupBy("load_id").agg(F.max("place").alias("beaten")).collect()}
    written = {path.rsplit("load_id=", 1)[1]: path for path in matching_paths(spark, f"{folder}/load_id=*")}
    paths = [written[load_id] for load_id in (loads if only is None else only) if load_id in written]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    if max(loads.values()) == 1:
        return rows
    beaten = entries.where("place > 1").select(F.col("file_name").alias("source_file_name"), F.col("load_id").alias("_load"))
    rows = rows.withColumn("_load", F.regexp_extract(F.col("_metadata.file_path"), r"load_id=([^/]+)", 1))
    return rows.join(beaten, ["source_file_name", "_load"], "left_anti").select(schema.names)


def committed_loads(spark: SparkSession, store: RawStore, spec: EntitySpec) -> list[str]:
    """The ids of all committed loads of the entity."""
    entries = _ledger_entries(spark, store).where(F.col("table_name") == spec.table)
    return sorted(r.load_id for r in entries.select("load_id").distinct().collect())


def read_raw(spark: SparkSession, store: RawStore, spec: EntitySpec, loads: list[str] | None = None) -> DataFrame:
    """The raw table: rows of committed loads only, by default of all of them."""
    typed = spark.range(0).select(*spec.typed_columns_for_schema()).schema.fields
    schema = StructType([StructField(c.name, c.dataType) for c in typed]
                        + [StructField("load_ts", TimestampNTZType()), StructField("source_file_name", StringType())])
    return _read_loads(spark, store, spec, store.raw(spec.table), schema, loads)


def read_rejects(spark: SparkSession, store: RawStore, spec: EntitySpec) -> DataFrame:
    """Quarantined records of committed loads: file, line number, text of that line and reason."""
    rows = _read_loads(spark, store, spec, store.rejects(spec.table), REJECT_SCHEMA)
    return rows.select(F.lit(spec.table).alias("table_name"), "*")


def load_files(
    spark: SparkSession,
    landing_root: str,
    store: RawStore,
    spec: EntitySpec,
    files: DataFrame,
    load_time: dt.datetime,
) -> DataFrame | None:
    """Load the given files of one entity that are not yet in the ledger.

    ``files`` has ``file_path`` (relative to the landing root) and
    ``landed_at``; rows get ``load_ts = landed_at`` of their file. Returns
    the ledger entries written, or None when nothing was pending.
    """
    done = read_ledger(spark, store).where(F.col("table_name") == spec.table).select(F.col("file_name").alias("file_path"))
    pending = files.select("file_path", "landed_at").join(done, "file_path", "left_anti").distinct()
    paths = sorted(r.file_path for r in pending.select("file_path").collect())
    if not paths:
        return None
    return _load_records(spark, store, spec, paths, read_records(spark, landing_root, paths), pending, load_time)


def _load_records(
    spark: SparkSession, store: RawStore, spec: EntitySpec, paths: list[str], records: DataFrame, files: DataFrame, load_time: dt.datetime
) -> DataFrame:
    """Convert the records of the given files and commit them with their rejects as one load."""
    arrivals = files.select(F.col("file_path").alias("source_file_name"), F.col("landed_at").cast("timestamp_ntz").alias("load_ts"))
    typed, bad = tolerant_load(records, spec)
    good = typed.join(arrivals, "source_file_name", "left").select(*spec.field_names, "load_ts", "source_file_name")
    return commit_load(spark, store, spec, paths, good, bad, load_time)


def load_file_texts(spark: SparkSession, store: RawStore, texts: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Load delivered CSV files given as whole texts, each once; return the full ledger.

    ``texts`` has ``file_path``, ``landed_at`` and ``content``. Paths select the raw
    table as in a landing folder; other files are ignored.
    """
    when = load_time or dt.datetime.now()
    routed = texts.withColumn("table_name", route_table(F.col("file_path")))
    for spec in ENTITIES:
        done = read_ledger(spark, store).where(F.col("table_name") == spec.table).select(F.col("file_name").alias("file_path"))
        pending = routed.where(F.col("table_name") == spec.table).join(done, "file_path", "left_anti")
        paths = sorted(r.file_path for r in pending.select("file_path").distinct().collect())
        if paths:
            records = records_of(pending.withColumnRenamed("file_path", "source_file_name"), F.col("content"))
            _load_records(spark, store, spec, paths, records, pending.select("file_path", "landed_at").distinct(), when)
    return read_ledger(spark, store).select(*LEDGER_COLUMNS)


def commit_load(
    spark: SparkSession,
    store: RawStore,
    spec: EntitySpec,
    paths: list[str],
    good: DataFrame,
    bad: DataFrame | None,
    load_time: dt.datetime,
) -> DataFrame:
    """Write one load: rows, rejects, then one ledger entry per file (last)."""
    load_id = uuid.uuid4().hex
    raw_dir = f"{store.raw(spec.table)}/load_id={load_id}"
    reject_dir = f"{store.rejects(spec.table)}/load_id={load_id}"
    good.write.parquet(raw_dir)
    if bad is not None:
        bad.write.parquet(reject_dir)
    loaded = spark.read.parquet(raw_dir).groupBy("source_file_name").agg(F.count(F.lit(1)).alias("_loaded"))
    entries = spark.createDataFrame([(p,) for p in paths], "file_name string").join(
        loaded.withColumnRenamed("source_file_name", "file_name"), "file_name", "left"
    )
    if bad is not None:
        rejected = spark.read.parquet(reject_dir).groupBy("source_file_name").agg(F.count(F.lit(1)).alias("_rejected"))
        entries = entries.join(rejected.withColumnRenamed("source_file_name", "file_name"), "file_name", "left")
    else:
        entries = entries.withColumn("_rejected", F.lit(0))
    entries = (
        entries.select(
            F.lit(spec.table).alias("table_name"),
            "file_name",
            F.coalesce("_loaded", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("_rejected", F.lit(0)).cast("bigint").alias("rejected_count"),
        )
        .withColumn(
            "status",
            F.when(F.col("rejected_count") == 0, F.lit(LOADED))
            .when(F.col("row_count") > 0, F.lit(PARTIALLY_LOADED))
            .otherwise(F.lit(LOAD_FAILED)),
        )
        .withColumn("last_load_time", F.lit(load_time).cast("timestamp_ntz"))
        .select(*[f.name for f in LEDGER_SCHEMA.fields])
    )
    entries.coalesce(1).write.parquet(f"{store.ledger}/load_id={load_id}")
    return spark.read.parquet(f"{store.ledger}/load_id={load_id}")


def load_landed_rows(
    spark: SparkSession,
    store: RawStore,
    spec: EntitySpec,
    landed: DataFrame,
    files: DataFrame,
    load_time: dt.datetime,
) -> DataFrame | None:
    """Load already split landed rows of the given files that are not yet in the ledger.

    The same conversion and ledger as the CSV loader, for rows that arrive
    split into text fields (``landed``: the entity's fields plus
    ``source_file_name``). ``files`` has ``file_path`` and ``landed_at``.
    """
    from ordermart.sources.landed import raw_from_landed

    done = read_ledger(spark, store).where(F.col("table_name") == spec.table).select(F.col("file_name").alias("file_path"))
    pending = files.select("file_path", "landed_at").join(done, "file_path", "left_anti").distinct()
    paths = sorted(r.file_path for r in pending.select("file_path").collect())
    if not paths:
        return None
    rows = landed.join(pending.select(F.col("file_path").alias("source_file_name")), "source_file_name", "left_semi")
    manifest = pending.select("file_path", "landed_at")
    return commit_load(spark, store, spec, paths, raw_from_landed(rows, manifest, spec), None, load_time)


def ingest_landing(
    spark: SparkSession,
    landing_root: str,
    store: RawStore,
    manifest: DataFrame,
    tables: list[str] | None = None,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Load every routed, not yet loaded file of the manifest; return the full ledger.

    ``manifest`` lists landed files (``file_path``, ``size_bytes``,
    ``landed_at``), for example from :func:`list_landing`. Files that match
    no table pattern are ignored.
    """
    when = load_time or dt.datetime.now().replace(tzinfo=None)
    routed = route_files(manifest).where(F.col("table_name").isNotNull())
    for spec in ENTITIES:
        if tables is not None and spec.table not in tables:
            continue
        load_files(spark, landing_root, store, spec, routed.where(F.col("table_name") == spec.table), when)
    return read_ledger(spark, store).select(*LEDGER_COLUMNS)


def load_history(ledger: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Ledger rows of the given raw tables, newest load first."""
    names = tables or [e.table for e in ENTITIES]
    return ledger.where(F.col("table_name").isin(*names)).select(*LEDGER_COLUMNS).orderBy(
        F.col("last_load_time").desc(), "table_name", "file_name"
    )


def ingest_backlog(manifest: DataFrame, ledger: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Per raw table: routed files not yet in the ledger, and the last load time."""
    names = tables or [e.table for e in ENTITIES]
    spark = manifest.sparkSession
    all_tables = spark.createDataFrame([(t,) for t in names], "table_name string")
    routed = route_files(manifest).where(F.col("table_name").isin(*names))
    done = ledger.select("table_name", F.col("file_name").alias("file_path"))
    pending = routed.join(done, ["table_name", "file_path"], "left_anti").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("pending_files")
    )
    last = ledger.groupBy("table_name").agg(F.max("last_load_time").alias("last_load_time"))
    return all_tables.join(pending, "table_name", "left").join(last, "table_name", "left").select(
        "table_name", F.coalesce("pending_files", F.lit(0)).cast("bigint").alias("pending_files"), "last_load_time"
    )


def entity(table: str) -> EntitySpec:
    return ENTITY_BY_TABLE[table]
