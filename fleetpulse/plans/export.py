"""Export jobs: line protocol, JSON documents, replay messages and incremental passes."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import export as ops
from fleetpulse.operators.ranking import global_rank
from fleetpulse.plans import tables
from fleetpulse.plans.ingest import ingest_batch
from fleetpulse.session import fresh_dir
from fleetpulse.sources.tables import read_ledger, table_path


def write_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write keyed lines: a Parquet manifest first, then the text files, both from the same rows.

    The manifest fixes exactly which readings this run covers, so the text
    and anything recorded afterwards (the ledger) agree even if the store
    grows meanwhile. Returns the manifest.
    """
    spark = lines.sparkSession
    lines.write.mode("errorifexists").parquet(f"{out_dir}/manifest")
    manifest = spark.read.parquet(f"{out_dir}/manifest")
    manifest.select("line").write.mode("errorifexists").text(f"{out_dir}/lines")
    return manifest


def known_keys(spark: SparkSession, ledger_path: str, history: DataFrame | None = None) -> DataFrame:
    """Ledger keys: the writable ledger folder (absent until the first pass) plus an optional read-only history."""
    parts = []
    if history is not None:
        parts.append(history.select("seq"))
    try:
        parts.append(read_ledger(spark, ledger_path).select("seq"))
    except AnalysisException:
        pass
    if not parts:
        return spark.createDataFrame([], "seq long")
    keys = parts[0]
    for extra in parts[1:]:
        keys = keys.unionByName(extra)
    return keys


def export_pass(store: DataFrame, ledger_path: str, out_dir: str, history: DataFrame | None = None) -> DataFrame:
    """One incremental export: lines for readings not in the ledger, then record them.

    The ledger is the folder `ledger_path`, which passes append to, plus an
    optional read-only `history` of earlier exports. It is appended only
    after the lines are written; if the pass fails before that, its readings
    stay unexported and the next pass takes them. A pass with nothing to
    export writes no lines. Returns the pass's (seq, line) rows.
    """
    spark = store.sparkSession
    pending = ops.point_lines(ops.unexported_readings(store, known_keys(spark, ledger_path, history)))
    pass_dir = f"{out_dir}/pass-{uuid.uuid4().hex[:12]}"
    pending.write.mode("errorifexists").parquet(f"{pass_dir}/manifest")
    manifest = spark.read.parquet(f"{pass_dir}/manifest")
    if manifest.isEmpty():
        return manifest
    manifest.select("line").write.mode("errorifexists").text(f"{pass_dir}/lines")
    manifest.select("seq", F.current_timestamp().alias("exported_at")).write.mode("append").parquet(ledger_path)
    return manifest


def write_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every stored reading as line protocol and write it as text files; return (seq, line).

    Each line is rendered once; the returned frame is what was written.
    """
    return write_lines(ops.point_lines(tables.store(spark, tables_dir)), fresh_dir(spark, "points"))


def export_points_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental export pass: the table's ledger is the read-only history, new keys go to a fresh folder."""
    ledger_path = fresh_dir(spark, "ledger")
    store = tables.store(spark, tables_dir)
    return export_pass(store, ledger_path, fresh_dir(spark, "export"), history=tables.ledger(spark, tables_dir))


def export_ingested_pass(store: DataFrame, ledger_path: str, out_dir: str, history: DataFrame | None = None) -> DataFrame:
    """As `export_pass`, for a store and ledger keyed on the message key (partition, offset)."""
    spark, key = store.sparkSession, ["partition", "offset"]
    known = spark.createDataFrame([], "partition int, offset long") if history is None else history.select(*key)
    try:
        known = known.unionByName(spark.read.parquet(ledger_path).select(*key))
    except AnalysisException:
        pass  # no pass has written this ledger yet
    manifest = write_lines(ops.point_lines(store.join(known, key, "left_anti"), key), f"{out_dir}/pass-{uuid.uuid4().hex[:12]}")
    manifest.select(*key, F.current_timestamp().alias("exported_at")).write.mode("append").parquet(ledger_path)
    return manifest


def export_ingested_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the message log, then export each reading whose message no earlier export covers."""
    source = spark.read.parquet(table_path(tables_dir, "reading_source"))
    exported = source.join(tables.ledger(spark, tables_dir), "seq", "left_semi").select("partition", "offset")
    store = ingest_batch(spark, tables_dir)
    return export_ingested_pass(store, fresh_dir(spark, "ledger"), fresh_dir(spark, "export"), exported)


def advance_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export everything not yet exported, then return the advanced ledger's distinct keys."""
    ledger_path = fresh_dir(spark, "ledger")
    history = tables.ledger(spark, tables_dir)
    export_pass(tables.store(spark, tables_dir), ledger_path, fresh_dir(spark, "export"), history=history)
    return known_keys(spark, ledger_path, history).distinct()


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON document per reading to a folder; return (seq_text, json) read back."""
    path = fresh_dir(spark, "json")
    ops.export_json(tables.store(spark, tables_dir)).select("json").write.mode("errorifexists").text(path)
    docs = spark.read.text(path).select(F.col("value").alias("json"))
    return docs.select(F.get_json_object("json", "$.seq").alias("seq_text"), "json")


def publish_messages(
    store: DataFrame,
    log_path: str | None = None,
    partition: int = 0,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Write readings as JSON messages to a message log, in `seq` order.

    Offsets follow `seq` order from 0 (an exact distributed rank, no
    single-task window); the key is the store key as text, so a replayed
    message can be traced back. With `fmt="kafka"` the key and value go to
    the topic named in `options` (the broker assigns offsets); otherwise an
    envelope folder is written at `log_path`.
    """
    messages = ops.publish_readings(store)
    key = F.col("seq").cast("string").cast("binary").alias("key")
    if fmt == "kafka":
        messages.orderBy("seq").select(key, "value").write.format("kafka").options(**(options or {})).save()
        return
    ranked = global_rank(messages, ["seq"], "_position")
    envelope = ranked.select(
        key,
        "value",
        F.lit(partition).cast("int").alias("partition"),
        (F.col("_position") - 1).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    envelope.write.format(fmt).options(**(options or {})).mode("errorifexists").save(log_path)


def publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the store onto a message-log folder; return (seq, value) read back from the log."""
    path = fresh_dir(spark, "log")
    publish_messages(tables.store(spark, tables_dir), path)
    log = spark.read.parquet(path)
    return log.select(F.col("key").cast("string").cast("long").alias("seq"), "value")


# SQL (DuckDB dialect) stating what the line-protocol exports and the ledger hold.

_LINE_SQL = r"""
  'iot_sensors,device_id=' || regexp_replace(coalesce(device_id, 'unknown'), '([ ,=])', '\\\1', 'g') || ' ' ||
  concat_ws(',',
    CASE WHEN is_anomaly IS NOT NULL THEN 'anomaly=' || CASE WHEN is_anomaly THEN 'true' ELSE 'false' END END,
    CASE WHEN humidity_percent IS NOT NULL AND NOT isnan(humidity_percent)
         THEN 'humidity=' || CAST(humidity_percent AS VARCHAR) END,
    CASE WHEN motion_detected IS NOT NULL THEN 'motion=' || CASE WHEN motion_detected THEN 'true' ELSE 'false' END END,
    CASE WHEN temperature_celsius IS NOT NULL AND NOT isnan(temperature_celsius)
         THEN 'temperature=' || CAST(temperature_celsius AS VARCHAR) END)
  || coalesce(' ' || CAST(epoch_us(timestamp) * 1000 AS VARCHAR), '') AS line
"""

WRITE_POINTS_SQL = "SELECT seq," + _LINE_SQL + "FROM reading_store"

EXPORT_POINTS_BATCH_SQL = (
    "SELECT seq,"
    + _LINE_SQL
    + "FROM reading_store r WHERE NOT EXISTS (SELECT 1 FROM export_ledger l WHERE l.seq = r.seq)"
)

ADVANCE_LEDGER_SQL = "SELECT seq FROM export_ledger UNION SELECT seq FROM reading_store"
