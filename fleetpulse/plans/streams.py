"""Streaming jobs run over the table folder until it is drained.

Each job starts its stream with an `availableNow` trigger (every file that is
there now, in as many micro-batches as the source limits allow, then stop),
waits for it, and returns the sink's final contents. In production the same
`start_*` functions run with their polling triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from fleetpulse.plans import tables
from fleetpulse.plans.ingest import INGESTED_SCHEMA, read_ingested
from fleetpulse.schemas import STORE_SCHEMA
from fleetpulse.session import fresh_dir
from fleetpulse.sources.tables import message_stream, store_stream
from fleetpulse.streaming.alerts import ESCALATION
from fleetpulse.streaming.common import commit_log, latest_committed
from fleetpulse.streaming.dashboard import device_partials_schema
from fleetpulse.streaming.delivery import UNDELIVERED
from fleetpulse.streaming.export import exported_lines
from fleetpulse.streaming import (
    start_anomaly_feed,
    start_delivery_check,
    start_device_counts,
    start_export,
    start_fleet_stats,
    start_heat_escalation,
    start_ingest,
    start_message_quality,
    start_recent,
)

DRAIN = {"availableNow": True}

# One fleet overview row, as the live overview writes it.
OVERVIEW_SCHEMA = StructType(
    [
        StructField("total_records", LongType(), True),
        StructField("anomalies", LongType(), True),
        StructField(
            "devices",
            ArrayType(StructType([StructField("device_id", StringType(), True), StructField("count", LongType(), True)])),
            True,
        ),
        StructField("avg_temperature", DoubleType(), True),
        StructField("active_devices", LongType(), True),
    ]
)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_stream(spark, tables.stream_path(tables.table_path(tables_dir, tables.MESSAGES)))


def _cores(spark: SparkSession) -> int:
    """State partitions for the drained live views: one per core (their groups are devices or log partitions)."""
    return spark.sparkContext.defaultParallelism


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_stream(spark, tables.stream_path(tables.table_path(tables_dir, tables.STORE)))


def latest_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The snapshot committed by the newest batch under `root`."""
    return latest_committed(spark, root, commit_log(root), schema)


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the message log into a fresh date-partitioned store; return the store."""
    work = fresh_dir(spark, "ingest-stream")
    query = start_ingest(_messages(spark, tables_dir), f"{work}/store", f"{work}/checkpoint", trigger=DRAIN)
    query.awaitTermination()
    return read_ingested(spark, f"{work}/store")


def stream_anomaly_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream alerts for anomalous messages into a folder; return the alerts."""
    work = fresh_dir(spark, "alerts")
    query = start_anomaly_feed(_messages(spark, tables_dir), f"{work}/alerts", f"{work}/checkpoint", trigger=DRAIN)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/alerts")


def stream_heat_escalation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the store for devices that stay too warm for half an hour; return the alerts."""
    work = fresh_dir(spark, "escalations")
    query = start_heat_escalation(
        _store(spark, tables_dir), f"{work}/alerts", f"{work}/checkpoint", trigger=DRAIN, state_partitions=_cores(spark)
    )
    query.awaitTermination()
    return spark.read.schema(ESCALATION).parquet(f"{work}/alerts")


def stream_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log and the store for messages not stored within ten minutes; return them.

    The store is keyed by `seq`, so the table of sources names each reading's
    message, as it is when the stream starts. A store that ingest wrote holds
    the message key itself and needs no such table.
    """
    work = fresh_dir(spark, "delivery")
    readings = _store(spark, tables_dir).join(tables.sources(spark, tables_dir), "seq")
    query = start_delivery_check(
        _messages(spark, tables_dir), readings, f"{work}/reports", f"{work}/checkpoint", trigger=DRAIN,
        state_partitions=_cores(spark),
    )
    query.awaitTermination()
    return spark.read.schema(UNDELIVERED).parquet(f"{work}/reports")


STREAM_DELIVERY_CHECK_SQL = """
WITH present AS (
  SELECT greatest((SELECT max(timestamp) FROM sensor_messages), (SELECT max(ingest_time) FROM reading_store)) AS now
)
SELECT DISTINCT m.partition, m.offset, m.timestamp AS arrived FROM sensor_messages m, present
WHERE m.timestamp < now - INTERVAL 10 MINUTE AND NOT EXISTS (
  SELECT 1 FROM reading_source s JOIN reading_store r USING (seq)
  WHERE s.partition = m.partition AND s.offset = m.offset
    AND r.ingest_time BETWEEN m.timestamp - INTERVAL 10 MINUTE AND m.timestamp + INTERVAL 10 MINUTE
)
"""


def export_points_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the store into line protocol, skipping keys the ledger already holds; return (seq, line)."""
    work = fresh_dir(spark, "export-stream")
    query = start_export(
        _store(spark, tables_dir),
        f"{work}/out",
        f"{work}/checkpoint",
        ledger=tables.ledger(spark, tables_dir),
        trigger=DRAIN,
        ledger_dir=f"{work}/ledger",
    )
    query.awaitTermination()
    return exported_lines(f"{work}/out", spark).select("seq", "line")


def ingest_and_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain the ingest stream into the export stream through a durable store.

    The export stream reads the store through the ingest sink's commit log,
    so it sees each committed file once; a replayed ingest batch adds no file
    and so exports nothing twice.
    """
    work = fresh_dir(spark, "ingest-export")
    ingest = start_ingest(_messages(spark, tables_dir), f"{work}/store", f"{work}/ingest-checkpoint", trigger=DRAIN)
    ingest.awaitTermination()
    stored = store_stream(spark, f"{work}/store", schema=INGESTED_SCHEMA)
    export = start_export(stored, f"{work}/out", f"{work}/export-checkpoint", key=["partition", "offset"], trigger=DRAIN)
    export.awaitTermination()
    return exported_lines(f"{work}/out", spark, "partition int, offset long").select("partition", "offset", "line")


def stream_fleet_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the fleet overview current over a store stream; return the last overview."""
    work = fresh_dir(spark, "fleet-stats")
    query = start_fleet_stats(
        _store(spark, tables_dir), f"{work}/overview", f"{work}/checkpoint", trigger=DRAIN, state_partitions=_cores(spark)
    )
    query.awaitTermination()
    return latest_snapshot(spark, f"{work}/overview", OVERVIEW_SCHEMA)


def stream_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the newest-readings views current over a store stream; return the last snapshot."""
    work = fresh_dir(spark, "recent")
    query = start_recent(_store(spark, tables_dir), f"{work}/snapshots", f"{work}/checkpoint", trigger=DRAIN)
    query.awaitTermination()
    schema = StructType(
        list(STORE_SCHEMA.fields)
        + [StructField("in_recent", BooleanType(), True), StructField("in_temperatures", BooleanType(), True)]
    )
    return latest_snapshot(spark, f"{work}/snapshots", schema)


def stream_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain per-device running totals in a keyed table; return its last version."""
    work = fresh_dir(spark, "device-counts")
    query = start_device_counts(
        _store(spark, tables_dir), f"{work}/table", f"{work}/checkpoint", trigger=DRAIN, state_partitions=_cores(spark)
    )
    query.awaitTermination()
    return latest_snapshot(spark, f"{work}/table", device_partials_schema())


# Defect counts per log partition, as the live producer-health view writes them.
QUALITY_SCHEMA = StructType(
    [StructField("partition", IntegerType(), True)]
    + [
        StructField(name, LongType(), True)
        for name in ("messages", "null_values", "not_object", "no_device", "no_time", "bad_time", "bad_temperature")
    ]
)


def stream_message_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep per-partition payload defect counts current over the message stream; return the last table."""
    work = fresh_dir(spark, "message-quality")
    query = start_message_quality(
        _messages(spark, tables_dir), f"{work}/counts", f"{work}/checkpoint", trigger=DRAIN, state_partitions=_cores(spark)
    )
    query.awaitTermination()
    return latest_snapshot(spark, f"{work}/counts", QUALITY_SCHEMA)


# SQL (DuckDB dialect) stating the final state of the live store views.

STREAM_DEVICE_COUNTS_SQL = """
SELECT device_id,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomalies,
       CAST(count(temperature_celsius) AS BIGINT) AS temperature_readings,
       coalesce(sum(CAST(temperature_celsius AS DOUBLE)), 0.0) AS temperature_sum
FROM reading_store GROUP BY device_id
"""

STREAM_RECENT_SQL = """
WITH newest AS (SELECT seq FROM reading_store ORDER BY seq DESC LIMIT 100),
     temperatures AS (SELECT seq FROM reading_store WHERE temperature_celsius IS NOT NULL ORDER BY seq DESC LIMIT 30)
SELECT s.*, s.seq IN (SELECT seq FROM newest) AS in_recent, s.seq IN (SELECT seq FROM temperatures) AS in_temperatures
FROM reading_store s
WHERE s.seq IN (SELECT seq FROM newest) OR s.seq IN (SELECT seq FROM temperatures)
"""

STREAM_HEAT_ESCALATION_SQL = """
WITH readings AS (
  SELECT *, count(*) FILTER (WHERE NOT is_anomaly AND temperature_celsius IS NOT NULL)
            OVER (PARTITION BY device_id ORDER BY ingest_time, seq) AS normal
  FROM reading_store
), ends AS (
  SELECT device_id, normal - 1 AS normal, min(ingest_time) AS ended_at
  FROM readings WHERE NOT is_anomaly AND temperature_celsius IS NOT NULL GROUP BY ALL
), alarms AS (
  SELECT *, min(ingest_time) OVER (PARTITION BY device_id, normal) AS raised_at,
         row_number() OVER (PARTITION BY device_id, normal ORDER BY ingest_time, seq) AS place
  FROM readings WHERE is_anomaly
), counted AS (
  SELECT *, count(*) FILTER (WHERE ingest_time <= raised_at + INTERVAL 30 MINUTE) OVER (PARTITION BY device_id, normal) AS anomalies
  FROM alarms
)
SELECT seq, c.device_id, raised_at, temperature_celsius, anomalies
FROM counted c LEFT JOIN ends e ON c.device_id IS NOT DISTINCT FROM e.device_id AND c.normal = e.normal
WHERE place = 1 AND (ended_at IS NULL OR ended_at > raised_at + INTERVAL 30 MINUTE)
  AND raised_at + INTERVAL 30 MINUTE < (SELECT max(ingest_time) FROM reading_store)
"""
