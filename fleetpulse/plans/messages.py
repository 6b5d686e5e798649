"""Jobs over the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import messages as ops
from fleetpulse.plans import tables
from fleetpulse.session import fresh_dir


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log with the broker time named `ingest_time`."""
    return ops.read_envelope(tables.messages(spark, tables_dir))


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six typed reading fields of every message, event time still as text."""
    return ops.decode_readings(tables.messages(spark, tables_dir))


def decode_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six reading fields plus the air-quality keys co2_ppm, pm25 and battery_pct."""
    return ops.decode_extended(tables.messages(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's event-time text and its ISO-8601 instant, null when unreadable."""
    return ops.parse_event_time(tables.messages(spark, tables_dir))


def flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's temperature and anomaly flag (above 35 °C as 32-bit float; NaN counts)."""
    return ops.flag_anomalies(tables.messages(spark, tables_dir))


def with_arrival_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A global 1-based arrival rank over (broker time, partition, offset)."""
    return ops.with_arrival_key(tables.messages(spark, tables_dir))


def quarantine_failures(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Write undecodable messages, bytes included, to a quarantine folder; return their listing.

    The quarantine keeps the whole envelope so the messages can be inspected
    or replayed after a producer fix.
    """
    ops.undecodable_messages(messages).write.mode("errorifexists").parquet(quarantine_path)
    return ops.failure_listing(messages.sparkSession.read.parquet(quarantine_path))


def decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine undecodable messages (bytes kept) and list them with their size."""
    return quarantine_failures(tables.messages(spark, tables_dir), fresh_dir(spark, "quarantine"))


def bad_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages whose event-time text is present but not an ISO-8601 instant."""
    return ops.bad_timestamps(tables.messages(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose exact payload arrived before, pointing to the first delivery."""
    return ops.redelivered_messages(tables.messages(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets inside each log partition's offset range."""
    return ops.offset_gaps(tables.messages(spark, tables_dir))


def partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log partition's extent and the next offset a consumer should read."""
    return ops.partition_progress(tables.messages(spark, tables_dir))


def message_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition, counts of each payload defect, to watch producer health."""
    return ops.message_quality(tables.messages(spark, tables_dir))


def payload_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and JSON types that devices really send, to find what the ingest schema lacks."""
    return ops.payload_schema_report(tables.messages(spark, tables_dir))


def air_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily CO2, fine-dust and battery figures per air-quality sensor."""
    return ops.air_quality_daily(tables.messages(spark, tables_dir))


# SQL (DuckDB dialect) stating what the message jobs that need no payload decoding return.

READ_MESSAGES_SQL = "SELECT value, partition, \"offset\", timestamp AS ingest_time FROM sensor_messages"

WITH_ARRIVAL_KEY_SQL = """
SELECT partition, "offset", timestamp AS ingest_time,
       CAST(row_number() OVER (ORDER BY timestamp, partition, "offset") AS BIGINT) AS arrival_rank
FROM sensor_messages
"""

PARTITION_PROGRESS_SQL = """
SELECT partition, CAST(count(*) AS BIGINT) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") + 1 AS next_offset, min(timestamp) AS first_arrival, max(timestamp) AS last_arrival
FROM sensor_messages GROUP BY partition
"""

OFFSET_GAPS_SQL = """
SELECT partition, "offset" + 1 AS gap_start, next_offset - 1 AS gap_end, next_offset - "offset" - 1 AS missing
FROM (
  SELECT partition, "offset", lead("offset") OVER (PARTITION BY partition ORDER BY "offset") AS next_offset
  FROM (SELECT DISTINCT partition, "offset" FROM sensor_messages)
) WHERE next_offset > "offset" + 1
"""

REDELIVERED_MESSAGES_SQL = """
SELECT partition, "offset", first_partition, first_offset FROM (
  SELECT partition, "offset",
         first_value(partition) OVER w AS first_partition,
         first_value("offset") OVER w AS first_offset
  FROM sensor_messages WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY value ORDER BY timestamp, partition, "offset")
) WHERE partition <> first_partition OR "offset" <> first_offset
"""
