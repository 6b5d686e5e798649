"""Watching ingest: messages that did not reach the store in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.messages import KEY
from fleetpulse.streaming.common import apply_trigger, start_with_state_partitions

UNDELIVERED = "partition int, offset long, arrived timestamp"


def undelivered_messages(messages: DataFrame, readings: DataFrame, minutes: int = 10, late_by_ms: int = 0) -> DataFrame:
    """Messages without a stored reading at most `minutes` before or after they arrived.

    `readings` holds the key (partition, offset) and `ingest_time` of stored
    readings. The events of one key at most `minutes` apart form a session,
    so a message is delivered if its session has a reading. A session ends
    when the newest event of either stream is over `minutes` past it: messages
    are reported even if nothing is stored any more, and only the sessions
    that are still open are remembered. Times count to the millisecond.

    Events older than the newest one by more than `late_by_ms` may be missed
    in later batches; reports wait that much longer.
    """
    arrived = messages.select(*KEY, F.col("timestamp").alias("_at"), F.col("timestamp").alias("_arrived"))
    stored = readings.select(*KEY, F.col("ingest_time").alias("_at"), F.lit(None).cast("timestamp").alias("_arrived"))
    # Exactly `minutes` before the newest event is still in time, hence one millisecond more.
    events = arrived.unionByName(stored).withWatermark("_at", f"{late_by_ms + 1} milliseconds")
    sessions = events.groupBy(*KEY, F.session_window("_at", f"{minutes} minutes")).agg(
        F.max("_arrived").alias("arrived"), F.count_if(F.col("_arrived").isNull()).alias("_readings")
    )
    return sessions.where(F.col("arrived").isNotNull() & (F.col("_readings") == 0)).select(*KEY, "arrived")


def start_delivery_check(
    messages: DataFrame, readings: DataFrame, out_dir: str, checkpoint_path: str, minutes: int = 10,
    late_by_ms: int = 0, trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each undelivered message to a Parquet folder, exactly once over restarts."""
    reports = undelivered_messages(messages, readings, minutes, late_by_ms)
    writer = reports.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    return start_with_state_partitions(messages.sparkSession, apply_trigger(writer, trigger), state_partitions, out_dir)
