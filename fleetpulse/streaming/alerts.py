"""Continuous alerts: anomalies as they arrive, and devices that stay too warm."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetpulse.operators.messages import readings_from_messages
from fleetpulse.schemas import ANOMALY_THRESHOLD_CELSIUS
from fleetpulse.streaming.common import apply_trigger, start_with_state_partitions

ALERT_COLUMNS = ["partition", "offset", "device_id", "timestamp", "temperature_celsius", "ingest_time"]


def anomaly_alerts(messages: DataFrame, threshold: float = ANOMALY_THRESHOLD_CELSIUS) -> DataFrame:
    """One alert per message whose reading is an anomaly, redelivered copies included."""
    readings = readings_from_messages(messages, threshold)
    return readings.where(F.col("is_anomaly")).select(*ALERT_COLUMNS)


def start_anomaly_feed(
    messages: DataFrame,
    alerts_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    threshold: float = ANOMALY_THRESHOLD_CELSIUS,
) -> StreamingQuery:
    """Append alerts to a Parquet folder; the sink's commit log keeps each alert exactly once."""
    writer = (
        anomaly_alerts(messages, threshold)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    return apply_trigger(writer, trigger).start(alerts_path)


ESCALATION = "seq long, device_id string, raised_at timestamp, temperature_celsius float, anomalies long"


def _escalate(after_micros: int):
    """The state machine of one device: an anomaly raises an alarm, a normal temperature ends it, time escalates it."""

    def escalate(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        alerts = []
        # The open alarm: key, time and temperature of its first anomaly, anomalies so far, whether it has escalated.
        seq, raised, temperature, anomalies, told = state.get if state.exists else (None,) * 5

        def tell() -> None:
            alerts.append((seq, key[0], raised, temperature, anomalies))

        readings = pd.concat(batches).sort_values(["at", "seq"]) if not state.hasTimedOut else None
        if readings is None:
            tell()
            told = True
        else:
            for at, own, anomaly, text in readings[["at", "seq", "is_anomaly", "temperature"]].itertuples(index=False):
                if seq is not None and not told and at > raised + after_micros:
                    tell()
                    told = True
                if anomaly and seq is None:
                    seq, raised, temperature, anomalies, told = own, at, text, 1, False
                elif anomaly and not told:
                    anomalies += 1
                elif not anomaly and text is not None:
                    seq = None
        if seq is None:
            if state.exists:
                state.remove()
        else:
            due = (raised + after_micros) // 1000
            if not told and due < state.getCurrentWatermarkMs():  # readings of other devices are past it already
                tell()
                told = True
            state.update((seq, raised, temperature, anomalies, told))
            if not told:
                state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(alerts, columns=["seq", "device_id", "raised", "temperature", "anomalies"])

    return escalate


def start_heat_escalation(
    readings: DataFrame, out_dir: str, checkpoint_path: str, after_minutes: int = 30, trigger: dict | None = None,
    late_by: str = "0 seconds", state_partitions: int | None = None,
) -> StreamingQuery:
    """Append an alert for every device that is not back to normal `after_minutes` after an anomaly.

    The state holds one open alarm a device. Alarms fall due as the newest
    arrival in the store moves on, so a device that went silent escalates
    too. Readings may reach the stream out of order by `late_by`; alarms wait
    that much longer.
    """
    rows = readings.withWatermark("ingest_time", late_by).select(
        "device_id", "seq", "ingest_time", F.unix_micros("ingest_time").alias("at"),
        F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly"),
        F.col("temperature_celsius").cast("string").alias("temperature"),  # pandas would take NaN for null
    )
    found = rows.groupBy("device_id").applyInPandasWithState(
        _escalate(after_minutes * 60_000_000),
        "seq long, device_id string, raised long, temperature string, anomalies long",
        "seq long, raised long, temperature string, anomalies long, told boolean",
        "append", GroupStateTimeout.EventTimeTimeout,
    )
    alerts = found.select(
        "seq", "device_id", F.timestamp_micros("raised").alias("raised_at"),
        F.col("temperature").cast("float").alias("temperature_celsius"), "anomalies",
    )
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    return start_with_state_partitions(readings.sparkSession, apply_trigger(writer, trigger), state_partitions, out_dir)
