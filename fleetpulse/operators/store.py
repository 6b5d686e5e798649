"""Operators over stored readings: filters, re-flagging and data-quality checks.

Filters on stored columns reach the Parquet scan as pushed filters, so a
store partitioned and sorted by arrival reads only what it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.rules import device_kind, rule_flag
from fleetpulse.schemas import READING_FIELDS


def with_store_key(ingested: DataFrame) -> DataFrame:
    """Readings that ingest stored under (partition, offset), plus `seq`, a single key in arrival order.

    It joins the arrival time in milliseconds (41 bits) with the log partition
    (10 bits) and the end of the offset (12 bits), so it never changes and is
    unique for up to 1024 partitions that take up to 4096 messages a
    millisecond each. All operators on stored readings work on the result.
    """
    millis = F.coalesce(F.unix_millis("ingest_time"), F.lit(0))
    seq = F.shiftleft(millis, 22) + F.shiftleft(F.col("partition").cast("long"), 12) + F.col("offset").bitwiseAND(4095)
    return ingested.withColumn("seq", seq)


def scan_readings(store: DataFrame) -> DataFrame:
    """The store unchanged (read with its declared schema by the source)."""
    return store


def only_anomalies(store: DataFrame) -> DataFrame:
    """Readings whose stored flag is true; the flag is not recomputed."""
    return store.where(F.col("is_anomaly"))


def with_metric(store: DataFrame, metric: str = "temperature_celsius") -> DataFrame:
    """Readings that carry `metric` (NaN and 0 count as present)."""
    return store.where(F.col(metric).isNotNull())


def for_device(store: DataFrame, device_id: str) -> DataFrame:
    """Readings of one device, matched exactly (case, spaces and Unicode as stored)."""
    return store.where(F.col("device_id") == F.lit(device_id))


def with_device_kind(store: DataFrame) -> DataFrame:
    """Each reading's device family: thermostat, motion or other."""
    return store.select("seq", "device_id", device_kind(F.col("device_id")).alias("device_kind"))


def flag_with_rule(store: DataFrame, rule: Column | str) -> DataFrame:
    """Re-flag every reading with a user rule; a null outcome is not an anomaly."""
    return store.select("seq", rule_flag(rule).alias("is_anomaly"))


def late_readings(store: DataFrame, max_lag_seconds: float = 3600.0) -> DataFrame:
    """Readings whose event time lags their ingest time by more than `max_lag_seconds`."""
    lag_micros = F.unix_micros("ingest_time") - F.unix_micros("timestamp")
    return store.where(
        F.col("timestamp").isNotNull() & (lag_micros > F.lit(int(round(max_lag_seconds * 1_000_000))))
    ).select(
        "seq",
        "device_id",
        "timestamp",
        "ingest_time",
        (lag_micros.cast("double") / F.lit(1_000_000.0)).alias("lag_seconds"),
    )


def repeated_readings(store: DataFrame) -> DataFrame:
    """Groups of readings with identical content under different store keys.

    Grouping compares nulls as equal; the aggregation is partial on the map
    side, so even one content repeated a huge number of times is reduced
    before the shuffle.
    """
    groups = store.groupBy(*READING_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return groups.where(F.col("copies") > 1).select("first_seq", "device_id", "timestamp", "copies", "last_seq")


def without_copies(store: DataFrame) -> DataFrame:
    """The store with only the first of equal readings, as redelivered messages leave them.

    Readings are equal when all their measures are, null and NaN included,
    for the same device and event time. Without a device or an event time
    nothing tells a copy from another reading, so those all stay. Copies meet
    on the map side first, however many one reading has.
    """
    unclear = F.col("device_id").isNull() | F.col("timestamp").isNull()
    own = [c for c in store.columns if c not in ("seq", "device_id", "timestamp", "motion_detected", "camera_status")]
    groups = store.groupBy(*READING_FIELDS, F.when(unclear, F.col("seq")).alias("_alone")).agg(
        F.min(F.struct("seq", *own)).alias("_first")
    )
    return groups.select(*(F.col("_first")[c].alias(c) if c in ("seq", *own) else F.col(c) for c in store.columns))


def reconcile_with_log(sources: DataFrame, messages: DataFrame) -> DataFrame:
    """Message keys that no stored reading has, and those that two or more have.

    `sources` names the message (partition, offset) behind each reading's
    `seq`. Both sides are counted in one grouping: a key with no reading can
    only come from the log.
    """
    logged = messages.select("partition", "offset", F.lit(None).cast("long").alias("seq"))
    keys = logged.unionByName(sources.select("partition", "offset", "seq"))
    counted = keys.groupBy("partition", "offset").agg(F.count("seq").alias("stored"), F.min("seq").alias("first_seq"))
    return counted.where(F.col("stored") != 1)
