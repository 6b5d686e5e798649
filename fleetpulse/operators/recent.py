"""Newest-N views of the store.

Recency is store order: a higher `seq` is newer, whatever the event time says,
so a late event ranks as newest. A store written by the ingest jobs has no
`seq`; pass `order=INGEST_ORDER` (arrival time, then message key) instead. `orderBy(desc).limit(n)` plans as
TakeOrderedAndProject: every task keeps only its own top n, and only those
reach the final merge, so no full sort or shuffle of the store happens.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.formats import two_decimals_with_unit
from fleetpulse.functions.timeparse import utc_clock, utc_date, utc_datetime_text
from fleetpulse.operators.store import for_device, only_anomalies, with_metric
from fleetpulse.schemas import (
    INGEST_DATE,
    ANOMALY_LIMIT,
    CHART_LIMIT,
    DEVICE_LIMIT,
    RECENT_LIMIT,
    REPORT_LIMIT,
    TREND_LIMIT,
)


# Recency orders: the store key, or, for a store keyed on its messages, arrival.
STORE_ORDER = ("seq",)
INGEST_ORDER = ("ingest_time", "partition", "offset")


def _days(store: DataFrame) -> list[str]:
    """The ingest dates that a date-partitioned store has files for, newest first; only file names are read."""
    names = (re.search(rf"/{INGEST_DATE}=(\d{{4}}-\d\d-\d\d)/", path) for path in store.inputFiles())
    return sorted({name[1] for name in names if name}, reverse=True)


def newest_days(store: DataFrame, n: int) -> DataFrame:
    """The newest days of a date-partitioned store that hold n of its rows, or all of it.

    Looks at one day first, then at twice as many each time, so history
    stays unread unless the rows asked for are that old.
    """
    days, taken = _days(store), 1
    while taken < len(days):
        recent = store.where(F.col(INGEST_DATE) >= F.lit(days[taken - 1]).cast("date"))
        if recent.limit(n).count() >= n:
            return recent
        taken *= 2
    return store


def newest(df: DataFrame, n: int, order: tuple[str, ...] | str = STORE_ORDER) -> DataFrame:
    """The n newest rows by `order` (descending, nulls last), newest first.

    A store partitioned by ingest date opens only its newest days; `order`
    must then follow the date, as both recency orders do. Otherwise a first
    scan reads only the order column and finds its n-th newest value, and the
    second skips row groups that hold nothing as new.
    """
    columns = (order,) if isinstance(order, str) else tuple(order)
    first = F.col(columns[0])
    if INGEST_DATE in df.columns:
        as_new = newest_days(df, n)
    else:
        cutoff = df.select(first.alias("_key")).orderBy(F.desc("_key")).limit(n).agg(F.min("_key")).scalar()
        as_new = df.where((first >= cutoff) | first.isNull())
    return as_new.orderBy(*[F.col(c).desc() for c in columns]).limit(n)


def arrived_since(store: DataFrame, since) -> DataFrame:
    """Readings stored at or after `since` (a timestamp or ISO text): an opt-in bound for newest-N views.

    On a store partitioned by ingest date the bound also filters the date
    column, so whole older partitions are never listed or read. It is
    opt-in because a quiet device's newest readings can be arbitrarily old.
    """
    bound = F.lit(since).cast("timestamp")
    rows = store.where(F.col("ingest_time") >= bound)
    if INGEST_DATE in store.columns:
        rows = rows.where(F.col(INGEST_DATE) >= utc_date(bound))
    return rows


def recent_readings(store: DataFrame, n: int = RECENT_LIMIT, order: tuple[str, ...] = STORE_ORDER) -> DataFrame:
    """The newest n readings of any kind, all-null ones included."""
    return newest(store, n, order)


def recent_anomalies(store: DataFrame, n: int = ANOMALY_LIMIT, order: tuple[str, ...] = STORE_ORDER) -> DataFrame:
    """The newest n readings flagged as anomalies."""
    return newest(only_anomalies(store), n, order)


def device_temperature(
    store: DataFrame, device_id: str, n: int = DEVICE_LIMIT, order: tuple[str, ...] = STORE_ORDER
) -> DataFrame:
    """The newest n temperature readings of one device."""
    return newest(with_metric(for_device(store, device_id)), n, order)


def recent_temperatures(store: DataFrame, n: int = CHART_LIMIT, order: tuple[str, ...] = STORE_ORDER) -> DataFrame:
    """The newest n temperature readings across all devices."""
    return newest(with_metric(store), n, order)


def _in_zone(ts, zone: str):
    """The instant shifted so that its UTC wall clock reads as the wall clock in `zone`."""
    return ts if zone in ("UTC", "Z", "+00:00") else F.from_utc_timestamp(ts, zone)


def temperature_trend(store: DataFrame, n: int = TREND_LIMIT, zone: str = "UTC") -> DataFrame:
    """The newest n temperature readings as a chart series with time-of-day labels (UTC by default)."""
    rows = recent_temperatures(store, n)
    label = utc_clock(_in_zone(F.col("timestamp"), zone))
    return rows.select("seq", "device_id", "temperature_celsius", label.alias("time_label"))


def recent_per_device(store: DataFrame, n: int = DEVICE_LIMIT, order: tuple[str, ...] = STORE_ORDER) -> DataFrame:
    """Every device's newest n temperature readings, with `position` 1 for the newest.

    `row_number() <= n` plans as a WindowGroupLimit before the shuffle, so a
    device that sends a third of all readings still sends at most n rows per
    task into the exchange.
    """
    window = Window.partitionBy("device_id").orderBy(*[F.col(c).desc() for c in order])
    ranked = with_metric(store).withColumn("position", F.row_number().over(window))
    return ranked.where(F.col("position") <= n)


def last_reading_per_device(store: DataFrame) -> DataFrame:
    """Each device's newest reading (all columns) plus its reading count.

    A partial `max_by` aggregation: each task reduces its rows to one per
    device before the shuffle.
    """
    columns = [c for c in store.columns]
    grouped = store.groupBy("device_id").agg(
        F.max_by(F.struct(*columns), F.col("seq")).alias("_last"),
        F.count(F.lit(1)).alias("readings"),
    )
    return grouped.select(*[F.col(f"_last.{c}").alias(c) for c in columns], "readings")


def reading_report(store: DataFrame, n: int = REPORT_LIMIT, zone: str = "UTC") -> DataFrame:
    """The newest n readings as a labelled table for people to read (times in UTC by default)."""
    rows = newest(store, n)
    return rows.select(
        "seq",
        F.coalesce(F.col("device_id"), F.lit("-")).alias("device"),
        two_decimals_with_unit(F.col("temperature_celsius"), "°C").alias("temperature"),
        two_decimals_with_unit(F.col("humidity_percent"), "%").alias("humidity"),
        F.when(F.col("motion_detected").isNull(), F.lit("-"))
        .when(F.col("motion_detected"), F.lit("Yes"))
        .otherwise(F.lit("No"))
        .alias("motion"),
        F.when(F.col("is_anomaly"), F.lit("ANOMALY")).otherwise(F.lit("Normal")).alias("status"),
        F.coalesce(utc_datetime_text(_in_zone(F.col("timestamp"), zone)), F.lit("-")).alias("time"),
    )
