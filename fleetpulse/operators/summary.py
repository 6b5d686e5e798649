"""Fleet summaries over the whole store and over the newest temperature readings.

Whole-store summaries aggregate partially on the map side, so a device that
sends a third of all readings costs one partial row per task, not a hot
reducer. Device groups are exact `device_id` values; the null id is one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.rules import device_kind
from fleetpulse.operators.recent import STORE_ORDER, recent_temperatures
from fleetpulse.schemas import CHART_LIMIT, UNKNOWN_DEVICE


def _temperature() -> Column:
    return F.col("temperature_celsius").cast("double")


def _rounded_mean(total: Column, count: Column) -> Column:
    """Mean rounded to 2 decimals (halves away from zero); 0.0 when there is nothing to average."""
    return F.coalesce(F.round(total / F.nullif(count, F.lit(0)), 2), F.lit(0.0))


def total_records(store: DataFrame) -> DataFrame:
    """Number of stored readings, all-null ones included."""
    return store.agg(F.count(F.lit(1)).alias("total_records"))


def anomaly_count(store: DataFrame) -> DataFrame:
    """Number of readings whose stored flag is true."""
    return store.agg(F.count_if(F.col("is_anomaly")).alias("anomalies"))


def device_counts(store: DataFrame) -> DataFrame:
    """Readings per device group; the scalable form of the fleet list."""
    return store.groupBy("device_id").agg(F.count(F.lit(1)).alias("count"))


def avg_temperature(store: DataFrame) -> DataFrame:
    """Mean of all temperatures (widened to double) to two decimals; NaN propagates."""
    return store.agg(_rounded_mean(F.sum(_temperature()), F.count(_temperature())).alias("avg_temperature"))


def active_devices(store: DataFrame) -> DataFrame:
    """Number of device groups ever seen, the null group counting as one."""
    return store.agg(
        (F.count_distinct("device_id") + F.coalesce(F.max(F.col("device_id").isNull().cast("long")), F.lit(0))).alias(
            "active_devices"
        )
    )


def approx_active_devices(store: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null device ids.

    The sketch has a fixed size (about 2^14 registers at 1% standard error),
    whatever the fleet size, and merges across tasks; 5% is five standard
    errors. The sketch hashes deterministically, so a rerun gives the same
    estimate.
    """
    return store.agg(F.approx_count_distinct("device_id", relative_sd).cast("long").alias("approx_devices"))


def _device_partials(store: DataFrame) -> DataFrame:
    """One row per device group with the additive partial sums every overview needs."""
    return store.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count(_temperature()).alias("temperature_readings"),
        F.sum(_temperature()).alias("temperature_sum"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def overview_from_partials(partials: DataFrame, include_devices: bool = True) -> DataFrame:
    """Roll per-device partials up into the one-row fleet overview.

    The device list holds one entry per device in a single row, so it grows
    with the fleet; set `include_devices=False` for very large fleets and use
    `device_counts` instead.
    """
    aggs = [
        F.coalesce(F.sum("readings"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum("anomalies"), F.lit(0)).cast("long").alias("anomalies"),
    ]
    if include_devices:
        aggs.append(
            F.sort_array(F.collect_list(F.struct(F.col("device_id"), F.col("readings").alias("count")))).alias("devices")
        )
    aggs += [
        _rounded_mean(F.sum("temperature_sum"), F.sum("temperature_readings")).alias("avg_temperature"),
        F.count(F.lit(1)).alias("active_devices"),
    ]
    return partials.agg(*aggs)


def fleet_stats(store: DataFrame, include_devices: bool = True) -> DataFrame:
    """One-row overview: totals, anomalies, device list, mean temperature, device count.

    One scan: partial sums per device, then one global roll-up. The device
    list is sorted by device id in binary order, null first.
    """
    return overview_from_partials(_device_partials(store), include_devices)


def device_summary(store: DataFrame) -> DataFrame:
    """Per-device readings, anomalies, temperature count and mean, first and last key."""
    partials = _device_partials(store)
    return partials.select(
        "device_id",
        "readings",
        "anomalies",
        "temperature_readings",
        (F.col("temperature_sum") / F.nullif(F.col("temperature_readings"), F.lit(0))).alias("avg_temperature"),
        "first_seq",
        "last_seq",
    )


def kind_summary(store: DataFrame) -> DataFrame:
    """Readings, anomalies, distinct devices and mean temperature per device family.

    Grouped by (family, device) first - a partial aggregation - then rolled up
    per family, so the distinct-device count needs no second scan.
    """
    per_device = (
        store.withColumn("device_kind", device_kind(F.col("device_id")))
        .groupBy("device_kind", "device_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("is_anomaly")).alias("anomalies"),
            F.count(_temperature()).alias("temperature_readings"),
            F.sum(_temperature()).alias("temperature_sum"),
        )
    )
    return per_device.groupBy("device_kind").agg(
        F.sum("readings").cast("long").alias("readings"),
        F.sum("anomalies").cast("long").alias("anomalies"),
        F.count(F.lit(1)).alias("devices"),
        (F.sum("temperature_sum") / F.nullif(F.sum("temperature_readings"), F.lit(0))).alias("avg_temperature"),
    )


def busiest_devices(store: DataFrame, n: int = 10) -> DataFrame:
    """The n devices with the most readings; ties go to the smaller device id."""
    counts = store.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.col("readings").desc(), F.col("device_id").asc()).limit(n)
    ranking = Window.orderBy(F.col("readings").desc(), F.col("device_id").asc())
    return top.withColumn("position", F.row_number().over(ranking))


def _recent_rows(store: DataFrame, n: int, order: tuple[str, ...]) -> DataFrame:
    """The newest n temperature readings as one sorted array of structs (newest first).

    An array of structs keeps null timestamps as elements, which a
    `collect_list` over a bare column would drop.
    """
    rows = recent_temperatures(store, n, order).select(
        F.struct(*order).alias("_order"),
        "temperature_celsius",
        "timestamp",
        F.coalesce(F.col("device_id"), F.lit(UNKNOWN_DEVICE)).alias("device"),
        F.coalesce(F.col("is_anomaly"), F.lit(False)).alias("anomaly"),
    )
    return rows.agg(F.sort_array(F.collect_list(F.struct(*rows.columns)), asc=False).alias("_rows"))


def recent_device_counts(store: DataFrame, n: int = CHART_LIMIT) -> DataFrame:
    """Readings per device among the newest n temperature readings (null id shown as 'unknown')."""
    rows = recent_temperatures(store, n)
    device = F.coalesce(F.col("device_id"), F.lit(UNKNOWN_DEVICE))
    return rows.groupBy(device.alias("device_id")).agg(F.count(F.lit(1)).alias("count"))


def recent_anomaly_split(store: DataFrame, n: int = CHART_LIMIT) -> DataFrame:
    """Normal and anomalous counts among the newest n temperature readings."""
    rows = recent_temperatures(store, n)
    flag = F.coalesce(F.col("is_anomaly"), F.lit(False))
    return rows.agg(F.count_if(~flag).alias("normal"), F.count_if(flag).alias("anomaly"))


def recent_series(store: DataFrame, n: int = CHART_LIMIT, order: tuple[str, ...] = STORE_ORDER) -> DataFrame:
    """Aligned temperature and time lists of the newest n temperature readings."""
    rows = _recent_rows(store, n, order)
    return rows.select(
        F.transform("_rows", lambda r: r["temperature_celsius"]).alias("temperature"),
        F.transform("_rows", lambda r: r["timestamp"]).alias("timestamps"),
    )


def chart_summary(store: DataFrame, n: int = CHART_LIMIT, order: tuple[str, ...] = STORE_ORDER) -> DataFrame:
    """The dashboard chart record: series, per-device counts map and anomaly split."""
    rows = _recent_rows(store, n, order)
    devices = F.array_distinct(F.transform("_rows", lambda r: r["device"]))
    counts = F.transform(devices, lambda d: F.size(F.filter("_rows", lambda r: r["device"] == d)).cast("long"))
    anomalies = F.size(F.filter("_rows", lambda r: r["anomaly"])).cast("long")
    return rows.select(
        F.transform("_rows", lambda r: r["temperature_celsius"]).alias("temperature"),
        F.transform("_rows", lambda r: r["timestamp"]).alias("timestamps"),
        F.map_from_arrays(devices, counts).alias("devices"),
        F.struct((F.size("_rows").cast("long") - anomalies).alias("normal"), anomalies.alias("anomaly")).alias("anomalies"),
    )


def silent_devices(store: DataFrame, max_silence_seconds: float = 6 * 3600.0) -> DataFrame:
    """Devices whose newest reading arrived more than `max_silence_seconds` before the store's newest.

    Silence is measured against the newest arrival in the store, not the
    clock, so a replayed or paused store does not make every device look
    dead. Per-device partials are reduced on the map side; the store-wide
    newest arrival is a scalar subquery, computed once.
    """
    per_device = store.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.max("ingest_time").alias("last_ingest_time"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("readings"),
    )
    newest = store.select(F.max("ingest_time")).scalar()
    silence = F.unix_micros(newest) - F.unix_micros(F.col("last_ingest_time"))
    return per_device.where(silence > F.lit(int(round(max_silence_seconds * 1_000_000)))).select(
        "device_id",
        "last_seq",
        "last_ingest_time",
        "readings",
        (silence.cast("double") / F.lit(1_000_000.0)).alias("silent_seconds"),
    )


def hourly_temperature(store: DataFrame) -> DataFrame:
    """Per device and event-time hour (UTC): temperature count, mean, min, max and anomalies.

    Readings without an event time or a temperature are left out. Hours are
    epoch-aligned tumbling windows, so they do not depend on the session
    time zone; the aggregation is partial per task.
    """
    temperature = F.col("temperature_celsius").cast("double")
    rows = store.where(F.col("timestamp").isNotNull() & F.col("temperature_celsius").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / F.lit(3600)) * F.lit(3600))
    return rows.groupBy("device_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(temperature).alias("avg_temperature"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
    )


def anomaly_episodes(store: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Runs of consecutive anomalous readings per device, in store order, for sustained-fault alerts.

    The readings of a run have the same number of normal readings before
    them. A device may send a third of all readings, so that number is
    counted inside ranges of `bucket_size` store keys, and a small table of
    each range's normal readings adds those of earlier ranges. A run that
    crosses ranges comes out as one.
    """
    rows = store.where(F.col("device_id").isNotNull()).select(
        "device_id",
        "seq",
        "timestamp",
        F.col("temperature_celsius").cast("double").alias("_temperature"),
        F.coalesce(F.col("is_anomaly"), F.lit(False)).alias("_flag"),
        F.floor(F.col("seq") / F.lit(bucket_size)).alias("_bucket"),
    )
    in_bucket = Window.partitionBy("device_id", "_bucket").orderBy("seq")
    pieces = (
        rows.withColumn("_normal", F.count_if(~F.col("_flag")).over(in_bucket))
        .where(F.col("_flag"))
        .groupBy("device_id", "_bucket", "_normal")
        .agg(
            F.min("seq").alias("_start"),
            F.max("seq").alias("_end"),
            F.count(F.lit(1)).alias("_readings"),
            F.max("_temperature").alias("_hottest"),
            F.min_by("timestamp", "seq").alias("_first"),
            F.max_by("timestamp", "seq").alias("_last"),
        )
    )
    earlier = Window.partitionBy("device_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("device_id", "_bucket").agg(F.count_if(~F.col("_flag")).alias("_n")).select(
        "device_id", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    runs = pieces.join(before, ["device_id", "_bucket"]).withColumn("_run", F.col("_before") + F.col("_normal"))
    return runs.groupBy("device_id", "_run").agg(
        F.min("_start").alias("start_seq"),
        F.max("_end").alias("end_seq"),
        F.sum("_readings").alias("readings"),
        F.max("_hottest").alias("max_temperature"),
        F.min_by("_first", "_start").alias("first_time"),
        F.max_by("_last", "_end").alias("last_time"),
    ).drop("_run")


def overview_labels(overview: DataFrame) -> DataFrame:
    """Display text for the fleet overview tiles: grouped digits and a unit on the mean."""
    return overview.select(
        F.format_number(F.col("total_records"), 0).alias("total_records"),
        F.format_number(F.col("anomalies"), 0).alias("anomalies"),
        F.concat(F.format_string("%.2f", F.col("avg_temperature")), F.lit("°C")).alias("avg_temperature"),
        F.format_number(F.col("active_devices"), 0).alias("active_devices"),
    )


def reporting_gaps(store: DataFrame, min_gap_seconds: float = 6 * 3600.0) -> DataFrame:
    """Silent periods per device: consecutive readings (by event time) more than `min_gap_seconds` apart.

    Two readings in one time slot of `min_gap_seconds` are never that far
    apart, so each slot is reduced to its first and last reading, on the map
    side, and only those are compared with the device's next slot.
    """
    least = int(round(min_gap_seconds * 1_000_000))
    rows = store.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    reading = F.struct("timestamp", "seq")
    slots = rows.groupBy("device_id", F.floor(F.unix_micros("timestamp") / F.lit(max(least, 1))).alias("_slot")).agg(
        F.min(reading).alias("_first"), F.max(reading).alias("_last")
    )
    following = F.lead("_first").over(Window.partitionBy("device_id").orderBy("_slot"))
    pairs = slots.select("device_id", "_last.*", following.alias("_next")).select(
        "device_id", "timestamp", "seq", F.col("_next.timestamp").alias("_next_time"), F.col("_next.seq").alias("_next_seq")
    )
    gap = F.unix_micros("_next_time") - F.unix_micros("timestamp")
    return pairs.where(gap > F.lit(least)).select(
        "device_id",
        F.col("timestamp").alias("gap_start"),
        F.col("_next_time").alias("gap_end"),
        (gap.cast("double") / F.lit(1_000_000.0)).alias("gap_seconds"),
        F.col("seq").alias("before_seq"),
        F.col("_next_seq").alias("after_seq"),
    )
