"""Export of stored readings: time-series points, line protocol, JSON, replay messages, ledger.

The export ledger records store keys already copied to the time-series
store. Unexported readings are an anti-join of the store against it, never a
list of keys collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.formats import iso_micros_json_options, json_with_bare_non_finite, line_protocol
from fleetpulse.schemas import MEASUREMENT, READING_FIELDS, STORE_COLUMNS, UNKNOWN_DEVICE
from fleetpulse.session import checkpoint_root

# The 32-bit float keys of a reading.
FLOAT_FIELDS = ["temperature_celsius", "humidity_percent"]


def to_points(store: DataFrame, measurement: str = MEASUREMENT) -> DataFrame:
    """One time-series point per reading: one tag, up to four fields, the event time."""
    return store.select(
        F.lit(measurement).alias("measurement"),
        F.coalesce(F.col("device_id"), F.lit(UNKNOWN_DEVICE)).alias("device_id"),
        F.col("temperature_celsius").cast("double").alias("temperature"),
        F.col("humidity_percent").cast("double").alias("humidity"),
        F.col("motion_detected").alias("motion"),
        F.col("is_anomaly").alias("anomaly"),
        "seq",
        F.col("timestamp").alias("time"),
    )


def reading_line(measurement: str = MEASUREMENT):
    """The line-protocol column for a frame with stored reading columns."""
    return line_protocol(
        F.col("device_id"),
        F.col("is_anomaly"),
        F.col("humidity_percent"),
        F.col("motion_detected"),
        F.col("temperature_celsius"),
        F.col("timestamp"),
        measurement,
    )


def point_lines(readings: DataFrame, key: list[str] | None = None, measurement: str = MEASUREMENT) -> DataFrame:
    """Key columns plus one line-protocol `line` per reading."""
    key = key or ["seq"]
    return readings.select(*key, reading_line(measurement).alias("line"))


def unexported_keys(store: DataFrame, ledger: DataFrame) -> DataFrame:
    """Store keys not in the ledger: an anti-join that moves keys only."""
    known = ledger.select("seq").where(F.col("seq").isNotNull())
    return store.select("seq").join(known, "seq", "left_anti")


def unexported_readings(store: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored readings whose key is not in the ledger.

    Repeated and orphan ledger rows change nothing. When most of a large
    store is exported, joining whole readings against the ledger would
    shuffle every stored column; instead the keys alone are anti-joined,
    and the few unexported keys then pick their readings out of the store
    with a semi-join that AQE broadcasts once their real size is known.
    """
    return store.join(unexported_keys(store, ledger), "seq", "left_semi")


def advance_ledger(ledger: DataFrame, exported: DataFrame) -> DataFrame:
    """The ledger after recording `exported` keys: one row per distinct key."""
    return ledger.select("seq").unionByName(exported.select("seq")).distinct()


def ledger_orphans(ledger: DataFrame, store: DataFrame) -> DataFrame:
    """Ledger keys that match no stored reading, with how often and first when they were recorded."""
    per_key = ledger.groupBy("seq").agg(
        F.count(F.lit(1)).alias("times_recorded"),
        F.min("exported_at").alias("first_exported_at"),
    )
    return per_key.join(store.select("seq"), "seq", "left_anti")


def export_backlog(store: DataFrame, ledger: DataFrame) -> DataFrame:
    """How far the export lags: exported and unexported readings, oldest unexported arrival, orphans.

    One full outer join of the store's keys with the distinct ledger keys,
    then one global aggregate over the matched flags.
    """
    keys = ledger.select("seq").where(F.col("seq").isNotNull()).distinct().withColumn("_in_ledger", F.lit(True))
    stored = store.select("seq", "ingest_time").withColumn("_in_store", F.lit(True))
    both = stored.join(keys, "seq", "full_outer")
    in_store = F.coalesce(F.col("_in_store"), F.lit(False))
    in_ledger = F.coalesce(F.col("_in_ledger"), F.lit(False))
    return both.agg(
        F.count_if(in_store & in_ledger).alias("exported"),
        F.count_if(in_store & ~in_ledger).alias("unexported"),
        F.min(F.when(in_store & ~in_ledger, F.col("ingest_time"))).alias("oldest_unexported"),
        F.count_if(~in_store & in_ledger).alias("orphans"),
    )


def export_json(store: DataFrame) -> DataFrame:
    """Each reading as a JSON document with its key as text and microsecond UTC times.

    Null columns are left out of the document; NaN is written as a bare token.
    """
    seq_text = F.col("seq").cast("string")
    others = [c for c in STORE_COLUMNS if c != "seq"]
    document = F.to_json(F.struct(seq_text.alias("seq"), *[F.col(c) for c in others]), iso_micros_json_options())
    document = json_with_bare_non_finite(document, [F.col(c) for c in FLOAT_FIELDS], FLOAT_FIELDS)
    return store.select(seq_text.alias("seq_text"), document.alias("json"))


def publish_readings(store: DataFrame) -> DataFrame:
    """Each reading as a sparse JSON message, ready for a message log.

    Only the six wire keys are sent, each only when not null; the store key
    and the flag are not. Decoding the message gives the six fields back.
    """
    options = iso_micros_json_options()
    payload = F.to_json(F.struct(*[F.col(c) for c in READING_FIELDS]), options)
    payload = json_with_bare_non_finite(payload, [F.col(c) for c in FLOAT_FIELDS], FLOAT_FIELDS)
    return store.select("seq", payload.cast("binary").alias("value"))


def keys_in_ranges(store: DataFrame, size: int) -> DataFrame:
    """The store's `seq` and `_bucket`, the number of its range: about `size` readings each, in ascending order.

    Checkpointed, so that a repeated task finds the same ranges.
    """
    checkpoint_root(store.sparkSession)
    keys = store.select("seq").where(F.col("seq").isNotNull())
    ranges = max(1, -(-keys.count() // size))
    return keys.repartitionByRange(ranges, "seq").withColumn("_bucket", F.spark_partition_id()).checkpoint()


def export_coverage(store: DataFrame, ledger: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Longest runs of readings, in `seq` order, that are all exported or all not.

    Runs are found within ranges of about `bucket_size` readings, however far
    apart their keys are. A table of one row a range then tells which first
    runs go on from the range before, and where they began.
    """
    done = ledger.select("seq").distinct().withColumn("_done", F.lit(True))
    readings = keys_in_ranges(store, bucket_size).join(done, "seq", "left").select(
        "seq", F.col("_done").isNotNull().alias("exported"), "_bucket"
    )
    in_bucket = Window.partitionBy("_bucket").orderBy("seq")
    changes = F.coalesce(F.lag("exported").over(in_bucket) != F.col("exported"), F.lit(False))
    pieces = (
        readings.withColumn("_changes", changes).withColumn("_run", F.count_if("_changes").over(in_bucket))
        .groupBy("_bucket", "_run", "exported")
        .agg(F.min("seq").alias("_from"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("readings"))
    )
    ends = pieces.groupBy("_bucket").agg(
        F.min(F.struct("_run", "exported")).alias("_first"), F.max(F.struct("_run", "exported", "_from")).alias("_last")
    )
    in_order = Window.orderBy("_bucket")
    joins = F.coalesce(F.lag("_last").over(in_order)["exported"] == F.col("_first.exported"), F.lit(False))
    begun = F.when(~F.col("_joins") | (F.col("_last._run") > 0), F.col("_last._from"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.withColumn("_joins", joins).withColumn("_begun", begun).select(
        "_bucket", F.when(F.col("_joins"), F.last("_begun", ignorenulls=True).over(earlier)).alias("_start")
    )
    first = F.when((F.col("_run") == 0) & F.col("_start").isNotNull(), F.col("_start")).otherwise(F.col("_from"))
    return pieces.join(starts, "_bucket").groupBy(first.alias("first_seq")).agg(
        F.max("last_seq").alias("last_seq"), F.first("exported").alias("exported"), F.sum("readings").alias("readings")
    )
