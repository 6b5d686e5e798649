"""Operators over the raw message log: decoding, typing, flagging and log health.

Each message keeps its identity, (partition, offset). Undecodable messages
and redelivered copies stay in every per-message result: the store counts
them, as the dashboard totals expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.functions.payload import (
    NUMBER_KINDS, decode_payload_columns, is_json_object, is_plain_object, number_text, parse_listed, parse_payload,
    payload_key_types,
)
from fleetpulse.functions.rules import anomaly_flag, rule_flag
from fleetpulse.functions.timeparse import parse_iso_instant, utc_date
from fleetpulse.schemas import AIR_QUALITY_FIELDS, ANOMALY_THRESHOLD_CELSIUS, INGESTED_COLUMNS, WIRE_SCHEMA
from fleetpulse.session import checkpoint_root

KEY = ["partition", "offset"]


def with_ingest_time(messages: DataFrame) -> DataFrame:
    """Rename the broker's `timestamp` to `ingest_time`, so it cannot clash with the payload's."""
    if "ingest_time" in messages.columns:
        return messages
    return messages.withColumnRenamed("timestamp", "ingest_time")


def read_envelope(messages: DataFrame) -> DataFrame:
    """The message log unchanged, with the broker time named `ingest_time`."""
    return with_ingest_time(messages).select("value", "partition", "offset", "ingest_time")


def parse_messages(messages: DataFrame, schema: StructType, keep: list[str]) -> DataFrame:
    """The columns `keep`, `_payload` (the bytes), `is_object`, and `_fields`: the parsed keys of `schema`, null unless
    the payload is an object.

    One parse settles nearly every payload. Each step is a projection of its
    own, which Spark keeps apart, as a parse is too costly to repeat; the
    closer look is taken only where the step before it asks for one.
    """
    value = F.col("_payload")
    listed = messages.select(*keep, F.col("value").alias("_payload"), parse_listed(F.col("value"), schema).alias("_listed"))
    plain = listed.select("*", is_plain_object(value, F.col("_listed")).alias("_plain"))
    told = plain.select("*", F.when(F.col("_plain"), True).otherwise(is_json_object(value)).alias("is_object"))
    fields = F.when(F.col("_plain"), F.col("_listed.w")[0]).when(F.col("is_object"), parse_payload(value, schema))
    return told.select(*keep, "_payload", "is_object", fields.alias("_fields"))


def decode_messages(messages: DataFrame, schema: StructType = WIRE_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """Decode every payload into the fields of `schema`, plus `is_object`."""
    keep = list(keep if keep is not None else ["partition", "offset", "ingest_time"])
    parsed = parse_messages(with_ingest_time(messages), schema, keep)
    return parsed.select(*keep, "is_object", *decode_payload_columns(F.col("_fields"), schema, F.col("_payload")))


def decode_readings(messages: DataFrame) -> DataFrame:
    """Six typed reading fields per message; the event time stays text here."""
    return decode_messages(messages, keep=KEY).drop("is_object")


def decode_extended(messages: DataFrame, extra: StructType = AIR_QUALITY_FIELDS) -> DataFrame:
    """The six fields plus extra keys (by default the air-quality ones)."""
    schema = StructType(list(WIRE_SCHEMA.fields) + list(extra.fields))
    return decode_messages(messages, schema=schema, keep=KEY).drop("is_object")


def _fields(*names: str) -> StructType:
    """The wire schema narrowed to `names`: parsing fewer keys is cheaper, decoding rules unchanged."""
    return StructType([f for f in WIRE_SCHEMA.fields if f.name in names])


def parse_event_time(messages: DataFrame) -> DataFrame:
    """The payload's event-time text and its ISO-8601 instant (null when unreadable)."""
    decoded = decode_messages(messages, schema=_fields("timestamp"), keep=KEY)
    return decoded.select(*KEY, F.col("timestamp").alias("timestamp_text"), parse_iso_instant(F.col("timestamp")).alias("timestamp"))


def flag_anomalies(messages: DataFrame, threshold: float = ANOMALY_THRESHOLD_CELSIUS) -> DataFrame:
    """Temperature and anomaly flag per message; any flag sent in the payload is ignored."""
    decoded = decode_messages(messages, schema=_fields("temperature_celsius"), keep=KEY)
    return decoded.select(*KEY, "temperature_celsius", anomaly_flag(F.col("temperature_celsius"), threshold).alias("is_anomaly"))


def readings_from_messages(
    messages: DataFrame,
    threshold: float = ANOMALY_THRESHOLD_CELSIUS,
    rule: Column | str | None = None,
) -> DataFrame:
    """The ingest transform: decode, parse the event time, flag.

    One reading per message, keyed on (partition, offset), with the broker
    time as `ingest_time`. `rule` replaces the temperature threshold with any
    boolean condition over the reading's columns. Works unchanged on a
    streaming DataFrame.
    """
    decoded = decode_messages(messages)
    typed = decoded.withColumn("timestamp", parse_iso_instant(F.col("timestamp")))
    flag = rule_flag(rule) if rule is not None else anomaly_flag(F.col("temperature_celsius"), threshold)
    return typed.withColumn("is_anomaly", flag).select(*INGESTED_COLUMNS)


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Envelope rows (bytes included) whose payload is not a UTF-8 JSON object."""
    source = with_ingest_time(messages)
    return source.where(~is_json_object(F.col("value"))).select("value", *KEY, "ingest_time")


def failure_listing(undecodable: DataFrame) -> DataFrame:
    """Key, arrival time and payload size of undecodable messages."""
    return undecodable.select(*KEY, "ingest_time", F.octet_length("value").cast("int").alias("value_bytes"))


def decode_failures(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a UTF-8 JSON object, for quarantine."""
    return failure_listing(undecodable_messages(messages))


def bad_timestamps(messages: DataFrame) -> DataFrame:
    """Decodable messages whose event-time key holds a value that is not an ISO-8601 instant.

    The key is read as VARIANT, so any non-null JSON value counts - a string
    as its text, anything else (an epoch number, a boolean) as its JSON text.
    """
    schema = StructType.fromDDL("device_id string, timestamp variant")
    decoded = decode_messages(messages, schema=schema, keep=[*KEY, "value"])
    stamp = F.col("timestamp")
    kind = F.schema_of_variant(stamp)
    text = (
        F.when(kind == F.lit("STRING"), F.variant_get(stamp, "$", "string"))
        .when(kind.rlike(NUMBER_KINDS), number_text(F.col("value"), "timestamp", stamp))
        .otherwise(F.to_json(stamp))
    )
    present = F.col("is_object") & stamp.isNotNull() & ~F.is_variant_null(stamp)
    return (
        decoded.select(*KEY, "device_id", present.alias("_present"), text.alias("timestamp_text"))
        .where(F.col("_present") & parse_iso_instant(F.col("timestamp_text")).isNull())
        .select(*KEY, "device_id", "timestamp_text")
    )


def message_defects(messages: DataFrame) -> DataFrame:
    """Per message: its log partition and one flag per payload defect (works on streams too).

    The keys are parsed into VARIANT values, which keep each one's JSON type
    (string, number, null, ...).
    """
    variant_schema = StructType.fromDDL("device_id variant, timestamp variant, temperature_celsius variant")
    staged = parse_messages(with_ingest_time(messages), variant_schema, ["partition"]).select(
        "partition",
        F.col("_payload").isNull().alias("null_value"),
        "is_object",
        F.col("_fields.device_id").alias("device"),
        F.col("_fields.timestamp").alias("stamp"),
        F.col("_fields.temperature_celsius").alias("temperature"),
    )

    def present(v: Column) -> Column:
        return v.isNotNull() & ~F.is_variant_null(v)

    def kind(v: Column) -> Column:
        return F.schema_of_variant(v)

    is_object = F.col("is_object")
    stamp = F.col("stamp")
    stamp_text = F.when(kind(stamp) == F.lit("STRING"), F.variant_get(stamp, "$", "string")).otherwise(F.to_json(stamp))
    numeric = kind(F.col("temperature")).rlike(NUMBER_KINDS)
    per_message = staged.select(
        "partition",
        "null_value",
        (~F.col("null_value") & ~is_object).alias("not_object"),
        (is_object & ~(present(F.col("device")) & (kind(F.col("device")) == F.lit("STRING")))).alias("no_device"),
        (is_object & ~present(stamp)).alias("no_time"),
        (is_object & present(stamp) & parse_iso_instant(stamp_text).isNull()).alias("bad_time"),
        (is_object & present(F.col("temperature")) & ~numeric).alias("bad_temperature"),
    )
    return per_message


DEFECTS = [
    ("null_value", "null_values"),
    ("not_object", "not_object"),
    ("no_device", "no_device"),
    ("no_time", "no_time"),
    ("bad_time", "bad_time"),
    ("bad_temperature", "bad_temperature"),
]


def defect_counts(defects: DataFrame) -> DataFrame:
    """Messages and defect counts per log partition, from `message_defects` rows."""
    return defects.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col(flag)).alias(name) for flag, name in DEFECTS],
    )


def message_quality(messages: DataFrame) -> DataFrame:
    """Counts of each payload defect per log partition, to watch producer health."""
    return defect_counts(message_defects(messages))


def partition_progress(messages: DataFrame) -> DataFrame:
    """Extent of each log partition: count, offset range, next offset to read, arrival range."""
    source = with_ingest_time(messages)
    return source.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") + F.lit(1)).alias("next_offset"),
        F.min("ingest_time").alias("first_arrival"),
        F.max("ingest_time").alias("last_arrival"),
    )


def offset_gaps(messages: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of missing offsets inside each partition's offset range.

    A log partition can hold a large share of all messages, so offsets are
    cut into fixed-size buckets: holes inside a bucket come from `lead` over
    that bucket alone, and holes across buckets from a small table of each
    bucket's lowest and highest offset. No task ever sees more than one
    bucket of offsets.
    """
    offsets = with_ingest_time(messages).select("partition", "offset").where(F.col("offset").isNotNull())
    bucketed = offsets.withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket_size)))
    inside = (
        bucketed.withColumn("_next", F.lead("offset").over(Window.partitionBy("partition", "_bucket").orderBy("offset")))
        .where(F.col("_next") > F.col("offset") + 1)
        .select("partition", (F.col("offset") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    extents = bucketed.groupBy("partition", "_bucket").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across = (
        extents.withColumn("_next_lo", F.lead("_lo").over(Window.partitionBy("partition").orderBy("_bucket")))
        .where(F.col("_next_lo") > F.col("_hi") + 1)
        .select("partition", (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    gaps = inside.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def redelivered_messages(messages: DataFrame, rows_per_salt: int = 1_000_000) -> DataFrame:
    """Messages whose exact payload bytes arrived before, with the first delivery's key.

    Arrival order is (broker time, partition, offset). The first delivery of
    each payload comes from a partial aggregation, so even a payload repeated
    a huge number of times is reduced on the map side. Only payloads seen
    more than once join back to the log, and that join salts hot payloads:
    a payload with n copies gets S = ceil(n / rows_per_salt) salts, each of its messages one salt from a hash of its key, and
    its first delivery one copy per salt, so no join task receives more than
    about `rows_per_salt` copies of one payload. Payloads below the bound
    keep a single salt and are not copied.

    Payloads are told apart by their SHA-256 digest and length, so no
    shuffle carries payload bytes. Both sides learn a payload's S from a
    table of the payloads with more than `rows_per_salt` copies - at most
    (log size / rows_per_salt) rows; AQE broadcasts it while small. The
    repeated payloads are checkpointed to the shared folder once, as both
    sides read them.
    """
    payload = ["_digest", "_bytes"]
    source = with_ingest_time(messages).where(F.col("value").isNotNull()).select(
        F.unhex(F.sha2("value", 256)).alias("_digest"), F.octet_length("value").alias("_bytes"), *KEY, "ingest_time"
    )
    repeated = (
        source.groupBy(*payload)
        .agg(F.min(F.struct("ingest_time", "partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*payload, F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"), "_n")
    )
    checkpoint_root(messages.sparkSession)
    repeated = repeated.checkpoint(eager=True)
    hot = repeated.where(F.col("_n") > rows_per_salt).select(
        *payload, F.ceil(F.col("_n") / F.lit(rows_per_salt)).cast("int").alias("_salts")
    )

    def with_salts(df: DataFrame) -> DataFrame:
        return df.join(hot, payload, "left").withColumn("_salts", F.coalesce(F.col("_salts"), F.lit(1)))

    salted = with_salts(source).withColumn("_salt", F.pmod(F.xxhash64("partition", "offset"), F.col("_salts")).cast("int"))
    copies = with_salts(repeated).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    joined = salted.select(*payload, "_salt", *KEY).join(
        copies.select(*payload, "_salt", "first_partition", "first_offset"), [*payload, "_salt"]
    )
    return joined.where(
        (F.col("partition") != F.col("first_partition")) | (F.col("offset") != F.col("first_offset"))
    ).select(*KEY, "first_partition", "first_offset")


def with_arrival_key(messages: DataFrame) -> DataFrame:
    """A global 1-based arrival rank over (broker time, partition, offset).

    See `fleetpulse.operators.ranking.global_rank`: a distributed sort, then
    per-partition row positions shifted by the sizes of earlier partitions.
    """
    from fleetpulse.operators.ranking import global_rank

    source = with_ingest_time(messages).select(*KEY, "ingest_time")
    return global_rank(source, ["ingest_time", "partition", "offset"], "arrival_rank").select(
        *KEY, "ingest_time", "arrival_rank"
    )


def payload_schema_report(messages: DataFrame) -> DataFrame:
    """Which top-level keys the payloads hold, with which JSON types, how often and when.

    A key sent with two types gives two rows. Each message counts once for a
    key and type, also if it repeats the key.
    """
    source = with_ingest_time(messages).where(is_json_object(F.col("value")))
    found = source.select("ingest_time", F.explode(F.array_distinct(payload_key_types(F.col("value")))).alias("_key"))
    return found.groupBy(F.col("_key.payload_key"), F.col("_key.json_type")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("ingest_time").alias("first_arrival"),
        F.max("ingest_time").alias("last_arrival"),
    )


def air_quality_daily(messages: DataFrame) -> DataFrame:
    """Daily CO2, fine-dust and battery figures per device, for messages with a CO2 or fine-dust value.

    The day is the UTC date of the event, so a late message counts for the
    day it tells of; no device or readable event time is a group of its own.
    """
    schema = StructType([*_fields("device_id", "timestamp").fields, *AIR_QUALITY_FIELDS.fields])
    decoded = decode_messages(messages, schema=schema, keep=[])
    measured = decoded.where(F.col("co2_ppm").isNotNull() | F.col("pm25").isNotNull())
    return measured.groupBy("device_id", utc_date(parse_iso_instant(F.col("timestamp"))).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("co2_ppm").alias("avg_co2_ppm"),
        F.max("co2_ppm").alias("max_co2_ppm"),
        F.avg("pm25").alias("avg_pm25"),
        F.max("pm25").alias("max_pm25"),
        F.min("battery_pct").alias("min_battery_pct"),
    )
