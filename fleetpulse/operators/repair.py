"""Putting a store right from the log its readings came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.messages import KEY, decode_messages, readings_from_messages
from fleetpulse.schemas import AIR_QUALITY_FIELDS, READING_FIELDS


def with_message_key(store: DataFrame, sources: DataFrame) -> DataFrame:
    """The store with the log partition and offset behind each reading, null where `sources` does not name them."""
    columns = ["seq", *KEY, *READING_FIELDS, "is_anomaly", "ingest_time"]
    return store.join(sources.select("seq", *KEY), "seq", "left").select(*columns)


def repair_readings(keyed: DataFrame, messages: DataFrame) -> DataFrame:
    """`keyed` with one reading for each message of the log.

    Of readings with the same message only the smallest `seq` stays; those
    without a message all do. Messages that no reading has are decoded and
    added without a `seq`. Repaired readings come out of a second repair as
    they are.
    """
    known = keyed.where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
    repeated = known.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_first")).where("_n > 1").drop("_n")
    kept = keyed.join(repeated, KEY, "left").where(F.col("_first").isNull() | (F.col("seq") == F.col("_first")))
    missing = messages.dropDuplicates(KEY).join(known.select(*KEY), KEY, "left_anti")
    added = readings_from_messages(missing).withColumn("seq", F.lit(None).cast("long"))
    return kept.select(*keyed.columns).unionByName(added)


def with_air_quality(store: DataFrame, sources: DataFrame, messages: DataFrame) -> DataFrame:
    """The store with the air-quality values of the messages its readings came from, null where there are none.

    Only messages with such a value take part in the joins. The stored
    columns stay as they are.
    """
    values = AIR_QUALITY_FIELDS.fieldNames()
    decoded = decode_messages(messages, schema=AIR_QUALITY_FIELDS, keep=KEY).drop("is_object")
    measured = decoded.where(F.coalesce(*(F.col(c).cast("double") for c in values)).isNotNull()).dropDuplicates(KEY)
    found = sources.select("seq", *KEY).join(measured, KEY).select("seq", *values)
    return store.join(found, "seq", "left").select(*store.columns, *values)
