"""Batch ingest into a reading store: one bounded run, append, and keyed merge."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.functions.timeparse import utc_date
from fleetpulse.operators.messages import readings_from_messages, with_ingest_time
from fleetpulse.operators.ranking import global_rank
from fleetpulse.plans import tables
from fleetpulse.schemas import INGEST_DATE, INGESTED_COLUMNS, SOURCE_SCHEMA, STORE_COLUMNS, STORE_SCHEMA
from fleetpulse.session import fresh_dir
from fleetpulse.sources.tables import read_store

KEY = ["partition", "offset"]

# A store written by the ingest jobs: readings keyed on their message.
INGESTED_SCHEMA = StructType(
    [f for f in SOURCE_SCHEMA.fields if f.name in KEY] + [f for f in STORE_SCHEMA.fields if f.name in INGESTED_COLUMNS]
)


def read_ingested(spark: SparkSession, store_path: str, with_date: bool = False) -> DataFrame:
    """A keyed store written by the ingest jobs; `with_date` adds its partition column, which newest-N views look for."""
    stored = spark.read.schema(INGESTED_SCHEMA).parquet(store_path)
    return stored.select(*INGESTED_COLUMNS, *[INGEST_DATE] * with_date)


def write_ingested(readings: DataFrame, store_path: str, mode: str = "append") -> None:
    """Write keyed readings into a store partitioned by UTC ingest date.

    No shuffle before the write: each task writes one file per ingest date
    it holds (Spark sorts each task's rows by date first), and a log read in
    arrival order holds few dates per task.
    """
    dated = readings.withColumn(INGEST_DATE, utc_date(F.col("ingest_time")))
    dated.write.mode(mode).partitionBy(INGEST_DATE).parquet(store_path)


def ingest_messages(messages: DataFrame, store_path: str) -> DataFrame:
    """Decode, type and flag a bounded message log and write it as a new store.

    The same transform the stream uses, so this equals the stream's final
    store over the same messages.
    """
    write_ingested(readings_from_messages(messages), store_path, mode="errorifexists")
    return read_ingested(messages.sparkSession, store_path)


def merge_messages(messages: DataFrame, store_path: str, store_exists: bool) -> None:
    """Insert readings whose (partition, offset) the store does not hold yet.

    Messages never change, so a key already stored has the same reading:
    merging is insert-if-absent, and repeating or overlapping runs change
    nothing. A key's ingest date comes from its message, so the anti-join
    reads only the store partitions of the dates the batch spans: their
    list (one value per day, read from the broker-time column alone) filters
    the store scan before any data is read. Assumes one writer at a time.
    """
    source = with_ingest_time(messages)
    readings = readings_from_messages(source).dropDuplicates(KEY).withColumn(INGEST_DATE, utc_date(F.col("ingest_time")))
    if store_exists:
        dates = [row[0] for row in source.select(utc_date(F.col("ingest_time")).alias("d")).distinct().collect()]
        stored = (
            messages.sparkSession.read.schema(INGESTED_SCHEMA)
            .parquet(store_path)
            .where(F.col(INGEST_DATE).isin(dates))
            .select(INGEST_DATE, *KEY)
        )
        readings = readings.join(stored, [INGEST_DATE, *KEY], "left_anti")
    readings.write.mode("append").partitionBy(INGEST_DATE).parquet(store_path)


def high_key(spark: SparkSession, store_path: str, column: str = "seq"):
    """The store's highest `column` value, answered from Parquet footer statistics.

    Reading the key column of a very large store just to continue its keys
    would scan every row; Parquet footers already hold each row group's
    maximum. Spark answers MAX from them through its v2 Parquet reader with
    aggregate pushdown, switched on in a session of its own. Files without
    statistics fall back to an ordinary column scan.
    """
    footers = spark.newSession()
    footers.conf.set("spark.sql.sources.useV1SourceList", "avro,csv,json,kafka,orc,text")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    try:
        return read_store(footers, store_path).agg(F.max(column)).first()[0]
    except Py4JJavaError as error:
        if "No min/max found" not in str(error):
            raise
        return read_store(spark, store_path).agg(F.max(column)).first()[0]


def append_messages(messages: DataFrame, store_path: str) -> None:
    """Append one reading per message to a `seq`-keyed store.

    New keys continue above the store's highest `seq`, in arrival order
    (broker time, partition, offset). Stored files are never touched, and an
    empty batch writes nothing.
    """
    spark = messages.sparkSession
    if messages.isEmpty():
        return
    top = high_key(spark, store_path)
    base = int(top) if top is not None else 0
    readings = readings_from_messages(messages)
    ranked = global_rank(readings, ["ingest_time", "partition", "offset"], "_arrival")
    rows = ranked.withColumn("seq", F.col("_arrival") + F.lit(base)).select(*STORE_COLUMNS)
    rows.write.mode("append").parquet(store_path)


def ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole message log into a fresh store; return the store."""
    return ingest_messages(tables.messages(spark, tables_dir), fresh_dir(spark, "store"))


def append_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the message log to a working copy of the reading store; return the grown store."""
    store_path = fresh_dir(spark, "store")
    tables.store(spark, tables_dir).write.parquet(store_path)
    append_messages(tables.messages(spark, tables_dir), store_path)
    return read_store(spark, store_path)


__all__ = [
    "INGESTED_SCHEMA",
    "append_messages",
    "append_readings",
    "ingest_batch",
    "ingest_messages",
    "merge_messages",
    "read_ingested",
    "write_ingested",
]
