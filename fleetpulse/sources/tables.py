"""Declared-schema readers, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schemas import ENVELOPE_SCHEMA, LEDGER_SCHEMA, SOURCE_SCHEMA, STORE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of table `name` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw message log: value, partition, offset and the broker's timestamp."""
    return spark.read.format(fmt).schema(ENVELOPE_SCHEMA).load(path)


def read_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored readings with the declared store schema (extra columns are not read)."""
    return spark.read.format(fmt).schema(STORE_SCHEMA).load(path)


def read_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The export ledger: store keys already exported, with when."""
    return spark.read.format(fmt).schema(LEDGER_SCHEMA).load(path)


def read_sources(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """For each stored reading, the key of the message it came from."""
    return spark.read.format(fmt).schema(SOURCE_SCHEMA).load(path)


def message_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The message log as a stream with the envelope columns.

    With `kafka_options` (bootstrap servers, `subscribe`, `startingOffsets`,
    `maxOffsetsPerTrigger`, ...) it reads a Kafka topic; otherwise it reads
    envelope files as they land in `path`, one task per file split.
    `min_partitions` has Kafka split its offset ranges over at least that
    many tasks.
    """
    if kafka_options is not None:
        options = dict(kafka_options)
        if min_partitions:
            options.setdefault("minPartitions", str(min_partitions))
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            F.col("value"),
            F.col("partition").cast("int"),
            F.col("offset").cast("long"),
            F.col("timestamp"),
        )
    reader = spark.readStream.format(fmt).schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def store_stream(
    spark: SparkSession,
    path: str,
    schema=STORE_SCHEMA,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files of a reading store as a stream (only committed files when a file sink wrote it)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
