"""Rewriting a reading store: without copies, with what it lacks, or with further columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timeparse import utc_date
from fleetpulse.operators.repair import repair_readings, with_air_quality, with_message_key
from fleetpulse.operators.store import without_copies
from fleetpulse.plans import tables
from fleetpulse.schemas import INGEST_DATE
from fleetpulse.session import fresh_dir


def _rewritten(store: DataFrame, store_path: str) -> DataFrame:
    """`store` written to the new folder `store_path` by UTC ingest date, and read back; its source is only read.

    Rows of a date are brought together first, as each task would otherwise
    write a file for every date; dates too large for one task are split.
    """
    dated = store.withColumn(INGEST_DATE, utc_date(F.col("ingest_time")))
    dated.hint("rebalance", INGEST_DATE).write.mode("errorifexists").partitionBy(INGEST_DATE).parquet(store_path)
    return store.sparkSession.read.schema(store.schema).parquet(store_path).select(*store.columns)


def rewrite_without_copies(store: DataFrame, store_path: str) -> DataFrame:
    """Write `store` without copies of readings to the new folder `store_path`, and read it back."""
    return _rewritten(without_copies(store), store_path)


def deduplicate_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading store rewritten so that each reading counts once."""
    return rewrite_without_copies(tables.store(spark, tables_dir), fresh_dir(spark, "clean-store"))


DEDUPLICATE_STORE_SQL = """
SELECT * FROM reading_store
QUALIFY device_id IS NULL OR timestamp IS NULL OR row_number() OVER (
  PARTITION BY device_id, timestamp, temperature_celsius + 0, humidity_percent + 0, motion_detected, camera_status
  ORDER BY seq
) = 1
"""


def repair_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store rewritten with one reading for each message of the log, as after an outage of ingest."""
    keyed = with_message_key(tables.store(spark, tables_dir), tables.sources(spark, tables_dir))
    return _rewritten(repair_readings(keyed, tables.messages(spark, tables_dir)), fresh_dir(spark, "repaired-store"))


def backfill_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store rewritten with the air-quality values that its readings' messages held all along."""
    stored = (tables.store(spark, tables_dir), tables.sources(spark, tables_dir), tables.messages(spark, tables_dir))
    return _rewritten(with_air_quality(*stored), fresh_dir(spark, "extended-store"))
