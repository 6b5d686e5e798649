"""How a store's files are cut: by device and time, and into a live store and an archive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.plans import tables
from fleetpulse.schemas import STORE_SCHEMA
from fleetpulse.session import fresh_dir
from fleetpulse.streaming.common import (
    attempt_folder, commit_log, latest_committed, new_attempt, newest_batch, read_committed, record_commit,
)


def write_clustered(store: DataFrame, store_path: str, rows_per_file: int = 1 << 22) -> DataFrame:
    """Write `store` to the new folder `store_path` so that one device or one hour lies in few files; read it back.

    Time is cut into about as many stretches of whole hours as each stretch
    has files, all of similar size. Within a stretch, files follow each other
    by device and time. So of n files a device's history and an hour of all
    devices each take about the square root of n, and a device that sends
    much is cut by time. Readers skip the other files by the smallest and
    largest values that Parquet keeps. The old store is only read.
    """
    files = max(1, math.ceil(store.count() / rows_per_file))
    stretch_rows = rows_per_file * math.ceil(math.sqrt(files))
    hour = F.coalesce(F.floor(F.unix_micros("ingest_time") / F.lit(3_600_000_000)), F.lit(-1)).cast("long")
    # One row for each hour that the store covers, so the table stays small however many readings there are.
    hours = store.groupBy(hour.alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    stretches = hours.select("_hour", F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) / F.lit(stretch_rows)).alias("_stretch"))
    placed = store.withColumn("_hour", hour).join(F.broadcast(stretches), "_hour")
    order = ["_stretch", "device_id", "ingest_time", "seq"]
    cut = placed.repartitionByRange(files, *order).sortWithinPartitions(*order).select(*store.columns)
    cut.write.mode("errorifexists").parquet(store_path)
    return store.sparkSession.read.schema(store.schema).parquet(store_path)


def clustered_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading store rewritten for fast reads by device and by time."""
    return write_clustered(tables.store(spark, tables_dir), fresh_dir(spark, "clustered-store"))


def live_store(spark: SparkSession, root: str) -> DataFrame:
    """The readings that the last finished `archive_exported` under `root` left in the store."""
    return latest_committed(spark, f"{root}/store", commit_log(root), STORE_SCHEMA)


def archived_readings(spark: SparkSession, root: str) -> DataFrame:
    """All readings that finished runs of `archive_exported` moved to the archive under `root`."""
    if newest_batch(spark, commit_log(root)) is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    return read_committed(spark, f"{root}/archive", commit_log(root)).select(*STORE_SCHEMA.fieldNames())


def archive_exported(store: DataFrame, ledger: DataFrame, root: str, days: int = 14) -> bool:
    """Move exported readings that arrived over `days` days before the newest one from `store` to the archive.

    `store` is the present store: `live_store(spark, root)` after the first
    run, with what has been added since. A run writes the archived readings,
    then a store without what the archive now holds, both to new folders, and
    one commit row makes both count. So a run that fails earlier changes
    nothing and can be repeated. With nothing to move, no store is written,
    unless there is none yet; returns whether one was. One run at a time.
    """
    spark, commits = store.sparkSession, commit_log(root)
    newest = store.agg(F.unix_micros(F.max("ingest_time"))).first()[0]
    limit = F.timestamp_micros(F.lit((newest or 0) - days * 86_400_000_000))
    is_old = F.coalesce(F.col("ingest_time") < limit, F.lit(False))
    moving = store.where(is_old).join(ledger.select("seq"), "seq", "left_semi").select(*store.columns)
    last = newest_batch(spark, commits)
    if last is not None and moving.isEmpty():
        return False
    run, attempt = (0 if last is None else last + 1), new_attempt()
    archive, smaller = (attempt_folder(f"{root}/{part}", run, attempt) for part in ("archive", "store"))
    moving.write.parquet(archive)
    moved = spark.read.schema(store.schema).parquet(archive).select("seq")
    staying = store.where(is_old).join(moved, "seq", "left_anti").select(*store.columns)
    store.where(~is_old).unionByName(staying).write.parquet(smaller)
    record_commit(spark, commits, run, attempt)
    return True


def archive_exported_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading store and its archive after old, exported readings moved there, read back together."""
    root = fresh_dir(spark, "archived-store")
    archive_exported(tables.store(spark, tables_dir), tables.ledger(spark, tables_dir), root)
    live = live_store(spark, root).withColumn("archived", F.lit(False))
    return live.unionByName(archived_readings(spark, root).withColumn("archived", F.lit(True)))


ARCHIVE_EXPORTED_READINGS_SQL = """
SELECT *, ingest_time < (SELECT max(ingest_time) FROM reading_store) - INTERVAL 14 DAY
          AND seq IN (SELECT seq FROM export_ledger WHERE seq IS NOT NULL) AS archived
FROM reading_store
"""
