"""Helpers shared by the streaming jobs: triggers and an exactly-once commit log for batch outputs.

`foreachBatch` sinks write each micro-batch into its own attempt folder,
`<root>/batch_id=N/attempt=X`, and then append one row (N, X) to a small
commit log, `<root>/_commits`. A batch already in the log is skipped when it
is replayed; readers see only committed attempts. Nothing is ever deleted or
overwritten: an attempt cut short by a failure simply stays invisible.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

COMMIT_SCHEMA = "batch_id long, attempt string, committed_at timestamp"

# Commit rows are filed in folders of this many batch ids, so checking one
# batch, or finding the one before it, lists a single folder however long
# the stream has run.
COMMITS_PER_FOLDER = 1000
_LOG_SCHEMA = COMMIT_SCHEMA + ", bucket long"


def apply_trigger(writer: DataStreamWriter, trigger: dict | None, default: dict | None = None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. {"processingTime": "5 seconds"} or {"availableNow": True}."""
    chosen = trigger if trigger is not None else default
    return writer.trigger(**chosen) if chosen else writer


def start_with_state_partitions(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None, path: str | None = None
) -> StreamingQuery:
    """Start a stateful stream with its own number of state partitions.

    A stream fixes its state partitioning from `spark.sql.shuffle.partitions`
    when it first starts (later restarts keep it, from the checkpoint). A
    view with few groups - one row per log partition, say - needs far fewer
    than a batch job; the setting is changed only while the stream starts,
    which copies the session's settings.
    """
    if not state_partitions:
        return writer.start(path) if path else writer.start()
    key = "spark.sql.shuffle.partitions"
    saved = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(key, saved)


def commit_log(root: str) -> str:
    """Folder of the commit rows of the batch outputs under `root`."""
    return f"{root}/_commits"


def attempt_folder(root: str, batch_id: int, attempt: str) -> str:
    """Folder of one write attempt of one batch."""
    return f"{root}/batch_id={batch_id}/attempt={attempt}"


def new_attempt() -> str:
    """A fresh attempt name (starts with a letter so it is read back as text)."""
    return "a" + uuid.uuid4().hex[:12]


def _bucket(batch_id: int) -> int:
    return batch_id // COMMITS_PER_FOLDER


def _commits(spark: SparkSession, commits: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(commits)
    except AnalysisException:
        return None


def has_commits(spark: SparkSession, commits: str) -> bool:
    """Whether any batch has a commit row."""
    log = _commits(spark, commits)
    return log is not None and not log.isEmpty()


def newest_batch(spark: SparkSession, commits: str) -> int | None:
    """The highest batch id that has a commit row, or None."""
    log = _commits(spark, commits)
    return log.agg(F.max("batch_id")).first()[0] if log is not None else None


def is_committed(spark: SparkSession, commits: str, batch_id: int) -> bool:
    """Whether batch `batch_id` already has a commit row (reads one folder of the log)."""
    log = _commits(spark, commits)
    if log is None:
        return False
    return not log.where((F.col("bucket") == _bucket(batch_id)) & (F.col("batch_id") == batch_id)).isEmpty()


def record_commit(spark: SparkSession, commits: str, batch_id: int, attempt: str) -> None:
    """Append the commit row of one batch attempt (an append, never a rewrite)."""
    row = [(batch_id, attempt, dt.datetime.now(dt.timezone.utc))]
    folder = f"{commits}/bucket={_bucket(batch_id)}"
    spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def read_committed(spark: SparkSession, root: str, commits: str, fmt: str = "parquet") -> DataFrame:
    """All committed batch outputs under `root`, with their `batch_id`."""
    data = spark.read.format(fmt).load(root)
    log = _commits(spark, commits)
    empty = spark.createDataFrame([], "batch_id long, attempt string")
    keys = log.select("batch_id", "attempt") if log is not None else empty
    data = data.withColumn("batch_id", F.col("batch_id").cast("long")).withColumn("attempt", F.col("attempt").cast("string"))
    return data.join(keys.dropDuplicates(["batch_id"]), ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_committed(spark: SparkSession, root: str, commits: str, schema, before: int | None = None) -> DataFrame:
    """The newest committed batch output under `root` (optionally older than batch `before`).

    Building snapshot k from snapshot k-1 (never from "the latest") keeps a
    replayed batch from counting its own rows twice. Empty when there is none.
    """
    log = _commits(spark, commits)
    newest = []
    if log is not None and before is not None:
        earlier = log.where(F.col("batch_id") < before)
        newest = _newest(earlier.where(F.col("bucket") == _bucket(max(before - 1, 0))))
        if not newest:
            newest = _newest(earlier.where(F.col("bucket") < _bucket(max(before - 1, 0))))
    elif log is not None:
        newest = _newest(log)
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(attempt_folder(root, newest[0]["batch_id"], newest[0]["attempt"]))


def _newest(log: DataFrame) -> list:
    return log.orderBy(F.col("batch_id").desc()).limit(1).collect()


def commit_batch(spark: SparkSession, root: str, batch_id: int, write, batch: DataFrame | None = None) -> bool:
    """Run `write(folder)` for a batch not committed yet, then record it. Returns False for a replay.

    A stateful stream's micro-batch must still be read in full when it is
    replayed (its state store commits only after every partition ran), so
    a replayed `batch` is drained through the no-op sink.
    """
    commits = commit_log(root)
    if is_committed(spark, commits, batch_id):
        if batch is not None:
            batch.write.format("noop").mode("append").save()
        return False
    attempt = new_attempt()
    write(attempt_folder(root, batch_id, attempt))
    record_commit(spark, commits, batch_id, attempt)
    return True
