"""Continuous export: new store readings -> line-protocol text, progress kept in the checkpoint."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.export import point_lines, unexported_readings
from fleetpulse.streaming.common import (
    apply_trigger,
    attempt_folder,
    commit_log,
    has_commits,
    is_committed,
    new_attempt,
    read_committed,
    record_commit,
)

POLL_EVERY = {"processingTime": "5 seconds"}


def write_line_batch(lines: DataFrame, out_dir: str, batch_id: int, key: list[str], ledger_dir: str | None = None) -> None:
    """Write one batch of lines: text for the time-series loader, a keyed manifest, then ledger rows.

    The batch counts as exported once its row is in `<out_dir>/_commits`; the
    ledger follows, so a stop before the commit leaves no reading marked as
    exported. A replayed batch that is already committed only repeats its
    ledger rows, which a stop may have kept from being written.
    """
    spark = lines.sparkSession
    commits = commit_log(out_dir)

    def record_keys(rows: DataFrame) -> None:
        if ledger_dir is not None and key == ["seq"]:
            rows.select("seq", F.current_timestamp().alias("exported_at")).write.mode("append").parquet(ledger_dir)

    if is_committed(spark, commits, batch_id):
        record_keys(read_committed(spark, f"{out_dir}/manifest", commits).where(F.col("batch_id") == batch_id))
        return
    lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if lines.isEmpty():
            return
        attempt = new_attempt()
        lines.select("line").write.text(attempt_folder(f"{out_dir}/lines", batch_id, attempt))
        lines.select(*key, "line").write.parquet(attempt_folder(f"{out_dir}/manifest", batch_id, attempt))
        record_commit(spark, commits, batch_id, attempt)
        record_keys(lines)
    finally:
        lines.unpersist()


def exported_lines(out_dir: str, spark, key: str = "seq long") -> DataFrame:
    """Every committed (key, line) row an export stream has written; none, with these columns, before the first."""
    if not has_commits(spark, commit_log(out_dir)):
        return spark.createDataFrame([], f"{key}, line string, batch_id long")
    return read_committed(spark, f"{out_dir}/manifest", commit_log(out_dir))


def start_export(
    readings: DataFrame,
    out_dir: str,
    checkpoint_path: str,
    ledger: DataFrame | None = None,
    key: list[str] | None = None,
    trigger: dict | None = None,
    ledger_dir: str | None = None,
) -> StreamingQuery:
    """Export readings as they reach the store, polling every 5 seconds by default.

    `readings` is a stream over the store. Keys already in `ledger` (a
    DataFrame of earlier exports, possibly as large as the store) are
    skipped: each micro-batch is anti-joined with only the ledger keys inside
    its own key range, a filter that reaches the ledger scan, so a small
    batch never shuffles the whole ledger. The checkpoint is the durable
    progress: after a restart the stream resumes with the first file it has
    not committed, and a replayed batch finds its commit row and writes
    nothing, so no reading is exported twice. With `ledger_dir`, exported
    keys are also appended to a ledger folder that batch export passes read.
    """
    key = key or ["seq"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pending = batch
            if ledger is not None:
                low, high = batch.agg(F.min("seq"), F.max("seq")).first()
                if low is not None:
                    known = ledger.select("seq").where(F.col("seq").between(low, high))
                    pending = unexported_readings(batch, known)
            write_line_batch(point_lines(pending, key), out_dir, batch_id, key, ledger_dir)
        finally:
            batch.unpersist()

    writer = readings.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    return apply_trigger(writer, trigger, POLL_EVERY).start()
