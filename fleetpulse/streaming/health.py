"""Live producer health: payload defect counts per log partition, kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.messages import defect_counts, message_defects
from fleetpulse.streaming.common import apply_trigger, commit_batch, start_with_state_partitions

REFRESH_EVERY = {"processingTime": "15 seconds"}


def start_message_quality(
    messages: DataFrame,
    out_dir: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count payload defects per log partition as messages arrive.

    The per-message defect flags are stateless; their per-partition sums are
    a streaming aggregation whose state (one row per log partition) lives in
    the checkpoint. Each batch commits the full table once under `out_dir`.
    """

    def publish(counts: DataFrame, batch_id: int) -> None:
        commit_batch(counts.sparkSession, out_dir, batch_id, lambda folder: counts.write.parquet(folder), counts)

    writer = (
        defect_counts(message_defects(messages))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    return start_with_state_partitions(messages.sparkSession, apply_trigger(writer, trigger, REFRESH_EVERY), state_partitions)
