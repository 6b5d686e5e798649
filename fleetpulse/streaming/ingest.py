"""Continuous ingest: message stream -> decoded, flagged readings in a durable store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.timeparse import utc_date
from fleetpulse.operators.messages import readings_from_messages
from fleetpulse.schemas import ANOMALY_THRESHOLD_CELSIUS, INGEST_DATE
from fleetpulse.streaming.common import apply_trigger


def store_rows(messages: DataFrame, threshold: float = ANOMALY_THRESHOLD_CELSIUS) -> DataFrame:
    """Readings keyed on (partition, offset) plus the UTC ingest date the store is partitioned by."""
    readings = readings_from_messages(messages, threshold)
    return readings.withColumn(INGEST_DATE, utc_date(F.col("ingest_time")))


def start_ingest(
    messages: DataFrame,
    store_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    threshold: float = ANOMALY_THRESHOLD_CELSIUS,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every message as a reading to a Parquet store partitioned by ingest date.

    The file sink's commit log makes each micro-batch land exactly once: a
    restart resumes after the last committed batch, and a replayed batch is
    recognised and skipped, so the store never loses or repeats a row. A
    batch without messages writes no files. Readers of `store_path` see only
    committed files.
    """
    writer = (
        store_rows(messages, threshold)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(INGEST_DATE)
        .option("checkpointLocation", checkpoint_path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start(store_path)


def start_ingest_to(
    messages: DataFrame,
    checkpoint_path: str,
    fmt: str,
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
    threshold: float = ANOMALY_THRESHOLD_CELSIUS,
) -> StreamingQuery:
    """Append readings to an external store through its batch connector (e.g. a document store).

    Each micro-batch is cached, skipped when empty, and appended with
    `df.write.format(fmt).options(...).mode("append")`. The checkpoint
    resumes after the last committed batch; a batch replayed after a failure
    is written again, so the sink should upsert on (partition, offset) to be
    exactly-once. Use `start_ingest` for the exactly-once file store.
    """
    settings = dict(options or {})

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                batch.write.format(fmt).options(**settings).mode("append").save()
        finally:
            batch.unpersist()

    writer = store_rows(messages, threshold).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path)
    return apply_trigger(writer, trigger).start()
