"""Live dashboard views kept current as the store grows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from fleetpulse.operators.recent import newest
from fleetpulse.operators.summary import overview_from_partials
from fleetpulse.schemas import CHART_LIMIT, RECENT_LIMIT
from fleetpulse.streaming.common import (
    apply_trigger,
    commit_batch,
    commit_log,
    latest_committed,
    start_with_state_partitions,
)

REFRESH_EVERY = {"processingTime": "15 seconds"}


def device_partials(readings: DataFrame) -> DataFrame:
    """Running per-device sums; the state holds one row per device group."""
    temperature = F.col("temperature_celsius").cast("double")
    return readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count(temperature).alias("temperature_readings"),
        F.coalesce(F.sum(temperature), F.lit(0.0)).alias("temperature_sum"),
    )


def start_fleet_stats(
    readings: DataFrame,
    out_dir: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    include_devices: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Recompute the fleet overview on every refresh from checkpointed per-device state.

    The streaming aggregation keeps the per-device sums in the state store
    (restored from the checkpoint on restart) and emits them in complete
    mode; each batch rolls them up into one overview row, committed once
    under `out_dir` (see `fleetpulse.streaming.common`).
    """

    def publish(partials: DataFrame, batch_id: int) -> None:
        overview = overview_from_partials(partials, include_devices)
        commit_batch(partials.sparkSession, out_dir, batch_id, lambda folder: overview.write.parquet(folder), partials)

    writer = (
        device_partials(readings)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    return start_with_state_partitions(readings.sparkSession, apply_trigger(writer, trigger, REFRESH_EVERY), state_partitions)


def start_device_counts(
    readings: DataFrame,
    out_dir: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Per-device running totals, upserting only the devices a batch changed.

    Update mode emits just the changed groups; each batch writes a new
    version of the keyed table, built from the previous version with the
    changed devices replaced (null device id compared null-safely).
    """
    schema = device_partials_schema()

    def upsert(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            previous = latest_committed(spark, out_dir, commit_log(out_dir), schema, before=batch_id)
            kept = previous.join(changed, previous["device_id"].eqNullSafe(changed["device_id"]), "left_anti")
            table = kept.unionByName(changed)
            commit_batch(spark, out_dir, batch_id, lambda folder: table.write.parquet(folder), changed)
        finally:
            changed.unpersist()

    writer = (
        device_partials(readings)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path)
    )
    return start_with_state_partitions(readings.sparkSession, apply_trigger(writer, trigger, REFRESH_EVERY), state_partitions)


def device_partials_schema() -> StructType:
    """Schema of one row of the per-device running totals."""
    return StructType(
        [
            StructField("device_id", StringType(), True),
            StructField("readings", LongType(), True),
            StructField("anomalies", LongType(), True),
            StructField("temperature_readings", LongType(), True),
            StructField("temperature_sum", DoubleType(), True),
        ]
    )


def recent_snapshot(candidates: DataFrame, n_recent: int = RECENT_LIMIT, n_temperatures: int = CHART_LIMIT) -> DataFrame:
    """Rows among the newest `n_recent` readings or the newest `n_temperatures` temperature readings."""
    columns = [c for c in candidates.columns if c not in ("in_recent", "in_temperatures")]
    base = candidates.select(*columns)
    recent = newest(base, n_recent).select("seq", F.lit(True).alias("in_recent"))
    temperatures = newest(base.where(F.col("temperature_celsius").isNotNull()), n_temperatures).select(
        "seq", F.lit(True).alias("in_temperatures")
    )
    keys = recent.join(temperatures, "seq", "full_outer")
    return (
        base.join(keys, "seq")
        .withColumn("in_recent", F.coalesce(F.col("in_recent"), F.lit(False)))
        .withColumn("in_temperatures", F.coalesce(F.col("in_temperatures"), F.lit(False)))
    )


def _newest_of_each(rows: DataFrame, n: int) -> DataFrame:
    """The newest n rows with a temperature and the newest n without, in one pass over `rows` and one partition."""
    order = Window.partitionBy(F.col("temperature_celsius").isNull()).orderBy(F.desc("seq"))
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= n).drop("_place").coalesce(1)


def start_recent(
    readings: DataFrame,
    out_dir: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    n_recent: int = RECENT_LIMIT,
    n_temperatures: int = CHART_LIMIT,
) -> StreamingQuery:
    """Keep the newest-readings and newest-temperatures views current, one snapshot per batch.

    Snapshot k is built from snapshot k-1 plus batch k's rows, never from
    "the latest" snapshot, so replaying batch k rewrites the same rows.
    Each snapshot holds at most `n_recent + n_temperatures` rows.
    """
    snapshot_schema = StructType(
        list(readings.schema.fields)
        + [StructField("in_recent", BooleanType(), True), StructField("in_temperatures", BooleanType(), True)]
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_committed(spark, out_dir, commit_log(out_dir), snapshot_schema, before=batch_id)
        previous = previous.drop("in_recent", "in_temperatures")
        candidates = previous.unionByName(batch.select(*previous.columns))
        few = _newest_of_each(candidates, max(n_recent, n_temperatures)).persist()
        try:
            snapshot = recent_snapshot(few, n_recent, n_temperatures)
            commit_batch(spark, out_dir, batch_id, lambda folder: snapshot.write.parquet(folder), batch)
        finally:
            few.unpersist()

    writer = readings.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    return apply_trigger(writer, trigger, REFRESH_EVERY).start()
