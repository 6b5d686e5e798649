"""The dashboard and the export on a store that ingest wrote."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetpulse.operators.recent import INGEST_ORDER, reading_report, recent_anomalies, recent_readings
from fleetpulse.operators.store import late_readings, repeated_readings, with_store_key
from fleetpulse.operators.summary import device_summary, recent_device_counts
from fleetpulse.plans.dashboard import dashboard_from_log, refresh
from fleetpulse.plans.export import export_ingested_batch, export_ingested_pass, export_pass
from fleetpulse.plans.ingest import ingest_batch, read_ingested, write_ingested
from fleetpulse.streaming.export import exported_lines, start_export
from fleetpulse.plans import tables
from fleetpulse.sources.tables import store_stream


def test_store_key_is_unique_and_follows_arrival(spark, data_dir):
    store = with_store_key(ingest_batch(spark, f"{data_dir}/sf0.001"))
    rows = store.orderBy("seq").select("ingest_time", "partition", "offset", "seq").collect()
    assert len({r["seq"] for r in rows}) == len(rows)
    assert [tuple(r)[:3] for r in rows] == sorted(tuple(r)[:3] for r in rows)


def test_store_operators_work_on_an_ingested_store(spark, data_dir, scratch):
    store = with_store_key(ingest_batch(spark, f"{data_dir}/sf0.001"))
    for operator in (late_readings, repeated_readings, reading_report, device_summary, recent_device_counts):
        operator(store).collect()
    assert refresh(store, f"{scratch}/refresh").first()["total_records"] == store.count()
    assert export_pass(store, f"{scratch}/ledger", f"{scratch}/out").count() == store.count()
    assert export_pass(store, f"{scratch}/ledger", f"{scratch}/out").count() == 0


def test_dashboard_from_log_counts_the_log(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    row = dashboard_from_log(spark, path).first()
    store = ingest_batch(spark, path)
    assert row["total_records"] == store.count()
    assert row["anomalies"] == store.where("is_anomaly").count()
    newest = store.where("temperature_celsius is not null").orderBy(F.desc("ingest_time"), F.desc("partition"), F.desc("offset"))
    assert row["timestamps"] == [r["timestamp"] for r in newest.limit(30).collect()]
    assert sum(row["devices"].values()) == row["recent_normal"] + row["recent_anomalies"] == 30


def test_ingested_export_skips_what_was_exported(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    lines = export_ingested_batch(spark, path)
    seqs = tables.ledger(spark, path).select("seq").distinct()
    done = spark.read.parquet(f"{path}/reading_source.parquet").join(seqs, "seq").select("partition", "offset").distinct()
    messages = tables.messages(spark, path)
    assert lines.count() == messages.join(done, ["partition", "offset"], "left_anti").count() > 0
    store = ingest_batch(spark, path)
    export_ingested_pass(store, f"{scratch}/ledger", f"{scratch}/out")
    assert export_ingested_pass(store, f"{scratch}/ledger", f"{scratch}/out").count() == 0


def test_export_stream_with_nothing_to_export(spark, data_dir, scratch):
    store = tables.store(spark, f"{data_dir}/sf0.001")
    store.write.parquet(f"{scratch}/store")
    query = start_export(
        store_stream(spark, f"{scratch}/store"), f"{scratch}/out", f"{scratch}/c", ledger=store.select("seq"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    lines = exported_lines(f"{scratch}/out", spark)
    assert lines.columns == ["seq", "line", "batch_id"] and lines.count() == 0


def test_log_dashboard_orders_messages_of_one_millisecond(spark, scratch):
    """Made-up messages of one instant, with offsets on both sides of 4096 and a second log partition."""
    keys = [(0, 4090 + i) for i in range(12)] + [(1, 8190 + i) for i in range(22)]
    rows = [(f'{{"temperature_celsius":{i}}}'.encode(), p, o) for i, (p, o) in enumerate(keys)]
    messages = spark.createDataFrame(rows[::-1], "value binary, partition int, offset long")
    messages.withColumn("timestamp", F.timestamp_seconds(F.lit(1_740_787_200))).write.parquet(f"{scratch}/sensor_messages.parquet")
    assert dashboard_from_log(spark, scratch).first()["temperature"] == [float(i) for i in range(33, 3, -1)]


def test_newest_rows_open_only_the_newest_days(spark, scratch):
    days = spark.range(40_000).select(
        F.timestamp_seconds(F.lit(1_740_787_200) + F.col("id") * 60).alias("ingest_time"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), (F.col("id") % 10_000 == 5).alias("is_anomaly"),
    )
    write_ingested(days.repartition(3), f"{scratch}/store")
    store = read_ingested(spark, f"{scratch}/store", with_date=True)
    wanted = recent_readings(store, 100, INGEST_ORDER)
    assert [r["offset"] for r in wanted.collect()] == [39_999 - i for i in range(100)]
    text = wanted._jdf.queryExecution().executedPlan().toString()
    assert "(ingest_date" in text and ">= 2025-03-28)]" in text  # the last of 28 days
    older = recent_anomalies(store, 1, INGEST_ORDER)
    assert [r["offset"] for r in older.collect()] == [30_005]
    assert ">= 2025-03-21)]" in older._jdf.queryExecution().executedPlan().toString()
    everything = recent_anomalies(store, 50, INGEST_ORDER).collect()
    assert [r["offset"] for r in everything] == [30_005, 20_005, 10_005, 5]
