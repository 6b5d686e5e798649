"""Batch ingest into stores: new stores, appends with new keys, keyed merges, quarantine."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.messages import readings_from_messages
from fleetpulse.plans import export as export_jobs
from fleetpulse.plans import ingest as jobs
from fleetpulse.plans import messages as message_jobs
from fleetpulse.plans import tables
from fleetpulse.sources.tables import read_store


def _files(path):
    found = set()
    for root, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                full = os.path.join(root, name)
                found.add((full, os.path.getmtime(full), os.path.getsize(full)))
    return found


def test_append_keeps_stored_files_and_continues_keys_in_arrival_order(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    store_path = f"{scratch}/store"
    tables.store(spark, path).write.parquet(store_path)
    before = _files(store_path)
    top = tables.store(spark, path).agg(F.max("seq")).collect()[0][0]
    messages = tables.messages(spark, path)
    jobs.append_messages(messages, store_path)
    assert before <= _files(store_path)
    grown = read_store(spark, store_path)
    new = grown.where(F.col("seq") > top)
    assert grown.count() == tables.store(spark, path).count() + messages.count()
    assert new.count() == messages.count() == new.select("seq").distinct().count()
    stats = new.agg(F.min("seq"), F.max("seq")).collect()[0]
    assert (stats[0], stats[1]) == (top + 1, top + messages.count())
    ordered = [r["ingest_time"] for r in new.orderBy("seq").select("ingest_time").collect()]
    assert ordered == sorted(ordered)
    after = _files(store_path)
    jobs.append_messages(messages.limit(0), store_path)
    assert _files(store_path) == after


def test_ingest_batch_is_partitioned_by_ingest_date(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    store = jobs.ingest_messages(tables.messages(spark, path), f"{scratch}/store")
    assert store.count() == tables.messages(spark, path).count()
    dates = [d for d in os.listdir(f"{scratch}/store") if d.startswith("ingest_date=")]
    expected = tables.messages(spark, path).select(F.to_date("timestamp")).distinct().count()
    assert len(dates) == expected
    fill = ["temperature_celsius", "humidity_percent"]
    batch = readings_from_messages(tables.messages(spark, path))
    assert store.fillna(-1.0, fill).exceptAll(batch.fillna(-1.0, fill)).count() == 0


def test_merge_is_idempotent_under_any_split(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    messages = tables.messages(spark, path)
    store_path = f"{scratch}/store"
    halves = messages.randomSplit([0.5, 0.5], seed=7)
    jobs.merge_messages(halves[0], store_path, store_exists=False)
    jobs.merge_messages(messages, store_path, store_exists=True)
    jobs.merge_messages(halves[1], store_path, store_exists=True)
    merged = jobs.read_ingested(spark, store_path)
    keys = messages.select("partition", "offset").distinct().count()
    assert merged.count() == keys == merged.select("partition", "offset").distinct().count()


def test_quarantine_holds_the_failing_bytes(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    listing = message_jobs.quarantine_failures(tables.messages(spark, path), f"{scratch}/q")
    kept = spark.read.parquet(f"{scratch}/q")
    assert kept.count() == listing.count() > 0
    assert set(kept.columns) >= {"value", "partition", "offset", "ingest_time"}


def test_publish_writes_the_log_in_seq_order(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    export_jobs.publish_messages(tables.store(spark, path), f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    rows = log.select(F.col("key").cast("string").cast("long").alias("seq"), "offset").orderBy("offset").collect()
    seqs = [r["seq"] for r in rows]
    assert seqs == sorted(seqs) and [r["offset"] for r in rows] == list(range(len(rows)))
    first_file = sorted(f for f in os.listdir(f"{scratch}/log") if f.endswith(".parquet"))[0]
    head = spark.read.parquet(f"{scratch}/log/{first_file}").agg(F.min("offset")).collect()[0][0]
    assert head == 0


def test_newest_views_on_an_ingested_store(spark, data_dir, scratch):
    from fleetpulse.operators.recent import INGEST_ORDER, recent_per_device, recent_readings

    path = f"{data_dir}/sf0.001"
    store = jobs.ingest_messages(tables.messages(spark, path), f"{scratch}/store")
    rows = recent_readings(store, 10, order=INGEST_ORDER).collect()
    keys = [(r["ingest_time"], r["partition"], r["offset"]) for r in rows]
    assert keys == sorted(keys, reverse=True) and len(rows) == 10
    newest_key = store.orderBy(*[F.col(c).desc() for c in INGEST_ORDER]).first()
    assert (rows[0]["partition"], rows[0]["offset"]) == (newest_key["partition"], newest_key["offset"])
    per_device = recent_per_device(store, 3, order=INGEST_ORDER)
    assert per_device.groupBy("device_id").count().agg(F.max("count")).collect()[0][0] <= 3


def test_arrival_bound_prunes_date_partitions(spark, data_dir, scratch):
    from fleetpulse.operators.recent import INGEST_ORDER, arrived_since, recent_readings

    path = f"{data_dir}/sf0.001"
    jobs.ingest_messages(tables.messages(spark, path), f"{scratch}/store")
    store = spark.read.parquet(f"{scratch}/store")
    bounded = recent_readings(arrived_since(store, "2025-03-20 00:00:00"), 10, order=INGEST_ORDER)
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
    rows = bounded.collect()
    assert rows and all(r["ingest_time"].isoformat() >= "2025-03-20" for r in rows)
    unbounded = recent_readings(store, 10, order=INGEST_ORDER).collect()
    assert [r["offset"] for r in rows] == [r["offset"] for r in unbounded]


def test_high_key_with_and_without_statistics(spark, scratch):
    for name, rows, expected in (("some", "id", 4), ("nulls", "CAST(NULL AS LONG)", None)):
        spark.range(5).selectExpr(f"{rows} AS seq").write.parquet(f"{scratch}/{name}")
        assert jobs.high_key(spark, f"{scratch}/{name}") == expected
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.high_key(spark, f"{scratch}/absent")
