"""Overlapping episodes, late deliveries, the clustered store and the archive."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.overlaps import heat_episodes, overlapping_episodes
from fleetpulse.plans import layout, tables
from fleetpulse.plans.layout import archive_exported, archived_readings, live_store, write_clustered
from fleetpulse.sources.tables import message_stream, store_stream
from fleetpulse.streaming.delivery import UNDELIVERED, start_delivery_check
from tests.helpers import  spark_rows
START = dt.datetime(2025, 3, 1, 23, 59, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("step", [dt.timedelta(microseconds=1), dt.timedelta(seconds=40), dt.timedelta(hours=5)])
def test_overlaps_equal_a_comparison_of_all_pairs(spark, step):
    rng = random.Random(4)
    rows = [
        (i, rng.choice(["a", "b", "c", "d", None]), START + step * rng.randrange(60), 40.0, rng.random() < 0.7)
        for i in range(150)
    ]
    store = spark.createDataFrame(rows, "seq long, device_id string, timestamp timestamp, temperature_celsius float, is_anomaly boolean")
    runs, last = [], {}
    for seq, device, at, _, hot in sorted(rows, key=lambda r: (r[2], r[0])):
        if not hot:
            last.pop(device, None)
        elif device in last:
            last[device][3] = at
        else:
            last[device] = [seq, device, at, at]
            runs.append(last[device])
    want = {r[0]: len({o[1] for o in runs if o[1] != r[1] and o[2] <= r[3] and o[3] >= r[2]}) for r in runs}
    assert {r["seq"]: r["other_devices"] for r in overlapping_episodes(store).collect()} == want
    assert heat_episodes(store).count() == len(runs)
    assert overlapping_episodes(store.limit(0)).count() == 0


def test_one_device_or_one_hour_lies_in_few_files(spark, data_dir, scratch):
    store = tables.store(spark, f"{data_dir}/sf0.1")
    done = write_clustered(store, f"{scratch}/store", rows_per_file=1500).withColumn("_file", F.input_file_name())
    sizes = [r["count"] for r in done.groupBy("_file").count().collect()]
    assert len(sizes) == -(-store.count() // 1500) and max(sizes) < 3 * 1500
    # Files that a reader cannot skip by the smallest and largest values they hold.
    spans = done.groupBy("_file").agg(
        F.min("device_id").alias("d0"), F.max("device_id").alias("d1"), F.min("ingest_time").alias("t0"), F.max("ingest_time").alias("t1")
    ).cache()
    some = store.groupBy("device_id").count().where("device_id is not null").orderBy("count", "device_id").limit(1).first()[0]
    assert spans.where(F.lit(some).between(F.col("d0"), F.col("d1"))).count() < len(sizes) / 4
    hour = (F.col("t0") < "2025-03-10 08:00:00") & (F.col("t1") >= "2025-03-10 07:00:00")
    assert 0 < spans.where(hour).count() < len(sizes) / 4
    busy = done.where("device_id = 'thermostat-0042'").groupBy("_file").agg(F.min("ingest_time").alias("a"), F.max("ingest_time").alias("b"))
    times = sorted(map(tuple, busy.select("a", "b").collect()))
    assert len(times) > 5 and all(a[1] <= b[0] for a, b in zip(times, times[1:]))


def test_archive_runs_can_fail_and_be_repeated(spark, data_dir, scratch, monkeypatch):
    path = f"{data_dir}/sf0.001"
    store, ledger = tables.store(spark, path), tables.ledger(spark, path)
    want = sorted(spark_rows(store.select("seq")))

    def fail(*args):
        raise OSError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(layout, "record_commit", fail)
        with pytest.raises(OSError):
            archive_exported(store, ledger, scratch)
    assert archived_readings(spark, scratch).count() == live_store(spark, scratch).count() == 0
    assert archive_exported(store, ledger, scratch)
    assert not archive_exported(live_store(spark, scratch), ledger, scratch)
    first = archived_readings(spark, scratch).count()
    later = live_store(spark, scratch)
    assert archive_exported(later, ledger, scratch, days=12)
    assert archived_readings(spark, scratch).count() > first > 0
    both = live_store(spark, scratch).select("seq").unionByName(archived_readings(spark, scratch).select("seq"))
    assert sorted(spark_rows(both)) == want


def test_delivery_reports_survive_restarts(spark, scratch):
    minute = dt.timedelta(minutes=1)
    tick = dt.timedelta(milliseconds=1)

    def run(messages, readings) -> list:
        rows = [(b"", 0, offset, START + at) for offset, at in messages]
        spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp").write.mode("append").parquet(f"{scratch}/log")
        rows = [(0, offset, START + at) for offset, at in readings]
        spark.createDataFrame(rows, "partition int, offset long, ingest_time timestamp").write.mode("append").parquet(f"{scratch}/store")
        stored = store_stream(spark, f"{scratch}/store", "partition int, offset long, ingest_time timestamp")
        start_delivery_check(
            message_stream(spark, f"{scratch}/log"), stored, f"{scratch}/out", f"{scratch}/checkpoint",
            trigger={"availableNow": True}, state_partitions=2,
        ).awaitTermination()
        return sorted(r["offset"] for r in spark.read.schema(UNDELIVERED).parquet(f"{scratch}/out").collect())

    # Message 1 is stored after exactly ten minutes, 2 a moment too late, 3 never, 4 before its time, 5 may still come.
    first = run(
        [(1, 0 * minute), (2, 0 * minute), (3, 2 * minute), (4, 10 * minute), (5, 9 * minute)],
        [(1, 10 * minute), (2, 10 * minute + tick), (4, 0 * minute)],
    )
    assert first == [2]
    assert run([(6, 12 * minute)], []) == [2]  # exactly ten minutes after message 3
    assert run([(7, 19 * minute)], [(5, 19 * minute)]) == [2, 3]
    assert run([(8, 60 * minute)], []) == [2, 3, 6, 7]
