"""Streams equal their batch forms, also across micro-batches, restarts and replayed batches."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from fleetpulse.operators.messages import readings_from_messages
from fleetpulse.operators.recent import recent_readings, recent_temperatures
from fleetpulse.operators.summary import device_summary, fleet_stats
from fleetpulse.plans import streams, tables
from fleetpulse.plans.ingest import INGESTED_SCHEMA, read_ingested
from fleetpulse.plans.streams import OVERVIEW_SCHEMA, latest_snapshot
from fleetpulse.streaming.alerts import ESCALATION
from fleetpulse.streaming.common import commit_log, read_committed
from fleetpulse.streaming.dashboard import device_partials_schema
from fleetpulse.streaming.export import exported_lines
from fleetpulse.schemas import ENVELOPE_SCHEMA
from fleetpulse.sources.tables import message_stream, store_stream
from fleetpulse.streaming import (
    start_anomaly_feed,
    start_device_counts,
    start_export,
    start_fleet_stats,
    start_heat_escalation,
    start_ingest,
    start_recent,
)
from tests.helpers import assert_same, duck

DRAIN = {"availableNow": True}


def _recent_schema():
    from pyspark.sql.types import BooleanType, StructField, StructType

    from fleetpulse.schemas import STORE_SCHEMA

    return StructType(
        list(STORE_SCHEMA.fields)
        + [StructField("in_recent", BooleanType(), True), StructField("in_temperatures", BooleanType(), True)]
    )


def _split(df, path, parts=3, order="offset"):
    df.repartitionByRange(parts, order).write.parquet(path)
    return path


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _replay_last_batch(checkpoint, aside):
    """Move the newest commit out of the checkpoint so the next run replays that batch."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.makedirs(aside, exist_ok=True)
    shutil.move(f"{commits}/{last}", f"{aside}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        shutil.move(f"{commits}/.{last}.crc", f"{aside}/.{last}.crc")
    return last


def test_ingest_stream_equals_batch_and_survives_restart_and_replay(spark, data_dir, scratch):
    source = _split(tables.messages(spark, f"{data_dir}/odd"), f"{scratch}/log")
    store, checkpoint = f"{scratch}/store", f"{scratch}/ckpt"

    def run():
        q = start_ingest(message_stream(spark, source, max_files_per_trigger=1), store, checkpoint, trigger=DRAIN)
        q.awaitTermination()
        return q

    q = run()
    assert q.lastProgress is not None
    batch = readings_from_messages(spark.read.schema(ENVELOPE_SCHEMA).parquet(source))
    first = read_ingested(spark, store)
    assert first.count() == batch.count()
    assert _same(first.fillna(-1.0, ["temperature_celsius", "humidity_percent"]), batch.fillna(-1.0, ["temperature_celsius", "humidity_percent"]))
    assert len(os.listdir(f"{checkpoint}/commits")) >= 3
    run()
    assert read_ingested(spark, store).count() == batch.count()
    _replay_last_batch(checkpoint, f"{scratch}/aside")
    run()
    assert read_ingested(spark, store).count() == batch.count()
    assert sorted(os.listdir(store))[0].startswith("_spark_metadata") or "_spark_metadata" in os.listdir(store)
    assert any(name.startswith("ingest_date=") for name in os.listdir(store))


def test_export_stream_skips_ledger_and_never_repeats(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    source = _split(tables.store(spark, path), f"{scratch}/store", order="seq")
    ledger = tables.ledger(spark, path)
    out, checkpoint = f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        q = start_export(store_stream(spark, source, max_files_per_trigger=1), out, checkpoint, ledger=ledger, trigger=DRAIN)
        q.awaitTermination()

    run()
    run()
    _replay_last_batch(checkpoint, f"{scratch}/aside")
    run()
    manifest = exported_lines(out, spark)
    expected = tables.store(spark, path).join(ledger.select("seq"), "seq", "left_anti")
    assert manifest.count() == expected.count() == manifest.select("seq").distinct().count()
    assert read_committed(spark, f"{out}/lines", commit_log(out), fmt="text").count() == expected.count()


def test_chained_ingest_and_export_replays_without_repeats(spark, data_dir, scratch):
    source = _split(tables.messages(spark, f"{data_dir}/sf0.001"), f"{scratch}/log")
    store = f"{scratch}/store"

    def ingest():
        q = start_ingest(message_stream(spark, source, max_files_per_trigger=1), store, f"{scratch}/c1", trigger=DRAIN)
        q.awaitTermination()

    def export():
        stream = store_stream(spark, store, schema=INGESTED_SCHEMA)
        q = start_export(stream, f"{scratch}/out", f"{scratch}/c2", key=["partition", "offset"], trigger=DRAIN)
        q.awaitTermination()

    ingest()
    export()
    _replay_last_batch(f"{scratch}/c1", f"{scratch}/aside1")
    ingest()
    export()
    _replay_last_batch(f"{scratch}/c2", f"{scratch}/aside2")
    export()
    manifest = exported_lines(f"{scratch}/out", spark)
    total = tables.messages(spark, f"{data_dir}/sf0.001").count()
    assert manifest.count() == total == manifest.select("partition", "offset").distinct().count()


def test_live_fleet_stats_and_recent_equal_batch(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    source = _split(tables.store(spark, path), f"{scratch}/store", order="seq")
    full = tables.store(spark, path)

    def run_stats():
        q = start_fleet_stats(store_stream(spark, source, max_files_per_trigger=1), f"{scratch}/stats", f"{scratch}/c1", trigger=DRAIN)
        q.awaitTermination()

    def run_recent():
        q = start_recent(store_stream(spark, source, max_files_per_trigger=1), f"{scratch}/recent", f"{scratch}/c2", trigger=DRAIN)
        q.awaitTermination()

    run_stats()
    run_recent()
    _replay_last_batch(f"{scratch}/c1", f"{scratch}/aside1")
    run_stats()
    _replay_last_batch(f"{scratch}/c2", f"{scratch}/aside")
    run_recent()
    live = latest_snapshot(spark, f"{scratch}/stats", OVERVIEW_SCHEMA).collect()[0].asDict(recursive=True)
    batch = fleet_stats(full).collect()[0].asDict(recursive=True)
    assert live == batch
    snapshot = latest_snapshot(spark, f"{scratch}/recent", _recent_schema())
    assert snapshot.count() == snapshot.select("seq").distinct().count()
    recent = {r["seq"] for r in recent_readings(full).collect()}
    temps = {r["seq"] for r in recent_temperatures(full).collect()}
    rows = snapshot.collect()
    assert {r["seq"] for r in rows} == recent | temps
    assert {r["seq"] for r in rows if r["in_recent"]} == recent
    assert {r["seq"] for r in rows if r["in_temperatures"]} == temps


def test_device_counts_and_alerts_equal_batch(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    source = _split(tables.store(spark, path), f"{scratch}/store", order="seq")
    for replay in (False, True):
        if replay:
            _replay_last_batch(f"{scratch}/c1", f"{scratch}/aside")
        q = start_device_counts(store_stream(spark, source, max_files_per_trigger=1), f"{scratch}/table", f"{scratch}/c1", trigger=DRAIN)
        q.awaitTermination()
    table = latest_snapshot(spark, f"{scratch}/table", device_partials_schema())
    summary = device_summary(tables.store(spark, path))
    expected = summary.select(
        "device_id", "readings", "anomalies", "temperature_readings"
    )
    assert _same(table.select(*expected.columns), expected)
    assert table.count() == table.select("device_id").distinct().count() + (0 if table.where(F.col("device_id").isNull()).count() <= 1 else 1)

    log = _split(tables.messages(spark, path), f"{scratch}/log")
    q = start_anomaly_feed(message_stream(spark, log, max_files_per_trigger=1), f"{scratch}/alerts", f"{scratch}/c2", trigger=DRAIN)
    q.awaitTermination()
    alerts = spark.read.parquet(f"{scratch}/alerts")
    batch = readings_from_messages(tables.messages(spark, path)).where("is_anomaly")
    assert alerts.count() == batch.count()
    assert _same(alerts.select("partition", "offset"), batch.select("partition", "offset"))


def test_uncommitted_attempts_stay_invisible(spark, scratch):
    from fleetpulse.streaming.common import attempt_folder, commit_batch, read_committed

    root = f"{scratch}/out"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, line string")
    assert commit_batch(spark, root, 0, lambda folder: rows.write.parquet(folder))
    assert not commit_batch(spark, root, 0, lambda folder: rows.write.parquet(folder))
    # A made-up attempt that never committed, as a crash would leave it.
    rows.write.parquet(attempt_folder(root, 1, "acrashed0000"))
    seen = read_committed(spark, root, commit_log(root))
    assert sorted(r["seq"] for r in seen.collect()) == [1, 2]


def test_ingest_through_a_batch_connector(spark, data_dir, scratch):
    source = _split(tables.messages(spark, f"{data_dir}/sf0.001"), f"{scratch}/log")
    from fleetpulse.streaming import start_ingest_to

    q = start_ingest_to(
        message_stream(spark, source, max_files_per_trigger=1),
        f"{scratch}/ckpt",
        "parquet",
        {"path": f"{scratch}/external"},
        trigger=DRAIN,
    )
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/external").count() == tables.messages(spark, f"{data_dir}/sf0.001").count()


def test_live_store_views_match_their_sql(spark, data_dir):
    from fleetpulse.plans import streams
    from tests.helpers import assert_same, duck

    for folder in ("odd", "sf0.01"):
        path = f"{data_dir}/{folder}"
        con = duck(path)
        assert_same(streams.stream_device_counts(spark, path), con, streams.STREAM_DEVICE_COUNTS_SQL)
        assert_same(streams.stream_recent(spark, path), con, streams.STREAM_RECENT_SQL)


def test_live_views_resume_with_new_files(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    full = tables.store(spark, path)
    bound = full.approxQuantile("seq", [0.5], 0.0)[0]
    source = f"{scratch}/store"
    full.where(F.col("seq") <= bound).write.parquet(source)

    def run():
        for start, root, ckpt in (
            (start_fleet_stats, f"{scratch}/stats", f"{scratch}/c1"),
            (start_device_counts, f"{scratch}/table", f"{scratch}/c2"),
            (start_recent, f"{scratch}/recent", f"{scratch}/c3"),
        ):
            start(store_stream(spark, source), root, ckpt, trigger=DRAIN).awaitTermination()

    run()
    full.where(F.col("seq") > bound).write.mode("append").parquet(source)
    run()
    live = latest_snapshot(spark, f"{scratch}/stats", OVERVIEW_SCHEMA).collect()[0].asDict(recursive=True)
    assert live == fleet_stats(full).collect()[0].asDict(recursive=True)
    table = latest_snapshot(spark, f"{scratch}/table", device_partials_schema())
    expected = device_summary(full).select("device_id", "readings", "anomalies", "temperature_readings")
    assert _same(table.select(*expected.columns), expected)
    snapshot = latest_snapshot(spark, f"{scratch}/recent", _recent_schema())
    assert {r["seq"] for r in snapshot.where("in_recent").collect()} == {r["seq"] for r in recent_readings(full).collect()}


def test_commit_log_across_folders(spark, scratch):
    from fleetpulse.streaming.common import commit_batch, is_committed, latest_committed

    root = f"{scratch}/out"
    for batch_id in (3, 999, 1000, 2500):
        frame = spark.createDataFrame([(batch_id,)], "n long")
        assert commit_batch(spark, root, batch_id, lambda folder, f=frame: f.write.parquet(folder))
    log = commit_log(root)
    assert is_committed(spark, log, 2500) and is_committed(spark, log, 3) and not is_committed(spark, log, 1001)

    def newest(before):
        rows = latest_committed(spark, root, log, "n long", before=before).collect()
        return rows[0]["n"] if rows else None

    assert (newest(2500), newest(2000), newest(1000), newest(999), newest(3)) == (1000, 1000, 999, 3, None)
    assert latest_committed(spark, root, log, "n long").collect()[0]["n"] == 2500


def test_live_message_quality_equals_batch(spark, data_dir, scratch):
    from fleetpulse.operators.messages import message_quality
    from fleetpulse.plans.streams import QUALITY_SCHEMA
    from fleetpulse.streaming import start_message_quality

    path = f"{data_dir}/odd"
    log = _split(tables.messages(spark, path), f"{scratch}/log")
    for replay in (False, True):
        if replay:
            _replay_last_batch(f"{scratch}/ckpt", f"{scratch}/aside")
        q = start_message_quality(message_stream(spark, log, max_files_per_trigger=1), f"{scratch}/counts", f"{scratch}/ckpt", trigger=DRAIN)
        q.awaitTermination()
    live = latest_snapshot(spark, f"{scratch}/counts", QUALITY_SCHEMA)
    assert _same(live, message_quality(tables.messages(spark, path)).select(*live.columns))


def test_state_partitions_are_set_per_stream(spark, data_dir, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    source = _split(tables.store(spark, f"{data_dir}/sf0.001"), f"{scratch}/store", order="seq")
    q = start_fleet_stats(store_stream(spark, source), f"{scratch}/stats", f"{scratch}/ckpt", trigger=DRAIN, state_partitions=3)
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sorted(n for n in os.listdir(f"{scratch}/ckpt/state/0") if n.isdigit()) == ["0", "1", "2"]


def test_anomaly_feed_survives_restart_and_replay(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    log = _split(tables.messages(spark, path), f"{scratch}/log")

    def run():
        q = start_anomaly_feed(message_stream(spark, log, max_files_per_trigger=1), f"{scratch}/alerts", f"{scratch}/ckpt", trigger=DRAIN)
        q.awaitTermination()

    run()
    run()
    _replay_last_batch(f"{scratch}/ckpt", f"{scratch}/aside")
    run()
    alerts = spark.read.parquet(f"{scratch}/alerts")
    batch = readings_from_messages(tables.messages(spark, path)).where("is_anomaly")
    assert alerts.count() == batch.count()
    assert _same(alerts.select("partition", "offset"), batch.select("partition", "offset"))


def test_ingest_jobs_agree(spark, data_dir):
    from fleetpulse.plans import ingest as ingest_jobs
    from fleetpulse.plans import streams

    path = f"{data_dir}/sf0.01"
    fill = ["temperature_celsius", "humidity_percent"]
    streamed = streams.ingest_stream(spark, path).fillna(-1.0, fill)
    bounded = ingest_jobs.ingest_batch(spark, path).fillna(-1.0, fill)
    assert streamed.count() == tables.messages(spark, path).count()
    assert _same(streamed, bounded)


def test_heat_escalation_matches_its_sql(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        path = f"{data_dir}/{folder}"
        assert_same(streams.stream_heat_escalation(spark, path), duck(path), streams.STREAM_HEAT_ESCALATION_SQL)


def test_heat_escalation_survives_restarts_and_escalates_silent_devices(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    store = tables.store(spark, path)
    at = F.unix_seconds("ingest_time")
    low, high = store.agg(F.min(at), F.max(at)).first()
    for k in range(4):  # the store grows in four steps, and the stream is started anew after each
        part = F.least(F.floor((at - low) * 4 / (high - low)), F.lit(3)) == k
        store.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/store")
        query = start_heat_escalation(store_stream(spark, f"{scratch}/store"), f"{scratch}/alerts", f"{scratch}/c", trigger=DRAIN)
        query.awaitTermination()
    alerts = spark.read.schema(ESCALATION).parquet(f"{scratch}/alerts")
    assert_same(alerts, duck(path), streams.STREAM_HEAT_ESCALATION_SQL)
    assert alerts.count() > 10
