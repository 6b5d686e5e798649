"""Store, summary and newest-N jobs against their SQL, plus order and edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import recent as recent_ops
from fleetpulse.operators import summary as summary_ops
from fleetpulse.plans import store as jobs
from fleetpulse.plans import tables
from fleetpulse.schemas import STORE_SCHEMA
from tests.helpers import assert_same, duck

FOLDERS = ["odd", "sf0.01"]
WITH_SQL = [
    "scan_readings",
    "only_anomalies",
    "with_metric",
    "for_device",
    "with_device_kind",
    "flag_with_rule",
    "late_readings",
    "repeated_readings",
    "recent_readings",
    "recent_anomalies",
    "device_temperature",
    "recent_temperatures",
    "temperature_trend",
    "recent_per_device",
    "last_reading_per_device",
    "total_records",
    "anomaly_count",
    "device_counts",
    "avg_temperature",
    "active_devices",
    "device_summary",
    "kind_summary",
    "busiest_devices",
    "recent_device_counts",
    "recent_anomaly_split",
    "to_points",
    "unexported_readings",
    "ledger_orphans",
    "export_backlog",
    "silent_devices",
    "hourly_temperature",
    "anomaly_episodes",
    "reporting_gaps",
    "device_baseline_anomalies",
    "motion_sessions",
    "store_log_reconciliation",
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_store_jobs_match_their_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    assert_same(getattr(jobs, name)(spark, path), duck(path), getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["recent_readings", "recent_anomalies", "device_temperature", "recent_temperatures"])
def test_newest_first(spark, data_dir, name):
    seqs = [r["seq"] for r in getattr(jobs, name)(spark, f"{data_dir}/odd").collect()]
    assert seqs == sorted(seqs, reverse=True) and len(seqs) > 0


def _rows(spark, rows):
    return spark.createDataFrame(rows, STORE_SCHEMA)


def _t(second):
    return dt.datetime(2025, 1, 1, 0, 0, second)


def _edge_store(spark):
    """Made-up stored readings: the edge cases of decoding, as stored rows in arrival order."""
    rows = [
        (1, "t1", _t(1), 21.13, 38.58, None, None, False, _t(1)),
        (2, "m1", _t(2), None, None, False, "online", False, _t(2)),
        (3, "t1", _t(3), 35.0, None, None, None, False, _t(3)),
        (4, "t2", _t(4), 35.01, None, None, None, True, _t(4)),
        (5, "t2", _t(5), 35.0, None, None, None, False, _t(5)),
        (6, "t1", _t(6), 0.0, 0.0, None, None, False, _t(6)),
        (7, None, _t(7), 40.0, None, None, None, True, _t(7)),
        (8, "t1", None, 20.0, None, None, None, False, _t(8)),
        (9, "t2", _t(9), None, 50.0, None, None, False, _t(9)),
        (10, None, None, None, None, None, None, False, _t(10)),
        (11, "t1", _t(0), 22.0, None, None, None, False, _t(11)),
    ]
    return _rows(spark, rows)


def test_fleet_stats_on_edge_rows(spark):
    row = summary_ops.fleet_stats(_edge_store(spark)).collect()[0]
    assert row["total_records"] == 11 and row["anomalies"] == 2 and row["active_devices"] == 4
    assert row["avg_temperature"] == 26.02
    assert [(d["device_id"], d["count"]) for d in row["devices"]] == [(None, 2), ("m1", 1), ("t1", 5), ("t2", 3)]


def test_chart_summary_on_edge_rows(spark):
    row = summary_ops.chart_summary(_edge_store(spark)).collect()[0]
    assert len(row["temperature"]) == 8 and len(row["timestamps"]) == 8
    assert row["timestamps"][1] is None
    assert row["devices"] == {"t1": 5, "t2": 2, "unknown": 1}
    assert (row["anomalies"]["normal"], row["anomalies"]["anomaly"]) == (6, 2)
    seqs = [r["seq"] for r in recent_ops.recent_temperatures(_edge_store(spark)).collect()]
    assert seqs == [11, 8, 7, 6, 5, 4, 3, 1]


def test_empty_store_gives_zeros_and_empty_collections(spark):
    empty = _rows(spark, [])
    stats = summary_ops.fleet_stats(empty).collect()[0]
    assert (stats["total_records"], stats["anomalies"], stats["avg_temperature"], stats["active_devices"]) == (0, 0, 0.0, 0)
    assert stats["devices"] == []
    chart = summary_ops.chart_summary(empty).collect()[0]
    assert chart["temperature"] == [] and chart["timestamps"] == [] and chart["devices"] == {}
    assert (chart["anomalies"]["normal"], chart["anomalies"]["anomaly"]) == (0, 0)
    assert summary_ops.active_devices(empty).collect()[0][0] == 0
    assert summary_ops.approx_active_devices(empty).collect()[0][0] == 0
    assert recent_ops.recent_readings(empty).count() == 0


def test_nan_temperature_propagates_to_means(spark):
    # Made-up readings, one with a NaN temperature.
    rows = [(1, "t1", _t(1), float("nan"), None, None, None, True, _t(1)), (2, "t1", _t(2), 20.0, None, None, None, False, _t(2))]
    store = _rows(spark, rows)
    assert math.isnan(summary_ops.avg_temperature(store).collect()[0][0])
    assert math.isnan(summary_ops.device_summary(store).collect()[0]["avg_temperature"])


def test_reading_report_labels(spark):
    rows = {r["seq"]: r for r in recent_ops.reading_report(_edge_store(spark)).collect()}
    assert rows[1]["temperature"] == "21.13°C" and rows[1]["humidity"] == "38.58%"
    assert rows[6]["temperature"] == "0.00°C" and rows[2]["temperature"] == "-"
    assert rows[2]["motion"] == "No" and rows[1]["motion"] == "-"
    assert rows[4]["status"] == "ANOMALY" and rows[3]["status"] == "Normal"
    assert rows[7]["device"] == "-" and rows[8]["time"] == "-"
    assert rows[1]["time"] == "2025-01-01 00:00:01"


def test_approx_devices_within_bound(spark, data_dir):
    store = tables.store(spark, f"{data_dir}/sf0.1")
    exact = store.where(F.col("device_id").isNotNull()).select("device_id").distinct().count()
    estimate = summary_ops.approx_active_devices(store).collect()[0][0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_fleet_stats_device_list_matches_sql(spark, data_dir):
    path = f"{data_dir}/odd"
    row = jobs.fleet_stats(spark, path).collect()[0]
    con = duck(path)
    expected = con.execute(
        "SELECT device_id, count(*) FROM reading_store GROUP BY device_id ORDER BY device_id NULLS FIRST"
    ).fetchall()
    devices = [(d["device_id"], d["count"]) for d in row["devices"]]
    assert devices == [(d, c) for d, c in expected]
    assert row["total_records"] == con.execute("SELECT count(*) FROM reading_store").fetchone()[0]


def test_anomaly_episodes_across_many_tasks(spark):
    """Made-up readings: one busy device with long and short anomalous runs, spread over many tasks."""
    import random

    rng = random.Random(5)
    rows, flags = [], []
    for i in range(4000):
        flag = (i // 37) % 3 == 0 or rng.random() < 0.05
        flags.append(flag)
        rows.append((i * 10 + 3, "hot" if i % 5 else "quiet", _t(i % 60), 40.0 if flag else 20.0, None, None, None, flag, _t(0)))
    store = _rows(spark, rows).repartition(7)
    expected = []
    for device in ("hot", "quiet"):
        mine = [(r[0], r[7]) for r in rows if r[1] == device]
        run = []
        for seq, flag in mine + [(None, False)]:
            if flag:
                run.append(seq)
            elif run:
                expected.append((device, run[0], run[-1], len(run)))
                run = []
    actual = [(r["device_id"], r["start_seq"], r["end_seq"], r["readings"]) for r in summary_ops.anomaly_episodes(store).collect()]
    assert sorted(actual) == sorted(expected)


def test_dashboard_refresh_writes_one_consistent_snapshot(spark, data_dir, scratch):
    from fleetpulse.plans.dashboard import refresh

    path = f"{data_dir}/odd"
    store = tables.store(spark, path)
    row = refresh(store, f"{scratch}/refresh").collect()[0]
    assert row["total_records"] == store.count()
    assert row["recent_rows"] == 100 and row["chart_points"] == 30
    assert row["newest_seq"] == store.agg(F.max("seq")).collect()[0][0]
    written = spark.read.parquet(f"{scratch}/refresh/recent_readings")
    assert written.count() == 100


def test_labels_in_a_chosen_zone(spark):
    rows = {r["seq"]: r for r in recent_ops.reading_report(_edge_store(spark), zone="Asia/Kolkata").collect()}
    assert rows[1]["time"] == "2025-01-01 05:30:01"
    trend = {r["seq"]: r["time_label"] for r in recent_ops.temperature_trend(_edge_store(spark), zone="America/New_York").collect()}
    assert trend[1] == "19:00:01" and trend[8] is None


def test_overview_labels(spark):
    row = summary_ops.overview_labels(summary_ops.fleet_stats(_edge_store(spark))).collect()[0]
    assert (row["total_records"], row["anomalies"], row["avg_temperature"], row["active_devices"]) == ("11", "2", "26.02°C", "4")
    big = spark.createDataFrame([(1234567, 12, 23.605, 1500)], "total_records long, anomalies long, avg_temperature double, active_devices long")
    assert summary_ops.overview_labels(big).collect()[0]["total_records"] == "1,234,567"


def test_ingest_with_a_user_rule(spark):
    from fleetpulse.operators.messages import readings_from_messages

    # Made-up payloads around the rule's two thresholds.
    payloads = [b'{"temperature_celsius":31}', b'{"temperature_celsius":29,"humidity_percent":66}', b'{"temperature_celsius":29}', b"{}"]
    df = spark.createDataFrame([(p, 0, i, None) for i, p in enumerate(payloads)], "value binary, partition int, offset long, timestamp timestamp")
    flags = {r["offset"]: r["is_anomaly"] for r in readings_from_messages(df, rule="temperature_celsius > 30.0 OR humidity_percent > 65.0").collect()}
    assert flags == {0: True, 1: True, 2: False, 3: False}


def test_reporting_gaps_across_many_tasks(spark):
    """Made-up readings: a busy device with irregular event times, ties included, over many tasks."""
    import random

    rng = random.Random(3)
    base = dt.datetime(2025, 3, 1)
    rows, times = [], {}
    for i in range(3000):
        device = "busy" if i % 4 else "calm"
        t = base + dt.timedelta(seconds=rng.choice([60, 600, 30000, 0]) * (i // 3))
        rows.append((i + 1, device, t, 20.0, None, None, None, False, t))
        times.setdefault(device, []).append((t, i + 1))
    expected = set()
    for device, items in times.items():
        items.sort()
        for (a, sa), (b, sb) in zip(items, items[1:]):
            if (b - a).total_seconds() > 6 * 3600:
                expected.add((device, sa, sb))
    store = _rows(spark, rows).repartition(9)
    actual = {(r["device_id"], r["before_seq"], r["after_seq"]) for r in summary_ops.reporting_gaps(store).collect()}
    assert actual == expected and expected


def test_chart_summary_matches_sql_on_dirty_data(spark, data_dir):
    import datetime as _dt

    path = f"{data_dir}/odd"
    con = duck(path)
    top = con.execute(
        "SELECT temperature_celsius, timestamp, coalesce(device_id, 'unknown'), coalesce(is_anomaly, false) "
        "FROM reading_store WHERE temperature_celsius IS NOT NULL ORDER BY seq DESC LIMIT 30"
    ).fetchall()
    row = jobs.chart_summary(spark, path).collect()[0]
    assert len(row["temperature"]) == len(top) == len(row["timestamps"])
    for got, want in zip(row["temperature"], [t[0] for t in top]):
        assert (math.isnan(got) and math.isnan(want)) or got == want
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    wanted_times = [None if t[1] is None else (t[1] - epoch) // _dt.timedelta(microseconds=1) for t in top]
    got_times = [None if t is None else (t.replace(tzinfo=_dt.timezone.utc) - epoch) // _dt.timedelta(microseconds=1) for t in row["timestamps"]]
    assert got_times == wanted_times
    counts = {}
    for t in top:
        counts[t[2]] = counts.get(t[2], 0) + 1
    assert row["devices"] == counts
    assert row["anomalies"]["anomaly"] == sum(1 for t in top if t[3])
    assert row["anomalies"]["normal"] == sum(1 for t in top if not t[3])


def test_episodes_and_gaps_cross_range_edges(spark):
    from fleetpulse.operators.summary import anomaly_episodes, reporting_gaps

    hour = 3600
    # (seq, hours since the start, flag): a run over three ranges of four keys, a normal reading, a run on an edge.
    rows = [(1, 0, False), (2, 1, True), (5, 7, True), (9, 8, True), (10, 20, False), (11, 26, True), (12, 26, True), (30, 33, None)]
    store = spark.createDataFrame(
        [("a", s, h * hour, 36.0 + s, f) for s, h, f in rows] + [("b", 3, 0, 1.0, False), ("b", 4, 100 * hour, 40.0, True)],
        "device_id string, seq long, t long, temperature_celsius float, is_anomaly boolean",
    ).withColumn("timestamp", F.timestamp_seconds("t"))
    runs = anomaly_episodes(store, bucket_size=4).orderBy("start_seq").collect()
    assert [(r["device_id"], r["start_seq"], r["end_seq"], r["readings"], r["max_temperature"]) for r in runs] == [
        ("a", 2, 9, 3, 45.0), ("b", 4, 4, 1, 40.0), ("a", 11, 12, 2, 48.0)
    ]
    gaps = reporting_gaps(store, 6.0 * hour).orderBy("before_seq").collect()
    assert [(g["before_seq"], g["after_seq"], g["gap_seconds"]) for g in gaps] == [
        (3, 4, 100.0 * hour), (9, 10, 12.0 * hour), (12, 30, 7.0 * hour)
    ]


@pytest.mark.parametrize("n", [0, 1, 3, 10])
def test_newest_rows_with_ties_and_missing_keys(spark, n):
    from fleetpulse.operators.recent import newest

    rows = [(5, 1), (5, 2), (7, 1), (None, 9), (None, 8), (1, 1)]
    ranked = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]), reverse=True)
    df = spark.createDataFrame(rows, "a long, b long")
    assert [tuple(r) for r in newest(df, n, ("a", "b")).collect()] == ranked[:n]
    assert newest(df.where("false"), n, ("a", "b")).count() == 0
