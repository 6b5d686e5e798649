"""Message decoding and log-health jobs, checked against a row-by-row Python decoder and DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.payload import is_plain_object, parse_listed
from fleetpulse.functions.timeparse import parse_iso_instant
from fleetpulse.operators import messages as ops
from fleetpulse.plans import messages as jobs
from fleetpulse.plans import tables
from fleetpulse.schemas import WIRE_SCHEMA
from tests import python_decoder as ref
from tests.helpers import assert_same, duck

FOLDERS = ["odd", "sf0.01"]


def _floats(v):
    if v is None:
        return None
    return "nan" if math.isnan(v) else v


def _raw(spark, folder):
    rows = tables.messages(spark, folder).collect()
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_readings_matches_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    raw = _raw(spark, path)
    expected = Counter()
    for r in raw:
        d = ref.decode(r["value"])
        expected[(r["partition"], r["offset"], d[0], d[1], _floats(d[2]), _floats(d[3]), d[4], d[5])] += 1
    actual = Counter()
    for r in jobs.decode_readings(spark, path).collect():
        actual[(r[0], r[1], r[2], r[3], _floats(r[4]), _floats(r[5]), r[6], r[7])] += 1
    assert actual == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_extended_matches_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    expected = Counter()
    for r in _raw(spark, path):
        d = ref.decode_extended(r["value"])
        expected[(r["partition"], r["offset"]) + tuple(_floats(x) if isinstance(x, float) else x for x in d)] += 1
    actual = Counter()
    for r in jobs.decode_extended(spark, path).collect():
        actual[tuple(_floats(x) if isinstance(x, float) else x for x in r)] += 1
    assert actual == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_time_and_flag_match_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    expected_time, expected_flag = Counter(), Counter()
    for r in _raw(spark, path):
        d = ref.decode(r["value"])
        expected_time[(r["partition"], r["offset"], d[1], ref.parse_time(d[1]))] += 1
        expected_flag[(r["partition"], r["offset"], _floats(d[2]), ref.is_anomaly(d[2]))] += 1
    times = jobs.parse_event_time(spark, path).select("partition", "offset", "timestamp_text", F.unix_micros("timestamp"))
    assert Counter(tuple(r) for r in times.collect()) == expected_time
    flags = jobs.flag_anomalies(spark, path).collect()
    assert Counter((r[0], r[1], _floats(r[2]), r[3]) for r in flags) == expected_flag


@pytest.mark.parametrize("folder", FOLDERS)
def test_failures_and_bad_times_match_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    raw = _raw(spark, path)
    expected_failures = Counter(
        (r["partition"], r["offset"], None if r["value"] is None else len(r["value"]))
        for r in raw
        if ref.payload_object(r["value"]) is None
    )
    failures = jobs.decode_failures(spark, path).select("partition", "offset", "value_bytes").collect()
    assert Counter(tuple(r) for r in failures) == expected_failures
    expected_bad = Counter()
    for r in raw:
        obj = ref.payload_object(r["value"])
        if obj is None:
            continue
        text = ref.as_text(obj.get("timestamp"))
        if obj.get("timestamp") is not None and ref.parse_time(text) is None:
            expected_bad[(r["partition"], r["offset"], ref.as_string(obj.get("device_id")), text)] += 1
    bad = jobs.bad_timestamps(spark, path).collect()
    assert Counter(tuple(r) for r in bad) == expected_bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_quality_matches_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    expected = {}
    for r in _raw(spark, path):
        counts = expected.setdefault(r["partition"], Counter())
        counts["messages"] += 1
        if r["value"] is None:
            counts["null_values"] += 1
            continue
        obj = ref.payload_object(r["value"])
        if obj is None:
            counts["not_object"] += 1
            continue
        if not isinstance(obj.get("device_id"), str):
            counts["no_device"] += 1
        stamp = obj.get("timestamp")
        if stamp is None:
            counts["no_time"] += 1
        elif ref.parse_time(ref.as_text(stamp) if not isinstance(stamp, (dict, list, bool)) else None) is None:
            counts["bad_time"] += 1
        temp = obj.get("temperature_celsius")
        if temp is not None and (isinstance(temp, bool) or not isinstance(temp, (int, float))):
            counts["bad_temperature"] += 1
    names = ["messages", "null_values", "not_object", "no_device", "no_time", "bad_time", "bad_temperature"]
    actual = {r["partition"]: tuple(r[n] for n in names) for r in jobs.message_quality(spark, path).collect()}
    assert actual == {p: tuple(c[n] for n in names) for p, c in expected.items()}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "name", ["read_messages", "with_arrival_key", "partition_progress", "offset_gaps", "redelivered_messages"]
)
def test_log_jobs_match_their_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    sql = getattr(jobs, f"{name.upper()}_SQL")
    df = getattr(jobs, name)(spark, path)
    assert_same(df, duck(path), sql)


def test_arrival_rank_is_consecutive_across_many_partitions(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    messages = tables.messages(spark, path).repartition(13)
    ranked = ops.with_arrival_key(messages)
    stats = ranked.agg(F.min("arrival_rank"), F.max("arrival_rank"), F.count_distinct("arrival_rank"), F.count("*")).collect()[0]
    assert stats[0] == 1 and stats[1] == stats[3] and stats[2] == stats[3]


def _edge_messages(spark):
    """Made-up payloads, one per decoding rule, in arrival order."""
    payloads = [
        b'{"device_id":"t1","timestamp":"2025-01-01T00:00:01.123456Z","temperature_celsius":21.13,"humidity_percent":38.58}',
        b'{"device_id":"m1","timestamp":"2025-01-01T00:00:02Z","motion_detected":false,"camera_status":"online"}',
        b'{"device_id":"t1","timestamp":"2025-01-01T00:00:03Z","temperature_celsius":35.0}',
        b'{"device_id":"t2","timestamp":"2025-01-01T00:00:04Z","temperature_celsius":35.01}',
        b'{"device_id":"t2","timestamp":"2025-01-01T00:00:05Z","temperature_celsius":35.000001}',
        b'{"device_id":"t1","timestamp":"2025-01-01T00:00:06Z","temperature_celsius":0,"humidity_percent":0}',
        b'{"timestamp":"2025-01-01T00:00:07Z","temperature_celsius":40}',
        b'{"device_id":"t1","timestamp":"not-a-time","temperature_celsius":20}',
        b'{"device_id":"t2","timestamp":"2025-01-01T00:00:09Z","temperature_celsius":"hot","humidity_percent":50}',
        b"not json",
        b'{"device_id":"t1","timestamp":"2025-01-01T00:00:00Z","temperature_celsius":22,"is_anomaly":true,"battery":9}',
        b'{"device_id":"t3","timestamp":"2025-01-01 00:00:12+02:00","temperature_celsius":NaN}',
        b"[1, 2, 3]",
        b"\xff\xfe\x00{}",
        b"",
        None,
        b'{"device_id":"t4","temperature_celsius":{"a":1},"motion_detected":"yes"}',
        b'{"device_id":"t5","timestamp":1742283138822}',
        b'{"device_id": "motion-sensor-000020", "timestamp": "2025-03-11T00:',
        b'{"device_id":12,"camera_status":true,"timestamp":"2025-01-01T00:00:19Z"}',
        b'{"device_id":"t6","temperature_celsius":"NaN","humidity_percent":1e40}',
    ]
    rows = [(p, 0, i, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1735689600) + F.col("offset"))
    )


def test_edge_messages(spark):
    readings = {r["offset"]: r for r in ops.readings_from_messages(_edge_messages(spark)).collect()}
    assert readings[0]["timestamp"].microsecond == 123456
    assert readings[2]["is_anomaly"] is False and readings[3]["is_anomaly"] is True
    assert readings[4]["temperature_celsius"] == 35.0 and readings[4]["is_anomaly"] is False
    assert readings[5]["temperature_celsius"] == 0.0 and readings[5]["humidity_percent"] == 0.0
    assert readings[6]["device_id"] is None and readings[6]["is_anomaly"] is True
    assert readings[7]["timestamp"] is None and readings[7]["temperature_celsius"] == 20.0
    assert readings[8]["temperature_celsius"] is None and readings[8]["humidity_percent"] == 50.0
    assert all(readings[9][c] is None for c in ("device_id", "timestamp", "temperature_celsius"))
    assert readings[9]["is_anomaly"] is False
    assert readings[10]["is_anomaly"] is False
    assert math.isnan(readings[11]["temperature_celsius"]) and readings[11]["is_anomaly"] is True
    assert readings[11]["timestamp"].hour == 22
    for offset in (12, 13, 14, 15, 18):
        assert readings[offset]["device_id"] is None
    assert readings[16]["device_id"] == "t4" and readings[16]["motion_detected"] is None
    assert readings[17]["timestamp"] is None
    assert readings[19]["device_id"] is None and readings[19]["camera_status"] is None
    assert readings[19]["timestamp"] is not None
    assert readings[20]["temperature_celsius"] is None and readings[20]["is_anomaly"] is False
    assert readings[20]["humidity_percent"] == float("inf")
    bad = {r["offset"]: r["timestamp_text"] for r in ops.bad_timestamps(_edge_messages(spark)).collect()}
    assert bad == {7: "not-a-time", 17: "1742283138822"}
    boolean = spark.createDataFrame([(b'{"timestamp":false}', 0, 0, None)], "value binary, partition int, offset long, timestamp timestamp")
    assert [r["timestamp_text"] for r in ops.bad_timestamps(boolean).collect()] == ["false"]
    failures = sorted(r["offset"] for r in ops.decode_failures(_edge_messages(spark)).collect())
    assert failures == [9, 12, 13, 14, 15, 18]


def test_payloads_that_need_a_closer_look(spark):
    """Made-up payloads with brackets, several values, or a nested object that repeats a key."""
    payloads = [
        b'{"device_id":"a","note":[1,{"b":2}]}', b'{"device_id":"b"}],"x":[{}', b'{"device_id":"c"}]} tail', b'{"device_id":"d"} {}',
        b'{"device_id":"e"},{}', b'{"device_id":"f","temperature_celsius":{"x":1,"x":2},"humidity_percent":5}', b' \n{"device_id":"g"}\r\n ',
        b'{"device_id":"h","note":"]"}', b'{"device_id":"i","motion_detected":"yes","humidity_percent":"5","camera_status":"on"}',
    ]
    messages = spark.createDataFrame([(p, 0, i, None) for i, p in enumerate(payloads)], "value binary, partition int, offset long, timestamp timestamp")
    rows = {r["offset"]: r for r in ops.decode_readings(messages).collect()}
    assert [rows[i]["device_id"] for i in range(9)] == ["a", None, None, None, None, "f", "g", "h", "i"]
    assert rows[5]["humidity_percent"] == 5 and rows[8]["humidity_percent"] is None and rows[8]["camera_status"] == "on"
    assert sorted(r["offset"] for r in ops.decode_failures(messages).collect()) == [1, 2, 3, 4]


def test_one_parse_settles_plain_payloads(spark, data_dir):
    parsed = tables.messages(spark, f"{data_dir}/sf0.001").select("value", parse_listed(F.col("value"), WIRE_SCHEMA).alias("listed"))
    plain = parsed.select(is_plain_object(F.col("value"), F.col("listed")).cast("int").alias("plain"))
    assert plain.agg(F.avg("plain")).first()[0] > 0.9


def test_iso_parser_rejects_loose_forms(spark):
    texts = ["2025-03-01", "2025", "2025-03-01T00:51", "2025-03-01T00:51:04 UTC", " 2025-03-01T00:51:04Z", "2025-02-30T00:00:00Z",
             "2025-03-01T00:51:04Z\n", "2025-03-01T00:51:04\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_instant(F.col("t")).alias("ts"))
    assert [r["ts"] for r in df.collect()] == [None] * len(texts)


def test_hot_redelivered_payload(spark):
    """A made-up payload delivered 3000 times over 4 partitions, plus a few singletons."""
    hot = b'{"device_id":"t1","temperature_celsius":20.5}'
    rows = [(hot, i % 4, i, None) for i in range(3000)]
    rows += [(f'{{"device_id":"s{i}"}}'.encode(), 9, i, None) for i in range(50)]
    rows += [(None, 8, 0, None), (None, 8, 1, None), (b"", 7, 0, None), (b"", 7, 1, None)]
    df = spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("offset") * 10 + F.col("partition"))
    )
    result = ops.redelivered_messages(df, rows_per_salt=200).collect()
    assert sorted(result) == sorted(ops.redelivered_messages(df).collect())
    assert len(result) == 2999 + 1
    firsts = {(r["first_partition"], r["first_offset"]) for r in result}
    assert firsts == {(0, 0), (7, 0)}
    assert len({(r["partition"], r["offset"]) for r in result}) == len(result)


def test_offset_gaps_across_bucket_boundaries(spark):
    """Made-up offsets with holes inside buckets, on bucket edges and spanning several buckets."""
    import random

    rng = random.Random(11)
    present = {}
    for partition in range(3):
        offsets = set(range(0, 500))
        for _ in range(25):
            start = rng.randrange(1, 480)
            for o in range(start, start + rng.randrange(1, 40)):
                offsets.discard(o)
        offsets |= {0, 499}
        offsets -= {63, 64, 127, 128, 129}
        present[partition] = sorted(offsets)
    rows = [(None, p, o, None) for p, offs in present.items() for o in offs]
    rows += [(None, 0, 7, None), (None, 0, 7, None)]
    df = spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp")
    expected = set()
    for p, offs in present.items():
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                expected.add((p, a + 1, b - 1, b - a - 1))
    for bucket in (1, 16, 64, 1 << 20):
        actual = {tuple(r) for r in ops.offset_gaps(df, bucket_size=bucket).collect()}
        assert actual == expected, bucket
