"""Device histories, export coverage and store repairs against SQL or a plain-Python decoder."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from fleetpulse.operators.export import export_coverage, keys_in_ranges
from fleetpulse.operators.repair import repair_readings
from fleetpulse.plans import cleanup
from fleetpulse.plans import tables
from fleetpulse.schemas import STORE_COLUMNS
from tests import python_decoder as ref
from tests.helpers import  spark_rows

FOLDERS = ["odd", "sf0.01"]


def test_coverage_runs_cross_many_ranges(spark):
    flags = [True] * 7 + [False] + [True] * 40 + [False] * 23 + [True, False, True]
    store = spark.createDataFrame([(3 * i,) for i in range(len(flags))], "seq long")
    ledger = spark.createDataFrame([(3 * i,) for i, done in enumerate(flags) if done] * 2 + [(1,)], "seq long")
    want = [(0, 18, True, 7), (21, 21, False, 1), (24, 141, True, 40), (144, 210, False, 23), (213, 213, True, 1), (216, 216, False, 1), (219, 219, True, 1)]
    for size in (2, 5, 16, 1000):
        assert sorted(map(tuple, export_coverage(store, ledger, size).collect())) == want
    assert [r[2:] for r in export_coverage(store, ledger.limit(0)).collect()] == [(False, len(flags))]
    assert export_coverage(store.limit(0), ledger).count() == 0


def test_coverage_has_few_ranges_however_far_apart_keys_are(spark):
    store = spark.range(0, 1000, 1, 3).select((F.col("id") * (1 << 41) + (1 << 57)).alias("seq"))
    ranges = keys_in_ranges(store, 250).groupBy("_bucket").agg(F.min("seq"), F.max("seq"), F.count("*")).orderBy("_bucket").collect()
    assert 1 < len(ranges) <= 4 and sum(r[3] for r in ranges) == 1000
    assert all(a[2] < b[1] for a, b in zip(ranges, ranges[1:]))
    found = export_coverage(store, store.where(F.col("seq") < 600 * (1 << 41) + (1 << 57)), 250).collect()
    assert sorted((r["exported"], r["readings"]) for r in found) == [(False, 400), (True, 600)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_repaired_store_has_one_reading_a_message(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    repaired = cleanup.repair_store(spark, path)
    sources = {r["seq"]: (r["partition"], r["offset"]) for r in tables.sources(spark, path).collect()}
    firsts = {}
    for seq in sorted(r["seq"] for r in tables.store(spark, path).select("seq").collect()):
        firsts.setdefault(sources.get(seq, ("none", seq)), seq)
    rows = repaired.collect()
    kept = {r["seq"] for r in rows if r["seq"] is not None}
    assert kept == {*firsts.values()}
    added = {(r["partition"], r["offset"]): r for r in rows if r["seq"] is None}
    messages = {(m["partition"], m["offset"]): m for m in tables.messages(spark, path).collect()}
    assert added.keys() == messages.keys() - firsts.keys() and len(added) == sum(r["seq"] is None for r in rows)
    for key, r in added.items():
        device, _, temperature, *_ = ref.decode(messages[key]["value"])
        assert r["device_id"] == device and r["ingest_time"] == messages[key]["timestamp"]
        assert (r["temperature_celsius"] is None) == (temperature is None)
    again = repair_readings(repaired, tables.messages(spark, path))
    assert sorted(map(repr, spark_rows(again))) == sorted(map(repr, spark_rows(repaired)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfilled_values_come_from_the_messages(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    found = cleanup.backfill_air_quality(spark, path)
    assert sorted(map(repr, spark_rows(found.select(*STORE_COLUMNS)))) == sorted(map(repr, spark_rows(tables.store(spark, path))))
    sources = {r["seq"]: (r["partition"], r["offset"]) for r in tables.sources(spark, path).collect()}
    messages = {(m["partition"], m["offset"]): m["value"] for m in tables.messages(spark, path).collect()}
    for r in found.collect():
        values = ref.decode_extended(messages.get(sources.get(r["seq"])))[6:]
        for name, want in zip(("co2_ppm", "pm25", "battery_pct"), values):
            assert r[name] == want or (want != want and math.isnan(r[name])), (r["seq"], name)
