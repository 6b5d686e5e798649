"""Property checks over generated stores: decode undoes encode, counts add up."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.operators.export import publish_readings
from fleetpulse.operators.messages import decode_extended, decode_failures, readings_from_messages
from fleetpulse.operators.summary import active_devices, device_counts, recent_anomaly_split, total_records
from fleetpulse.schemas import STORE_SCHEMA
from tests import python_decoder

# Generated device ids, including made-up odd ones: spaces, commas, '=', case, non-ASCII, very long.
DEVICES = st.one_of(
    st.none(),
    st.sampled_from(["thermostat-0042", " thermostat-0042", "THERMOSTAT-0042", "lab sensor,rack=00", "capteur-é", "x" * 320]),
    st.text(min_size=0, max_size=12),
)
FLOATS = st.one_of(st.none(), st.floats(width=32, allow_infinity=False, allow_nan=True))
TIMES = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1), timezones=st.just(dt.timezone.utc)),
)
READING = st.tuples(DEVICES, TIMES, FLOATS, FLOATS, st.one_of(st.none(), st.booleans()), st.one_of(st.none(), st.text(max_size=8)), st.booleans())


def _store(spark, readings):
    rows = [
        (i + 1, d, t, temp, hum, motion, cam, flag, dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=i))
        for i, (d, t, temp, hum, motion, cam, flag) in enumerate(readings)
    ]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def _same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(readings=st.lists(READING, min_size=0, max_size=40))
def test_decode_undoes_publish_and_counts_add_up(spark, readings):
    store = _store(spark, readings)
    messages = publish_readings(store).select(
        "value", F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.current_timestamp().alias("timestamp")
    )
    decoded = {r["offset"]: r for r in readings_from_messages(messages).collect()}
    for r in store.collect():
        back = decoded[r["seq"]]
        assert back["device_id"] == r["device_id"]
        assert back["timestamp"] == r["timestamp"]
        assert _same_float(back["temperature_celsius"], r["temperature_celsius"])
        assert _same_float(back["humidity_percent"], r["humidity_percent"])
        assert back["motion_detected"] == r["motion_detected"]
        assert back["camera_status"] == r["camera_status"]

    total = total_records(store).collect()[0][0]
    counts = device_counts(store).collect()
    assert sum(c["count"] for c in counts) == total == len(readings)
    assert active_devices(store).collect()[0][0] == len(counts) == len({r[0] for r in readings})
    split = recent_anomaly_split(store).collect()[0]
    with_temperature = sum(1 for r in readings if r[2] is not None)
    assert split["normal"] + split["anomaly"] == min(30, with_temperature)


KEYS = [
    "device_id",
    "timestamp",
    "temperature_celsius",
    "humidity_percent",
    "motion_detected",
    "camera_status",
    "co2_ppm",
    "pm25",
    "battery_pct",
    "note",
]
JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_infinity=False, allow_nan=True),
    st.text(max_size=10),
    st.sampled_from(["2025-03-01T00:00:00Z", "2025-03-01 00:00:00.5+02:00", "not-a-time", "36.5", "NaN", "yes"]),
    st.lists(st.integers(), max_size=2),
)
# Generated payloads: JSON objects with typed and mistyped keys, and made-up broken bytes.
PAYLOADS = st.one_of(
    st.dictionaries(st.sampled_from(KEYS), JSON_VALUES, max_size=7).map(lambda d: json.dumps(d).encode()),
    st.binary(max_size=20),
    st.text(max_size=20).map(lambda t: t.encode("utf-8")),
    st.sampled_from([
        b'{"device_id":"a"} junk', b'{"device_id":"a"}{"device_id":"b"}', b"{'device_id':'a'}", b'{"device_id":"a"},{}',
        b'{}],"w":[{}', b'{},"w":{}', b'{}} x', b'{}]} x', b' {"device_id":"a"}\n',
        b'{"timestamp":1740787200.50}', b'{"timestamp" : 1.5e12}', b'{"device_id":"\\"timestamp\\":2.50","timestamp":-2.5}',
    ]),
    st.none(),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(payloads=st.lists(PAYLOADS, min_size=1, max_size=30))
def test_decoding_matches_python_on_generated_payloads(spark, payloads):
    rows = [(p, 0, i, None) for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp")
    decoded = {r["offset"]: tuple(r)[2:] for r in decode_extended(messages).collect()}
    failures = {r["offset"] for r in decode_failures(messages).collect()}
    assert failures == {i for i, p in enumerate(payloads) if python_decoder.payload_object(p) is None}
    for i, p in enumerate(payloads):
        expected = python_decoder.decode_extended(p)
        got = decoded[i]
        assert len(got) == len(expected)
        for a, b in zip(got, expected):
            if isinstance(b, float):
                assert _same_float(a, b), (p, got, expected)
            else:
                assert a == b, (p, got, expected)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(values=st.lists(st.floats(width=32, allow_nan=False, allow_infinity=False), min_size=1, max_size=60))
def test_float_text_is_shortest_for_generated_floats(spark, values):
    import numpy as np

    from fleetpulse.functions.formats import float_text

    def shortest(v: float) -> str:
        text = np.format_float_positional(np.float32(v), unique=True, trim="0")
        return text if "." in text and not text.endswith(".") else text.rstrip(".") + ".0"

    values = [*values, 1.401298464324817e-45, 7.006492321624085e-45, 247711056.0, 0.1]
    df = spark.createDataFrame([(v,) for v in values], "v float").select(float_text(F.col("v")).alias("t"))
    for value, got in zip(values, [r["t"] for r in df.collect()]):
        want, exact = shortest(value), Decimal(float(np.float32(value)))
        # Two texts of the same length can lie equally near the value; either is right.
        tie = len(got) == len(want) and abs(Decimal(got) - exact) == abs(Decimal(want) - exact)
        assert got == want or tie and np.float32(got) == np.float32(value)
