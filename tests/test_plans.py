"""Physical plans: filters reach the scan, one scan per overview, no Python evaluation, bounded top-N."""

from __future__ import annotations

import pytest

from fleetpulse.operators.messages import readings_from_messages
from fleetpulse.plans import messages as message_jobs
from fleetpulse.plans import store as store_jobs
from fleetpulse.sources.tables import message_stream


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    assert "PushedFilters: [IsNotNull(is_anomaly), EqualTo(is_anomaly,true)]" in plan(store_jobs.only_anomalies(spark, path))
    assert "IsNotNull(temperature_celsius)" in plan(store_jobs.with_metric(spark, path))
    assert "EqualTo(device_id,thermostat-0042)" in plan(store_jobs.for_device(spark, path))


def test_overview_reads_the_store_once_and_only_needed_columns(spark, data_dir):
    text = plan(store_jobs.fleet_stats(spark, f"{data_dir}/sf0.001"))
    assert text.count("FileScan parquet") == 1 or text.count("Scan parquet") == 1
    assert "ReadSchema: struct<device_id:string,temperature_celsius:float,is_anomaly:boolean>" in text


def test_newest_n_has_no_global_sort(spark, data_dir):
    text = plan(store_jobs.recent_readings(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text
    per_device = plan(store_jobs.recent_per_device(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in per_device


@pytest.mark.parametrize(
    "job",
    [
        message_jobs.decode_readings,
        message_jobs.message_quality,
        message_jobs.bad_timestamps,
        message_jobs.offset_gaps,
        store_jobs.chart_summary,
        store_jobs.reading_report,
        store_jobs.last_reading_per_device,
    ],
)
def test_no_python_evaluation(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_unexported_anti_join_moves_keys_only(spark, data_dir):
    text = plan(store_jobs.unexported_readings(spark, f"{data_dir}/sf0.001"))
    assert "LeftAnti" in text and "LeftSemi" in text
    assert text.count("ReadSchema: struct<seq:bigint>") >= 2


def test_redelivery_join_is_salted_and_moves_no_payloads(spark, data_dir):
    text = plan(message_jobs.redelivered_messages(spark, f"{data_dir}/sf0.001"))
    assert "_salt" in text and "explode" in text.lower()
    assert "Window" not in text
    assert "sha2(value" in text and "hashpartitioning(value" not in text


@pytest.mark.parametrize("job", [store_jobs.anomaly_episodes, store_jobs.reporting_gaps])
def test_per_device_sequences_keep_no_copy_of_the_store(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    assert "Scan ExistingRDD" not in text
    per_device = [line for line in text.splitlines() if "windowspecdefinition(device_id" in line and "_bucket" not in line and "_slot" not in line]
    assert not per_device


def test_newest_n_finds_its_cut_off_from_the_order_column(spark, data_dir):
    text = plan(store_jobs.recent_readings(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<seq:bigint>" in text
    assert "PushedFilters: [Or(GreaterThanOrEqual(seq," in text


@pytest.mark.parametrize("job", [message_jobs.decode_readings, message_jobs.bad_timestamps])
def test_decoding_is_narrow(spark, data_dir, job):
    assert "Exchange" not in plan(job(spark, f"{data_dir}/sf0.001"))


def test_message_streams_are_not_shuffled(spark, data_dir, tmp_path):
    readings = readings_from_messages(message_stream(spark, f"{data_dir}/sf0.001/sensor_messages.parquet*"))
    query = readings.writeStream.format("noop").option("checkpointLocation", str(tmp_path)).trigger(availableNow=True).start()
    query.awaitTermination()
    assert "Exchange" not in query._jsq.explainInternal(False)
