"""Read-only jobs over the reading store and the export ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import behaviour
from fleetpulse.operators import export as export_ops
from fleetpulse.operators import recent as recent_ops
from fleetpulse.operators import store as store_ops
from fleetpulse.operators import summary as summary_ops
from fleetpulse.plans import tables

# The device the dashboard's device panel follows unless told otherwise.
WATCHED_DEVICE = "thermostat-0042"

# A stricter anomaly rule offered alongside the default threshold: warm or humid.
HEAT_OR_HUMIDITY_RULE = "temperature_celsius > 30.0 OR humidity_percent > 65.0"


def scan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store with its declared schema."""
    return store_ops.scan_readings(tables.store(spark, tables_dir))


def only_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings whose stored flag is true."""
    return store_ops.only_anomalies(tables.store(spark, tables_dir))


def with_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings that carry a temperature."""
    return store_ops.with_metric(tables.store(spark, tables_dir))


def for_device(spark: SparkSession, tables_dir: str, device_id: str = WATCHED_DEVICE) -> DataFrame:
    """Stored readings of one device, matched exactly."""
    return store_ops.for_device(tables.store(spark, tables_dir), device_id)


def with_device_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's device family: thermostat, motion or other."""
    return store_ops.with_device_kind(tables.store(spark, tables_dir))


def flag_with_rule(spark: SparkSession, tables_dir: str, rule: str = HEAT_OR_HUMIDITY_RULE) -> DataFrame:
    """Each reading re-flagged with a user rule instead of the fixed threshold."""
    return store_ops.flag_with_rule(tables.store(spark, tables_dir), rule)


def late_readings(spark: SparkSession, tables_dir: str, max_lag_seconds: float = 3600.0) -> DataFrame:
    """Readings whose event time lags their ingest time by more than an hour (by default)."""
    return store_ops.late_readings(tables.store(spark, tables_dir), max_lag_seconds)


def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of readings with identical content under different store keys."""
    return store_ops.repeated_readings(tables.store(spark, tables_dir))


def recent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 100 readings of any kind, newest first."""
    return recent_ops.recent_readings(tables.store(spark, tables_dir))


def recent_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 50 anomalous readings, newest first."""
    return recent_ops.recent_anomalies(tables.store(spark, tables_dir))


def device_temperature(spark: SparkSession, tables_dir: str, device_id: str = WATCHED_DEVICE) -> DataFrame:
    """The newest 20 temperature readings of one device."""
    return recent_ops.device_temperature(tables.store(spark, tables_dir), device_id)


def recent_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 30 temperature readings across the fleet."""
    return recent_ops.recent_temperatures(tables.store(spark, tables_dir))


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 20 temperature readings with UTC time-of-day labels for a chart."""
    return recent_ops.temperature_trend(tables.store(spark, tables_dir))


def recent_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's newest 20 temperature readings, numbered from the newest."""
    return recent_ops.recent_per_device(tables.store(spark, tables_dir))


def last_reading_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's newest reading and its reading count, for last-seen status."""
    return recent_ops.last_reading_per_device(tables.store(spark, tables_dir))


def reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 20 readings as a labelled table for people to read."""
    return recent_ops.reading_report(tables.store(spark, tables_dir))


def total_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored readings, all-null ones included."""
    return summary_ops.total_records(tables.store(spark, tables_dir))


def anomaly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of readings flagged as anomalies."""
    return summary_ops.anomaly_count(tables.store(spark, tables_dir))


def device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per device group (the null id is one group)."""
    return summary_ops.device_counts(tables.store(spark, tables_dir))


def avg_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature over all temperature readings, to two decimals."""
    return summary_ops.avg_temperature(tables.store(spark, tables_dir))


def active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of device groups ever seen."""
    return summary_ops.active_devices(tables.store(spark, tables_dir))


def approx_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct device ids, for very large fleets."""
    return summary_ops.approx_active_devices(tables.store(spark, tables_dir))


def fleet_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row fleet overview: totals, anomalies, device list, mean temperature, device count."""
    return summary_ops.fleet_stats(tables.store(spark, tables_dir))


def device_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device readings, anomalies, temperature count and mean, first and last key."""
    return summary_ops.device_summary(tables.store(spark, tables_dir))


def kind_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, anomalies, devices and mean temperature per device family."""
    return summary_ops.kind_summary(tables.store(spark, tables_dir))


def busiest_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten devices with the most readings."""
    return summary_ops.busiest_devices(tables.store(spark, tables_dir))


def recent_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per device among the newest 30 temperature readings."""
    return summary_ops.recent_device_counts(tables.store(spark, tables_dir))


def recent_anomaly_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal and anomalous counts among the newest 30 temperature readings."""
    return summary_ops.recent_anomaly_split(tables.store(spark, tables_dir))


def recent_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned temperature and time lists of the newest 30 temperature readings."""
    return summary_ops.recent_series(tables.store(spark, tables_dir))


def chart_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard chart record built from the newest 30 temperature readings."""
    return summary_ops.chart_summary(tables.store(spark, tables_dir))


def to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as a time-series point: one tag, up to four fields, event time."""
    return export_ops.to_points(tables.store(spark, tables_dir))


def unexported_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings whose key is not in the export ledger."""
    return export_ops.unexported_readings(tables.store(spark, tables_dir), tables.ledger(spark, tables_dir))


def ledger_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger keys that match no stored reading."""
    return export_ops.ledger_orphans(tables.ledger(spark, tables_dir), tables.store(spark, tables_dir))


def export_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the export lags the store: exported, unexported, oldest unexported, orphans."""
    return export_ops.export_backlog(tables.store(spark, tables_dir), tables.ledger(spark, tables_dir))


# SQL (DuckDB dialect) stating what each store job returns, with the tables
# visible as views under their own names; the tests compare the jobs with it.

SCAN_READINGS_SQL = "SELECT * FROM reading_store"

ONLY_ANOMALIES_SQL = "SELECT * FROM reading_store WHERE is_anomaly"

WITH_METRIC_SQL = "SELECT * FROM reading_store WHERE temperature_celsius IS NOT NULL"

FOR_DEVICE_SQL = "SELECT * FROM reading_store WHERE device_id = 'thermostat-0042'"

WITH_DEVICE_KIND_SQL = """
SELECT seq, device_id,
       CASE WHEN contains(device_id, 'thermostat') THEN 'thermostat'
            WHEN contains(device_id, 'motion') THEN 'motion'
            ELSE 'other' END AS device_kind
FROM reading_store
"""

FLAG_WITH_RULE_SQL = """
SELECT seq, coalesce(temperature_celsius > 30.0 OR humidity_percent > 65.0, false) AS is_anomaly
FROM reading_store
"""

LATE_READINGS_SQL = """
SELECT seq, device_id, timestamp, ingest_time,
       CAST(epoch_us(ingest_time) - epoch_us(timestamp) AS DOUBLE) / 1000000.0 AS lag_seconds
FROM reading_store
WHERE timestamp IS NOT NULL AND epoch_us(ingest_time) - epoch_us(timestamp) > 3600000000
"""

REPEATED_READINGS_SQL = """
SELECT min(seq) AS first_seq, device_id, timestamp, CAST(count(*) AS BIGINT) AS copies, max(seq) AS last_seq
FROM reading_store
GROUP BY device_id, timestamp, temperature_celsius, humidity_percent, motion_detected, camera_status
HAVING count(*) > 1
"""

RECENT_READINGS_SQL = "SELECT * FROM reading_store ORDER BY seq DESC LIMIT 100"

RECENT_ANOMALIES_SQL = "SELECT * FROM reading_store WHERE is_anomaly ORDER BY seq DESC LIMIT 50"

DEVICE_TEMPERATURE_SQL = """
SELECT * FROM reading_store
WHERE device_id = 'thermostat-0042' AND temperature_celsius IS NOT NULL
ORDER BY seq DESC LIMIT 20
"""

RECENT_TEMPERATURES_SQL = """
SELECT * FROM reading_store WHERE temperature_celsius IS NOT NULL ORDER BY seq DESC LIMIT 30
"""

TEMPERATURE_TREND_SQL = """
SELECT seq, device_id, temperature_celsius, strftime(timezone('UTC', timestamp), '%H:%M:%S') AS time_label
FROM reading_store WHERE temperature_celsius IS NOT NULL ORDER BY seq DESC LIMIT 20
"""

RECENT_PER_DEVICE_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY seq DESC) AS INTEGER) AS position
  FROM reading_store WHERE temperature_celsius IS NOT NULL
) WHERE position <= 20
"""

LAST_READING_PER_DEVICE_SQL = """
SELECT r.*, g.readings
FROM (SELECT max(seq) AS last_seq, CAST(count(*) AS BIGINT) AS readings FROM reading_store GROUP BY device_id) g
JOIN reading_store r ON r.seq = g.last_seq
"""

TOTAL_RECORDS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_records FROM reading_store"

ANOMALY_COUNT_SQL = "SELECT CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomalies FROM reading_store"

DEVICE_COUNTS_SQL = "SELECT device_id, CAST(count(*) AS BIGINT) AS count FROM reading_store GROUP BY device_id"

AVG_TEMPERATURE_SQL = """
SELECT coalesce(round(avg(CAST(temperature_celsius AS DOUBLE)), 2), 0.0) AS avg_temperature FROM reading_store
"""

ACTIVE_DEVICES_SQL = """
SELECT CAST(count(DISTINCT device_id) + coalesce(max(CASE WHEN device_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
       AS active_devices
FROM reading_store
"""

DEVICE_SUMMARY_SQL = """
SELECT device_id,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomalies,
       CAST(count(temperature_celsius) AS BIGINT) AS temperature_readings,
       avg(CAST(temperature_celsius AS DOUBLE)) AS avg_temperature,
       min(seq) AS first_seq,
       max(seq) AS last_seq
FROM reading_store GROUP BY device_id
"""

KIND_SUMMARY_SQL = """
SELECT device_kind,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomalies,
       CAST(count(DISTINCT device_id) + max(CASE WHEN device_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS devices,
       avg(CAST(temperature_celsius AS DOUBLE)) AS avg_temperature
FROM (
  SELECT *, CASE WHEN contains(device_id, 'thermostat') THEN 'thermostat'
                 WHEN contains(device_id, 'motion') THEN 'motion'
                 ELSE 'other' END AS device_kind
  FROM reading_store
) GROUP BY device_kind
"""

BUSIEST_DEVICES_SQL = """
SELECT device_id, readings, CAST(row_number() OVER (ORDER BY readings DESC, device_id) AS INTEGER) AS position
FROM (
  SELECT device_id, CAST(count(*) AS BIGINT) AS readings
  FROM reading_store WHERE device_id IS NOT NULL GROUP BY device_id
  ORDER BY readings DESC, device_id LIMIT 10
)
"""

RECENT_DEVICE_COUNTS_SQL = """
SELECT coalesce(device_id, 'unknown') AS device_id, CAST(count(*) AS BIGINT) AS count
FROM (SELECT * FROM reading_store WHERE temperature_celsius IS NOT NULL ORDER BY seq DESC LIMIT 30)
GROUP BY coalesce(device_id, 'unknown')
"""

RECENT_ANOMALY_SPLIT_SQL = """
SELECT CAST(count(*) FILTER (WHERE NOT coalesce(is_anomaly, false)) AS BIGINT) AS normal,
       CAST(count(*) FILTER (WHERE coalesce(is_anomaly, false)) AS BIGINT) AS anomaly
FROM (SELECT * FROM reading_store WHERE temperature_celsius IS NOT NULL ORDER BY seq DESC LIMIT 30)
"""

TO_POINTS_SQL = """
SELECT 'iot_sensors' AS measurement, coalesce(device_id, 'unknown') AS device_id,
       CAST(temperature_celsius AS DOUBLE) AS temperature, CAST(humidity_percent AS DOUBLE) AS humidity,
       motion_detected AS motion, is_anomaly AS anomaly, seq, timestamp AS time
FROM reading_store
"""

UNEXPORTED_READINGS_SQL = """
SELECT * FROM reading_store r WHERE NOT EXISTS (SELECT 1 FROM export_ledger l WHERE l.seq = r.seq)
"""

LEDGER_ORPHANS_SQL = """
SELECT seq, CAST(count(*) AS BIGINT) AS times_recorded, min(exported_at) AS first_exported_at
FROM export_ledger l
WHERE NOT EXISTS (SELECT 1 FROM reading_store r WHERE r.seq = l.seq)
GROUP BY seq
"""

EXPORT_BACKLOG_SQL = """
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM reading_store r WHERE EXISTS (SELECT 1 FROM export_ledger l WHERE l.seq = r.seq)) AS exported,
  (SELECT CAST(count(*) AS BIGINT) FROM reading_store r WHERE NOT EXISTS (SELECT 1 FROM export_ledger l WHERE l.seq = r.seq)) AS unexported,
  (SELECT min(ingest_time) FROM reading_store r WHERE NOT EXISTS (SELECT 1 FROM export_ledger l WHERE l.seq = r.seq)) AS oldest_unexported,
  (SELECT CAST(count(DISTINCT seq) AS BIGINT) FROM export_ledger l WHERE NOT EXISTS (SELECT 1 FROM reading_store r WHERE r.seq = l.seq)) AS orphans
"""


def silent_devices(spark: SparkSession, tables_dir: str, max_silence_seconds: float = 6 * 3600.0) -> DataFrame:
    """Devices quiet for over six hours (by default) before the store's newest arrival."""
    return summary_ops.silent_devices(tables.store(spark, tables_dir), max_silence_seconds)


def hourly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device hourly temperature statistics by event time."""
    return summary_ops.hourly_temperature(tables.store(spark, tables_dir))


SILENT_DEVICES_SQL = """
SELECT device_id, last_seq, last_ingest_time, readings, silent_seconds FROM (
  SELECT device_id, max(seq) AS last_seq, max(ingest_time) AS last_ingest_time, CAST(count(*) AS BIGINT) AS readings,
         CAST((SELECT epoch_us(max(ingest_time)) FROM reading_store) - epoch_us(max(ingest_time)) AS DOUBLE) / 1000000.0
           AS silent_seconds
  FROM reading_store WHERE device_id IS NOT NULL GROUP BY device_id
) WHERE silent_seconds > 21600
"""

HOURLY_TEMPERATURE_SQL = """
SELECT device_id, to_timestamp(CAST(floor(epoch_us(timestamp) / 3600000000) AS BIGINT) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS readings,
       avg(CAST(temperature_celsius AS DOUBLE)) AS avg_temperature,
       min(CAST(temperature_celsius AS DOUBLE)) AS min_temperature,
       max(CAST(temperature_celsius AS DOUBLE)) AS max_temperature,
       CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomalies
FROM reading_store WHERE timestamp IS NOT NULL AND temperature_celsius IS NOT NULL
GROUP BY device_id, hour_start
"""


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive anomalous readings per device."""
    return summary_ops.anomaly_episodes(tables.store(spark, tables_dir))


ANOMALY_EPISODES_SQL = """
SELECT device_id, min(seq) AS start_seq, max(seq) AS end_seq, CAST(count(*) AS BIGINT) AS readings,
       max(CAST(temperature_celsius AS DOUBLE)) AS max_temperature,
       arg_min_null(timestamp, seq) AS first_time, arg_max_null(timestamp, seq) AS last_time
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq)
              - row_number() OVER (PARTITION BY device_id, is_anomaly ORDER BY seq) AS island
      FROM reading_store WHERE device_id IS NOT NULL)
WHERE is_anomaly GROUP BY device_id, island
"""


def reporting_gaps(spark: SparkSession, tables_dir: str, min_gap_seconds: float = 6 * 3600.0) -> DataFrame:
    """Silent periods per device: consecutive readings more than six hours apart in event time."""
    return summary_ops.reporting_gaps(tables.store(spark, tables_dir), min_gap_seconds)


REPORTING_GAPS_SQL = """
SELECT device_id, timestamp AS gap_start, next_time AS gap_end,
       CAST(epoch_us(next_time) - epoch_us(timestamp) AS DOUBLE) / 1000000.0 AS gap_seconds,
       seq AS before_seq, next_seq AS after_seq
FROM (
  SELECT device_id, timestamp, seq,
         lead(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp, seq) AS next_time,
         lead(seq) OVER (PARTITION BY device_id ORDER BY timestamp, seq) AS next_seq
  FROM reading_store WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
) WHERE next_time IS NOT NULL AND epoch_us(next_time) - epoch_us(timestamp) > 21600000000
"""


def store_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that were never stored, and those stored more than once."""
    return store_ops.reconcile_with_log(tables.sources(spark, tables_dir), tables.messages(spark, tables_dir))


STORE_LOG_RECONCILIATION_SQL = """
SELECT partition, "offset", CAST(coalesce(readings, 0) AS BIGINT) AS stored, first_seq
FROM (SELECT DISTINCT partition, "offset" FROM sensor_messages)
FULL JOIN (SELECT partition, "offset", count(*) AS readings, min(seq) AS first_seq FROM reading_source GROUP BY ALL)
  USING (partition, "offset")
WHERE readings IS NULL OR readings > 1
"""


def device_baseline_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures that are unusual for their own device, judged by its past week."""
    return behaviour.baseline_anomalies(tables.store(spark, tables_dir))


DEVICE_BASELINE_ANOMALIES_SQL = """
WITH readings AS (
  SELECT seq, device_id, timestamp, temperature_celsius, CAST(temperature_celsius AS DOUBLE) AS t,
         CAST(floor(epoch_us(timestamp) / 86400000000) AS BIGINT) AS day
  FROM reading_store WHERE timestamp IS NOT NULL AND isfinite(temperature_celsius)
), baselines AS (
  SELECT d.device_id, d.day, avg(r.t) AS baseline_mean, stddev_pop(r.t) AS baseline_stddev
  FROM (SELECT DISTINCT device_id, day FROM readings) d
  JOIN readings r ON r.device_id IS NOT DISTINCT FROM d.device_id AND r.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY d.device_id, d.day HAVING count(*) >= 20 AND min(r.t) < max(r.t)
)
SELECT seq, r.device_id, timestamp, temperature_celsius, baseline_mean, baseline_stddev
FROM readings r JOIN baselines b ON r.device_id IS NOT DISTINCT FROM b.device_id AND r.day = b.day
WHERE abs(t - baseline_mean) > 3 * baseline_stddev
"""


def motion_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motion sensor's detections in sessions, ended by a pause of over 30 minutes."""
    return behaviour.motion_sessions(tables.store(spark, tables_dir))


MOTION_SESSIONS_SQL = """
SELECT device_id, min(timestamp) AS session_start, max(timestamp) AS session_end, CAST(count(*) AS BIGINT) AS detections
FROM (
  SELECT device_id, timestamp, sum(starts) OVER (PARTITION BY device_id ORDER BY timestamp) AS session
  FROM (
    SELECT device_id, timestamp,
           CASE WHEN epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp))
                     <= 1800000000 THEN 0 ELSE 1 END AS starts
    FROM reading_store WHERE motion_detected AND timestamp IS NOT NULL
  )
) GROUP BY device_id, session
"""


def export_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stretches of the store the time-series copy has, and which it lacks."""
    return export_ops.export_coverage(tables.store(spark, tables_dir), tables.ledger(spark, tables_dir))


EXPORT_COVERAGE_SQL = """
WITH flagged AS (SELECT seq, seq IN (SELECT seq FROM export_ledger) AS exported FROM reading_store),
numbered AS (SELECT *, row_number() OVER (ORDER BY seq) - row_number() OVER (PARTITION BY exported ORDER BY seq) AS run FROM flagged)
SELECT min(seq) AS first_seq, max(seq) AS last_seq, exported, count(*) AS readings FROM numbered GROUP BY exported, run
"""
