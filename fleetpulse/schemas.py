"""Declared schemas and fixed values shared by every job.

Schemas are always declared, never inferred: a message log or store read with
an inferred schema would change type when a dirty batch arrives.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Envelope of one broker message, as a Kafka source delivers it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("value", BinaryType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

# Keys a device may send in its JSON payload. All optional and nullable.
WIRE_SCHEMA = StructType(
    [
        StructField("device_id", StringType(), True),
        StructField("timestamp", StringType(), True),
        StructField("temperature_celsius", FloatType(), True),
        StructField("humidity_percent", FloatType(), True),
        StructField("motion_detected", BooleanType(), True),
        StructField("camera_status", StringType(), True),
    ]
)

# Extra keys sent by air-quality devices.
AIR_QUALITY_FIELDS = StructType(
    [
        StructField("co2_ppm", LongType(), True),
        StructField("pm25", DoubleType(), True),
        StructField("battery_pct", LongType(), True),
    ]
)

READING_FIELDS = [f.name for f in WIRE_SCHEMA.fields]

# One stored reading. `seq` is the store key; higher means inserted later.
STORE_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("device_id", StringType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("temperature_celsius", FloatType(), True),
        StructField("humidity_percent", FloatType(), True),
        StructField("motion_detected", BooleanType(), True),
        StructField("camera_status", StringType(), True),
        StructField("is_anomaly", BooleanType(), True),
        StructField("ingest_time", TimestampType(), True),
    ]
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

# A reading written by the ingest jobs, keyed on its message's (partition, offset).
INGESTED_COLUMNS = [
    "partition",
    "offset",
    "device_id",
    "timestamp",
    "temperature_celsius",
    "humidity_percent",
    "motion_detected",
    "camera_status",
    "is_anomaly",
    "ingest_time",
]

# Store keys already copied to the time-series store.
LEDGER_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("exported_at", TimestampType(), True),
    ]
)

# The log message that each stored reading came from.
SOURCE_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
    ]
)

# Default anomaly rule: temperature strictly above this, compared as 32-bit float.
ANOMALY_THRESHOLD_CELSIUS = 35.0

# Time-series measurement name and the tag used for a reading without a device.
MEASUREMENT = "iot_sensors"
UNKNOWN_DEVICE = "unknown"

# Dashboard result sizes: newest readings, newest anomalies, one device's
# temperatures, chart window, chart trend, table report.
RECENT_LIMIT = 100
ANOMALY_LIMIT = 50
DEVICE_LIMIT = 20
CHART_LIMIT = 30
TREND_LIMIT = 20
REPORT_LIMIT = 20

# Store layout: the ingest jobs partition the store by the UTC date of arrival.
INGEST_DATE = "ingest_date"
