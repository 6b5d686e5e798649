"""The scheduled dashboard refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.recent import INGEST_ORDER, recent_readings
from fleetpulse.operators.store import with_store_key
from fleetpulse.operators.summary import chart_summary, fleet_stats
from fleetpulse.plans import tables
from fleetpulse.plans.ingest import ingest_messages, read_ingested
from fleetpulse.schemas import INGEST_DATE
from fleetpulse.session import fresh_dir


def refresh(store: DataFrame, out_dir: str) -> DataFrame:
    """Write fleet stats, the chart summary and the newest-100 table from one store snapshot.

    `store` is one DataFrame whose file listing was taken once, when it was
    created, so all three results describe the same set of store files even
    while an ingest job appends new ones. Returns one row describing what was
    written.
    """
    spark = store.sparkSession
    fleet_stats(store).write.mode("errorifexists").parquet(f"{out_dir}/fleet_stats")
    chart_summary(store).write.mode("errorifexists").parquet(f"{out_dir}/chart_summary")
    recent_readings(store).write.mode("errorifexists").parquet(f"{out_dir}/recent_readings")
    stats = spark.read.parquet(f"{out_dir}/fleet_stats")
    chart = spark.read.parquet(f"{out_dir}/chart_summary")
    recent = spark.read.parquet(f"{out_dir}/recent_readings")
    return stats.select(
        "total_records",
        "anomalies",
        "avg_temperature",
        "active_devices",
        chart.select(F.size("temperature").cast("long")).scalar().alias("chart_points"),
        recent.select(F.count(F.lit(1))).scalar().alias("recent_rows"),
        recent.select(F.max("seq")).scalar().alias("newest_seq"),
        F.current_timestamp().alias("refreshed_at"),
    )


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled refresh: fleet stats, chart summary and newest-100 table from one snapshot."""
    return refresh(tables.store(spark, tables_dir), fresh_dir(spark, "refresh"))


def dashboard_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the message log, then summarise the store it made: fleet figures and the newest 30 temperatures.

    Also writes the store's newest 100 readings as a table, as a refresh does.
    Newest is what arrived last, by message time, log partition and offset.
    """
    store_path = fresh_dir(spark, "store")
    ingest_messages(tables.messages(spark, tables_dir), store_path)
    store = with_store_key(read_ingested(spark, store_path, with_date=True))
    recent = recent_readings(store, order=INGEST_ORDER).drop(INGEST_DATE)
    recent.write.mode("errorifexists").parquet(f"{fresh_dir(spark, 'log-dashboard')}/recent_readings")
    fleet = fleet_stats(store, include_devices=False).select("total_records", "anomalies", "active_devices", "avg_temperature")
    chart = chart_summary(store, order=INGEST_ORDER).select(
        "temperature", "timestamps", "devices",
        F.col("anomalies.normal").alias("recent_normal"), F.col("anomalies.anomaly").alias("recent_anomalies"),
    )
    one = F.lit(1).alias("_one")
    return fleet.select(one, "*").join(chart.select(one, "*"), "_one").drop("_one")
