"""What is normal for a device, and when it saw activity: judged by event time, late readings included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timeparse import utc_date


def baseline_anomalies(store: DataFrame, days: int = 7, least: int = 20, spread: float = 3.0) -> DataFrame:
    """Temperatures over `spread` standard deviations from the mean of their device's past `days` days.

    The baseline leaves out the reading's own UTC day. With fewer than `least`
    readings, or only equal ones, it says nothing. Each device's day is
    summed up once, and baselines are put together from those sums, so no
    reading is compared with another.
    """
    temperature = F.col("temperature_celsius").cast("double")
    finite = F.col("temperature_celsius").isNotNull() & ~F.isnan(temperature) & (F.abs(temperature) < float("inf"))
    readings = store.where(finite & F.col("timestamp").isNotNull()).select(
        "seq", "device_id", "timestamp", "temperature_celsius", F.unix_date(utc_date(F.col("timestamp"))).alias("_day")
    )
    daily = readings.groupBy("device_id", "_day").agg(
        F.count(F.lit(1)).alias("n"), F.avg(temperature).alias("mean"), F.var_pop(temperature).alias("variance"),
        F.min(temperature).alias("low"), F.max(temperature).alias("high"),
    )
    past = Window.partitionBy("device_id").orderBy("_day").rangeBetween(-days, -1)
    earlier = daily.select(
        "device_id", "_day", F.sum("n").over(past).alias("_n"), F.min("low").over(past).alias("_low"),
        F.max("high").over(past).alias("_high"), F.collect_list(F.struct("n", "mean", "variance")).over(past).alias("_days"),
    ).where((F.col("_n") >= least) & (F.col("_low") < F.col("_high")))

    def total(term):
        return F.aggregate("_days", F.lit(0.0), lambda sum_, day: sum_ + day["n"] * term(day))

    baselines = earlier.withColumn("baseline_mean", total(lambda day: day["mean"]) / F.col("_n")).select(
        F.col("device_id").alias("_device"), F.col("_day").alias("_on"), "baseline_mean",
        F.sqrt(total(lambda day: day["variance"] + F.pow(day["mean"] - F.col("baseline_mean"), 2)) / F.col("_n"))
        .alias("baseline_stddev"),
    )
    same = F.col("device_id").eqNullSafe(F.col("_device")) & (F.col("_day") == F.col("_on"))
    return (
        readings.join(baselines, same)
        .where(F.abs(temperature - F.col("baseline_mean")) > spread * F.col("baseline_stddev"))
        .select("seq", "device_id", "timestamp", "temperature_celsius", "baseline_mean", "baseline_stddev")
    )


def motion_sessions(store: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each device's detections of motion in sessions; a pause of over `gap_seconds` ends one.

    Detections within one time slot of `gap_seconds` always share a session,
    so each slot is reduced to its first, last and count on the map side, and
    only slots are put in order.
    """
    gap = gap_seconds * 1_000_000
    slots = (
        store.where(F.col("motion_detected") & F.col("timestamp").isNotNull())
        .groupBy("device_id", F.floor(F.unix_micros("timestamp") / F.lit(gap)).alias("_slot"))
        .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    in_time = Window.partitionBy("device_id").orderBy("_slot")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_time))
    numbered = slots.withColumn("_starts", F.coalesce(pause > gap, F.lit(True))).withColumn(
        "_session", F.count_if("_starts").over(in_time)
    )
    return numbered.groupBy("device_id", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("detections")
    ).drop("_session")
