"""Devices that overheat at the same time.

A shared cause makes thousands of devices overheat together, so episodes are
never paired with each other. How many devices have an episode within a span
of time follows from three counts: episodes begun by its end, less those over
before its start, less the pauses between two episodes of one device that lie
inside the span, as such a device would count once more for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timeparse import utc_date
from fleetpulse.operators.history import earlier_days, join_devices
from fleetpulse.session import checkpoint_root

_CELL_BITS = 26  # running counts are kept per 2^26 microseconds, about a minute


def heat_episodes(store: DataFrame) -> DataFrame:
    """Longest unbroken runs of anomalies among a device's temperature readings, by event time.

    Returns `seq` (of the first reading), `device_id`, `episode_start` and
    `episode_end`. Readings without a temperature or event time do not count;
    null is a device of its own. Runs are found per UTC day and joined up
    over midnight, so a device that sends most readings is spread over tasks.
    """
    rows = store.where(F.col("temperature_celsius").isNotNull() & F.col("timestamp").isNotNull()).select(
        "seq", "device_id", "timestamp", utc_date(F.col("timestamp")).alias("_day"),
        F.coalesce("is_anomaly", F.lit(False)).alias("_hot"),
    )
    in_day = Window.partitionBy("device_id", "_day").orderBy("timestamp", "seq")
    # The anomalies of a run have the same number of normal readings before them.
    pieces = (
        rows.withColumn("_normal", F.count_if(~F.col("_hot")).over(in_day)).where("_hot")
        .groupBy("device_id", "_day", "_normal")
        .agg(F.min(F.struct("timestamp", "seq")).alias("_first"), F.max("timestamp").alias("_last"))
    )
    days = rows.groupBy("device_id", "_day").agg(F.count_if(~F.col("_hot")).alias("_n")).select(
        "device_id", "_day", F.coalesce(F.sum("_n").over(earlier_days()), F.lit(0)).alias("_before")
    )
    return (
        join_devices(pieces, days, "_day").groupBy("device_id", (F.col("_before") + F.col("_normal")).alias("_run"))
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("episode_end"))
        .select("_first.seq", "device_id", F.col("_first.timestamp").alias("episode_start"), "episode_end")
    )


def _pauses(episodes: DataFrame) -> DataFrame:
    """Time from the end of each episode to the start of its device's next one, as `_low` and `_high`."""
    dated = episodes.withColumn("_day", utc_date(F.col("episode_start")))
    last = dated.groupBy("device_id", "_day").agg(F.max("_end").alias("_end")).select(
        "device_id", "_day", F.max("_end").over(earlier_days()).alias("_before")
    )
    in_day = Window.partitionBy("device_id", "_day").orderBy("_start", "_end", "seq")
    follows = join_devices(dated.withColumn("_previous", F.lag("_end").over(in_day)), last, "_day")
    low = F.coalesce("_previous", "_before")
    return follows.where(low.isNotNull()).select(low.alias("_low"), F.col("_start").alias("_high"))


def _running(rows: DataFrame) -> DataFrame:
    """For each row that asks (`seq`), the sum of `adds` in its `_level` and `_node` up to and with its time `_at`."""
    keys = ["_level", "_node", "_cell"]
    rows = rows.withColumn("_cell", F.shiftright("_at", _CELL_BITS))
    earlier = Window.partitionBy("_level", "_node").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*keys).agg(F.sum("_adds").alias("_sum")).select(
        *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    inside = rows.withColumn("_inside", F.sum("_adds").over(Window.partitionBy(*keys).orderBy("_at"))).where("seq IS NOT NULL")
    return inside.join(cells, keys).select("seq", (F.col("_before") + F.col("_inside")).alias("_count"))


def overlapping_episodes(store: DataFrame) -> DataFrame:
    """Each heat episode with the number of other devices that had one at the same time.

    Episodes that only touch share an instant; a device counts once. Pauses
    inside a span are counted by spans of time whose lengths are powers of
    two: each pause is filed under the one of every length that holds its
    start, and an episode asks the few that make it up.
    """
    checkpoint_root(store.sparkSession)
    episodes = heat_episodes(store).withColumns(
        {"_start": F.unix_micros("episode_start"), "_end": F.unix_micros("episode_end")}
    ).checkpoint()
    longest = episodes.agg(F.max(F.col("_end") - F.col("_start"))).first()[0] or 0
    levels = F.explode(F.sequence(F.lit(0), F.lit((longest + 1).bit_length()))).alias("_level")
    none = F.lit(None).cast("long").alias("seq")

    def count(level: int, at, adds: int, seq=none) -> DataFrame:
        return episodes.select(F.lit(level).alias("_level"), F.lit(0).cast("long").alias("_node"), at.alias("_at"), F.lit(adds).alias("_adds"), seq)

    start, end, own = F.col("_start"), F.col("_end"), F.col("seq")
    begun = count(-1, start, 1).unionByName(count(-1, end, 0, own))
    over = count(-2, end + 1, -1).unionByName(count(-2, start, 0, own))
    pauses = _pauses(episodes).where(F.col("_high") - F.col("_low") <= longest).select("_low", "_high", levels)
    filed = pauses.select("_level", F.expr("shiftright(_low, _level)").alias("_node"), F.col("_high").alias("_at"), F.lit(-1).alias("_adds"), none)
    parts = episodes.select("seq", "_start", "_end", levels).selectExpr(
        "seq", "_level", "_end AS _at", "shiftright(_start + shiftleft(1L, _level) - 1, _level) AS _from",
        "shiftright(_end + 1, _level) AS _to",
    ).where("_from < _to").selectExpr(
        "_level", "explode(array_compact(array(if(_from & 1 = 1, _from, null), if(_to & 1 = 1, _to - 1, null)))) AS _node",
        "_at", "0 AS _adds", "seq",
    )
    asked = _running(begun.unionByName(over).unionByName(filed).unionByName(parts))
    devices = asked.groupBy("seq").agg((F.sum("_count") - 1).alias("other_devices"))  # less the device itself
    return episodes.join(devices, "seq").select("seq", "device_id", "episode_start", "episode_end", "other_devices")
