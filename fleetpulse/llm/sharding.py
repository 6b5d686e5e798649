"""Shards of near-equal size by sampled splitters.

A sample that favours large records gives boundaries between ranges of about
equal bytes. Ranges are then counted exactly, those with too many rows are
subdivided, and running totals place every record: a shard is a stretch of
the total byte count, so shards differ by about one record. No task handles
more than one part of one range, whatever the sizes or keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import keep, read_table


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted `splitters` are at most `key`, found through every n-th of them first."""
    step = max(1, math.isqrt(len(splitters)))
    coarse = F.array(*map(F.lit, splitters[step - 1 :: step])) if splitters else F.array().cast("array<bigint>")
    fine = F.array(*map(F.lit, splitters)) if splitters else F.array().cast("array<bigint>")
    skipped = F.size(F.filter(coarse, lambda x: x <= key)) * step
    return skipped + F.size(F.filter(F.slice(fine, skipped + 1, step), lambda x: x <= key))


def shard_records(
    records: DataFrame, size: Column, key: Column, shards: int,
    ranges_per_shard: int = 8, sample_per_range: int = 100, rows_per_part: int = 2_000_000,
) -> DataFrame:
    """`records` plus `size`, `shard` (from 0) and `slot` (gapless from 0 within its shard).

    Records are ordered by `key` (a BIGINT, such as a hash), so equal keys
    are neighbours and share a shard unless a shard ends among them. `size`
    must not be negative; a null size is 0 and a null key the smallest. Equal
    rows are separate records. An empty table gives no rows. Existing columns
    named `size`, `shard` or `slot` are replaced.
    """
    columns = [c for c in records.columns if c not in ("size", "shard", "slot")]
    table = keep(
        records.select(
            F.struct(*columns).alias("record"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.coalesce(key.cast("long"), F.lit(-(2**63))).alias("_key"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "sized-records",
    )
    total = max(1, table.agg(F.sum("size")).first()[0] or 0)
    ranges = shards * ranges_per_shard
    chance = F.pmod(F.xxhash64("_row"), F.lit(1 << 40)) / float(1 << 40)
    quantiles = [i / ranges for i in range(1, ranges)]
    splitters = (
        table.filter(chance < F.col("size") * (ranges * sample_per_range / total))
        .agg(F.percentile_approx("_key", quantiles, 100 * ranges))
        .first()[0]
    )
    ranged = table.withColumn("_range", _range_of(F.col("_key"), sorted(set(splitters or []))))
    parts = ranged.groupBy("_range").agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("_parts"))
    divided = ranged.join(F.broadcast(parts), "_range").withColumn("_part", F.pmod(F.xxhash64("_row"), "_parts"))

    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        divided.groupBy("_range", "_part")
        .agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
        .select("_range", "_part",
                F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes"),
                F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows"))
    )
    within = Window.partitionBy("_range", "_part").orderBy("_key", "_row")
    middle = F.col("_bytes") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = divided.join(F.broadcast(starts), ["_range", "_part"]).select(
        "record", "size",
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows") + F.row_number().over(within) - 1).alias("_index"),
    )
    firsts = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "record.*", "size", "shard", (F.col("_index") - F.col("_first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int, text: str = "text") -> None:
    """Write `docs` to a new folder `path` as one subfolder `shard=N` per shard, near equal in bytes of text."""
    sized = shard_records(docs, F.octet_length(text) + 8, F.xxhash64(text), shards)
    sized.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes; copies of a text lie next to each other."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        (F.octet_length(text) + 8).alias("bytes"),
    )
    return shard_records(docs, F.col("bytes"), F.col("text_key"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
