"""Exact global row positions without a single-partition window.

`row_number()` over a window with no partition key moves every row into one
task. Here the rows are range-partitioned and sorted by Spark, the sorted
result is checkpointed into the shared checkpoint folder so both passes see
the same partitions, and each row's position is its index inside its
partition plus the row count of all earlier partitions. The per-partition
count table has one row per partition, a bound known before the job runs, so
it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order_by: list[str], name: str) -> DataFrame:
    """`df` plus column `name`: 1-based position in ascending `order_by` order.

    `order_by` must be a unique key, so the positions are consecutive and
    deterministic.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    ranked = tagged.join(F.broadcast(starts), "_part")
    position = F.col("_start") + (F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)) + F.lit(1)
    return ranked.withColumn(name, position.cast("long")).drop("_part", "_row", "_start")
