"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import keep


def _towards_least(pairs: DataFrame) -> DataFrame:
    """`pairs` (u, v) plus `m`, the least of u and all its v."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(least, "u").withColumn("m", F.least("u", "m"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the least node of its component, for the nodes of `edges` (a, b; BIGINT) other than roots.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its least one, then its smaller neighbours. Both keep the
    edge count, and the number of rounds grows with the logarithm of the
    longest path.
    """
    edges = keep(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(), "links"
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _towards_least(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            small.select("u", F.col("m").alias("v"))
        )
        edges = keep(small.filter("u <> v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
