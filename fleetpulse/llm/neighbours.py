"""The nearest neighbours by inner product, exactly.

Every query is compared with every vector, in double precision. Vectors and
queries are dealt into blocks of bounded size, and each pair of blocks is one
matrix product, of which only the best of each query leave the task. The work
grows with the number of queries times the number of vectors.

Equal vectors are compared once, so a vector that a third of all rows share
costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import keep, read_table

SCORES = 1 << 22  # scores that a task holds at once
GROUPS = 1024  # groups of vectors whose best scores give a bound for a query's results


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _best(count: int):
    def best(asked: pa.Table, known: pa.Table) -> pa.Table:
        """The `count` nearest in `known` of each query; of equally near ones, the smallest nodes."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(asked) and len(known):
            known = known.sort_by("node")
            queries, nodes = asked["query"].to_numpy(), known["node"].to_numpy()
            x, y = _matrix(asked["vector"]), _matrix(known["vector"])
            groups = min(GROUPS, len(y))
            step = max(1, SCORES // len(y))
            for a in range(0, len(x), step):
                scores = x[a : a + step] @ y.T
                row, column = np.divmod(np.arange(scores.size), len(y)) if groups <= count else _above(scores, groups, count)
                order = np.lexsort((column, -scores[row, column], row))
                row, column = row[order], column[order]
                first = np.arange(len(row)) - np.searchsorted(row, row) < count
                row, column = row[first] + a, column[first]
                found.append((queries[row], nodes[column], np.einsum("ij,ij->i", x[row], y[column])))
        return pa.table(dict(zip(("query", "other", "score"), map(np.concatenate, zip(*found)))))

    return best


def _above(scores: np.ndarray, groups: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a few more than the `count` best scores of each row, all of them included.

    The best scores of `groups` separate groups are scores themselves, so at
    least `count` scores reach the `count`-th best of these.
    """
    whole = scores.shape[1] // groups * groups
    tops = scores[:, :whole].reshape(len(scores), -1, groups).max(axis=1)
    return np.nonzero(scores >= np.partition(tops, -count, axis=1)[:, [-count]])


def nearest_nodes(nodes: DataFrame, queries: DataFrame, size: int, count: int, block_bytes: int) -> DataFrame:
    """For each of `queries` (query, vector), its nearest of `nodes` (node, vector) as (query, other, score).

    Each block of nodes gives its own `count` best, so the overall best are among them.
    """
    rows = max(1, block_bytes // (8 * max(1, size)))
    node_blocks, query_blocks = (max(1, -(-df.count() // rows)) for df in (nodes, queries))
    block = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = queries.select("query", "vector", block("query", query_blocks).alias("_q"), every(node_blocks).alias("_n"))
    known = nodes.select("node", "vector", block("node", node_blocks).alias("_n"), every(query_blocks).alias("_q"))
    return asked.groupBy("_q", "_n").cogroup(known.groupBy("_q", "_n")).applyInArrow(
        _best(count), "query long, other long, score double"
    )


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, count: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
    block_bytes: int = 1 << 25,
) -> DataFrame:
    """For each row of `vectors` where `is_query` holds, its `count` nearest other rows by inner product.

    Returns `query_id`, `rank` (from 1), the neighbour's id and `score`, the
    inner product in double precision; equal scores rank the smaller id first.
    A query never finds its own id. Vectors that are null, empty, all zero or
    hold a null or non-finite component take no part, nor do those of another
    length than most. Fewer other rows give fewer neighbours, an empty table
    gives none. A task compares two blocks of about `block_bytes` of vectors.
    """
    rows = keep(
        vectors.filter(_usable(F.col(vector))).select(
            F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        ),
        "usable-vectors",
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 0
    rows = rows.filter(F.size("vector") == size)
    same = F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256)
    rows = rows.withColumn("_same", same)
    nodes = keep(
        rows.groupBy("_same").agg(F.min(F.struct("id", "vector")).alias("_first"), F.max("asks").alias("asked"))
        .select("_same", F.col("_first.id").alias("node"), "_first.vector", "asked"),
        "distinct-vectors",
    )
    placed = keep(rows.join(nodes.select("_same", "node"), "_same").select("id", "asks", "node"), "vector-nodes")
    queries = nodes.filter("asked").select(F.col("node").alias("query"), "vector")
    # One more than asked for, as the query is among them.
    pairs = nearest_nodes(nodes.select("node", "vector"), queries, size, count + 1, block_bytes)

    # Of equal vectors, the smallest ids come first.
    ids = Window.partitionBy("node").orderBy("id")
    firsts = placed.withColumn("_nth", F.row_number().over(ids)).filter(F.col("_nth") <= count + 1)
    scored = pairs.join(firsts.select(F.col("node").alias("other"), F.col("id").alias("_found")), "other")
    by_node = Window.partitionBy("query").orderBy(F.desc("score"), "_found")
    lists = (
        scored.withColumn("_n", F.row_number().over(by_node)).filter(F.col("_n") <= count + 1)
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("_n", "_found", "score"))).alias("_list"))
    )
    asking = placed.filter("asks").select(F.col("id").alias("query_id"), F.col("node").alias("query"))
    others = F.slice(F.filter("_list", lambda x: x["_found"] != F.col("query_id")), 1, count)
    return (
        asking.join(lists, "query").select("query_id", F.posexplode(others).alias("_at", "_x"))
        .select("query_id", (F.col("_at") + 1).alias("rank"), F.col("_x._found").alias(vec_id), F.col("_x.score").alias("score"))
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
