"""Exact duplicates, with frequent texts handled apart from the rest.

A text that makes up a third of the corpus would send a third of all rows to
one task if rows were grouped by digest. A Misra-Gries sketch of the digests
therefore names the few texts that can be frequent, an exact count confirms
them, and their small result table is broadcast, so their rows never move.
What remains has no large group and is grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import keep, read_table

COPIES_SQL = """
WITH t AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _label(rows: DataFrame, tracked: int) -> DataFrame:
    """`rows` (_row, _id, _digest) plus `_best`, the (id, row) that stays, and `_size`.

    `tracked` is the number of digests the sketch follows; a quarter of them
    at most are broadcast.
    """
    best = F.max(F.struct("_id", "_row"))
    frequent = (
        rows.agg(F.expr(f"approx_top_k(xxhash64(_digest), {tracked // 4}, {tracked})").alias("top"))
        .select(F.explode("top.item").alias("_key"))
    )
    confirmed = (
        rows.withColumn("_key", F.xxhash64("_digest"))
        .join(F.broadcast(frequent), "_key", "left_semi")
        .groupBy("_digest")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("_size"))
    )
    confirmed = keep(confirmed, "frequent-texts")
    copies = Window.partitionBy("_digest")
    rest = rows.join(F.broadcast(confirmed), "_digest", "left_anti")
    return rows.join(F.broadcast(confirmed), "_digest").unionByName(
        rest.withColumns({"_best": best.over(copies), "_size": F.count(F.lit(1)).over(copies)})
    )


def label_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tracked: int = 4096) -> DataFrame:
    """One row per row of `docs`: its id, the id that stays of its copies, and whether it is that one.

    Texts are copies when they are identical; null counts as empty. The row
    with the largest id stays. Where several copies carry that same id, one
    of them stays; a null id counts as the smallest. An empty table gives no
    rows, and columns other than the id and the text are not looked at.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(doc_id).alias("_id"), _digest(text).alias("_digest")
    )
    return _label(keep(rows, "text-digests"), tracked).select(
        F.col("_id").alias(doc_id),
        F.col("_best._id").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_best._row")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tracked: int = 4096) -> DataFrame:
    """The rows of `docs` that `label_copies` keeps, with their columns unchanged."""
    numbered = keep(
        docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("_row"), _digest(text).alias("_digest")),
        "numbered-documents",
    )
    labels = _label(numbered.select("_row", F.col("doc")[doc_id].alias("_id"), "_digest"), tracked)
    dropped = labels.filter(F.col("_row") != F.col("_best._row")).select("_row")
    return numbered.join(dropped, "_row", "left_anti").select("doc.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return label_copies(read_table(spark, tables_dir, "documents"))
