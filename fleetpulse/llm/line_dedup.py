"""Dropping lines that many documents repeat: licences, menus, footers.

Only hashes and positions of long lines are counted and joined; the texts are
read once more at the end, where each document drops its own positions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import keep, read_table

REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), frequent AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT k.*, f.key IS NOT NULL AND k.doc_id <> f.keeper AS gone FROM keyed k LEFT JOIN frequent f USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""

_BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(_BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """`docs` with repeated lines taken out of `text`, plus `n_lines` (before) and `n_dropped`.

    A line whose key has at least `min_chars` characters and occurs in at
    least `min_docs` distinct document ids stays only in the largest of these
    ids, as often as it occurs there. A null or empty text is one empty line
    and becomes an empty text. A null id is no document for the count and
    loses every line that others repeat. Existing columns named `n_lines` or
    `n_dropped` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # Rows with the same id and text have the same lines to drop, so two hashes of both name a row.
    row = {"_row1": F.xxhash64(F.col(doc_id), whole), "_row2": F.xxhash64(whole, F.col(doc_id))}
    lines = (
        docs.select(F.col(doc_id).alias("_id"), whole.alias("_text"), *(v.alias(k) for k, v in row.items()))
        .select("_id", "_row1", "_row2", F.posexplode(F.split("_text", "\n")).alias("_pos", "_line"))
        .withColumn("_key", line_key(F.col("_line")))
        .filter(F.char_length("_key") >= min_chars)
        .select("_id", "_row1", "_row2", "_pos",
                F.xxhash64("_key").alias("_key1"), F.xxhash64(F.lit(1), "_key").alias("_key2"))
    )
    lines = keep(lines, "line-hashes")
    repeated = (
        lines.groupBy("_key1", "_key2")
        .agg(F.count_distinct("_id").alias("_docs"), F.max("_id").alias("_keeper"))
        .filter(F.col("_docs") >= min_docs)
    )
    dropped = (
        lines.join(repeated, ["_key1", "_key2"])
        .filter(~F.col("_id").eqNullSafe(F.col("_keeper")))
        .groupBy("_row1", "_row2")
        .agg(F.collect_set("_pos").alias("_dropped"))
    )
    split = F.split("_text", "\n")
    positions = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_dropped"))
    left = F.array_join(F.transform(positions, lambda i: F.get(F.col("_lines"), i)), "\n")
    made = {
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
        text: F.when(F.col("_dropped").isNull(), F.col("_text")).otherwise(left),
    }
    return (
        docs.select(F.struct(*(c for c in docs.columns if c not in made)).alias("doc"), *(v.alias(k) for k, v in row.items()), whole.alias("_text"))
        .join(dropped, ["_row1", "_row2"], "left")
        .withColumn("_lines", split)
        .select(*((made[c] if c in made else F.col("doc")[c]).alias(c) for c in dict.fromkeys([*docs.columns, "n_lines", "n_dropped"])))
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and the digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
