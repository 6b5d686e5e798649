"""Mixing a corpus to target shares of sources, languages and topics.

The corpus is summed into cells of source, language and topic. Iterative
proportional fitting scales the cells' token counts until each source,
language and topic has its target share; a cell never gets more tokens than
it has. The fitted count over the present one is the chance of each of the
cell's documents to be drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import keep, read_table

WORD = r"[^\x20\x09-\x0D]+"
NO_TOPIC = "other"


def topic_words(docs: DataFrame, text: str = "text", topics: int = 16, most: float = 0.1) -> list[str]:
    """The words of five letters or more that most documents use, without those in over a share `most` of them.

    Counts cover all documents; only the `topics` chosen words come back.
    """
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{5,}"), 0))).alias("w"))
    limit = docs.count() * most
    used = words.groupBy("w").count().filter(F.col("count") <= limit)
    return [r["w"] for r in used.orderBy(F.desc("count"), "w").limit(topics).collect()]


def topic_of(text: Column, words: list[str]) -> Column:
    """The first topic word in the text, or `other`."""
    if not words:
        return F.lit(NO_TOPIC)
    found = F.regexp_extract(F.lower(F.coalesce(text, F.lit(""))), rf"(?<!\p{{L}})({'|'.join(words)})(?!\p{{L}})", 1)
    return F.when(found == "", NO_TOPIC).otherwise(found)


def _wishes(sums: DataFrame, side: str, wanted: dict[str | None, float], total: int) -> tuple[dict[str | None, float], float, float]:
    """The shares of `wanted` for values that have tokens, the share left to all others, and the part of all tokens
    up to which there are enough for both."""
    if min(wanted.values()) < 0 or sum(wanted.values()) > 1 + 1e-9:
        raise ValueError(f"target shares of {side} must not be negative or exceed 1 in sum")
    is_wanted = F.lit(False)
    for value in wanted:
        is_wanted |= F.col(side).eqNullSafe(F.lit(value))
    have = {r[side]: r["_sum"] for r in sums.filter(is_wanted & (F.col("_sum") > 0)).collect()}
    shares, others = {v: wanted[v] for v in have}, total - sum(have.values())
    if not others and sum(shares.values()) > 0:
        shares = {v: s / sum(shares.values()) for v, s in shares.items()}
    left = max(0.0, 1 - sum(shares.values())) if others else 0.0
    enough = [have[v] / (s * total) for v, s in shares.items() if s > 0] + ([others / (left * total)] if left > 1e-9 else [])
    return shares, left, min(enough, default=1.0)


def rake(
    cells: DataFrame, sides: list[str], share: float, evenness: float, sweeps: int,
    targets: dict[str, dict[str | None, float]] | None = None,
) -> DataFrame:
    """`cells` (the `sides` and `tokens`) plus `goal`, the fitted tokens, at most `tokens`.

    `share` is the part of all tokens to reach. A value's target share is in
    proportion to its present one to the power `evenness`: 1 keeps the
    present mix, 0 makes all values equal. `targets` sets shares by side and
    value instead; the side's other values divide what is left. `share` is
    lowered where a value has too few tokens for its set share.
    """
    sums = {side: cells.groupBy(side).agg(F.sum("tokens").alias("_sum")) for side in sides}
    total = (cells.agg(F.sum("tokens")).first()[0] or 0) if targets else 0
    wishes = {side: _wishes(sums[side], side, wanted, total) for side, wanted in (targets or {}).items() if wanted and total}
    share = min([share, *(enough for *_, enough in wishes.values())])
    for side in sides:
        whole = Window.partitionBy()
        shares, left, _ = wishes.get(side, ({}, 1.0, 1.0))
        named = F.coalesce(F.lit(None).cast("double"), *(F.when(F.col(side).eqNullSafe(F.lit(v)), float(s)) for v, s in shares.items()))
        derived = F.when(named.isNull(), F.pow("_sum", F.lit(evenness)))
        target = F.coalesce(named, left * derived / F.sum(derived).over(whole))
        goals = sums[side].select(F.col(side).alias("_value"), (target * F.sum("_sum").over(whole) * share).alias(f"_{side}"))
        cells = cells.join(goals, F.col(side).eqNullSafe(F.col("_value"))).drop("_value")
    cells = cells.withColumn("goal", F.col("tokens") * share)
    for _ in range(sweeps):
        for side in sides:
            now = F.sum("goal").over(Window.partitionBy(side))
            scaled = F.when(now > 0, F.col("goal") * F.col(f"_{side}") / now).otherwise(0.0)
            cells = cells.withColumn("goal", F.least(scaled, F.col("tokens").cast("double")))
        cells = keep(cells, "mixing-cells")
    return cells.select(*sides, "tokens", "goal")


def weigh_documents(
    docs: DataFrame, text: str = "text", sides: tuple[str, ...] = ("source", "lang"), topics: int = 16,
    share: float = 0.7, evenness: float = 0.9, sweeps: int = 8,
    targets: dict[str, dict[str | None, float]] | None = None,
) -> DataFrame:
    """`docs` plus `topic`, `tokens`, `probability` of being drawn, and `drawn`.

    Null is a source or language of its own. A document without words has no
    tokens and probability 1. The draw hashes the whole row's text and
    values, so it repeats from run to run and equal rows share their fate. An
    empty table gives no rows. Existing columns of these names are replaced.

    `targets` sets shares of the drawn tokens, as in `{"source": {"wiki": 0.2},
    "topic": {"physics": 0.1}}`, for any of `sides` and `topic`; without it all
    are derived from the present ones (see `rake`). A topic named there, in
    lower case, is looked for besides the `topics` frequent words. Targets of
    several sides that contradict each other are met in part.
    """
    if unknown := {*(targets or {})} - {*sides, "topic"}:
        raise ValueError(f"targets for {sorted(unknown)}, which the mix does not look at")
    docs = docs.drop("topic", "tokens", "probability", "drawn")
    asked = [w for w in (targets or {}).get("topic", {}) if w != NO_TOPIC]
    words = asked + [w for w in (topic_words(docs, text)[:topics] if topics else []) if w not in asked]
    named = docs.withColumns({
        "topic": topic_of(F.col(text), words),
        "tokens": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
    })
    by = [*sides, "topic"]
    cells = keep(named.groupBy(*by).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    fitted = rake(cells, by, share, evenness, sweeps, targets).select(
        F.struct(*by).alias("cell"), F.when(F.col("tokens") > 0, F.col("goal") / F.col("tokens")).otherwise(1.0).alias("probability")
    )
    same = F.lit(True)
    for c in by:
        same &= F.col("doc")[c].eqNullSafe(F.col("cell")[c])
    # Spark hashes no maps, but their entries.
    values = [F.map_entries(c) if t.startswith("map<") else F.col(c) for c, t in docs.dtypes]
    chance = F.pmod(F.xxhash64(*values), F.lit(1 << 52)) / float(1 << 52)
    return (
        named.select(F.struct(*docs.columns, "topic", "tokens").alias("doc"), chance.alias("chance"))
        .join(fitted, same)
        .select("doc.*", "probability", (F.col("chance") < F.col("probability")).alias("drawn"))
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The drawn rows of `docs`, columns unchanged; options as in `weigh_documents`."""
    return weigh_documents(docs, **options).filter("drawn").select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its topic, its probability under the target mix, and whether it was drawn."""
    return weigh_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "drawn"
    )
