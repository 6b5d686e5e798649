"""Near duplicates: documents whose sets of word shingles overlap by three quarters or more.

One permutation hashes every shingle once: the hash names a bin and a value,
a document keeps the least value of each bin, and empty bins borrow from full
ones by a fixed random order. Bands of bins are bucket keys, and documents of
similar sets meet in a bucket all but certainly (a pair at the threshold is
missed 5 times in a million). Within a bucket, everyone is compared with one
centre only, so pairs grow with the members, not with their square. Members
of a bucket that this leaves in different components are then compared in
blocks within tasks that return nothing but links, so no link is lost.
All comparisons use the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import components
from fleetpulse.llm.tables import keep, read_table
from fleetpulse.llm.words import mix, shingles, word_hashes

SHINGLE_WORDS = 5
BINS, BAND = 128, 4
PERCENT = 75  # least overlap of two sets, in percent of their union
ROWS = 500  # rows whose sets a task holds at once
BLOCK = 500  # members of a bucket that one task compares with as many others

#: For each bin, the bins to borrow from, in turn.
_LENDERS = np.random.default_rng(7).integers(0, BINS, (BINS, 16 * BINS))


def band_keys(sets: np.ndarray) -> np.ndarray:
    """The bucket keys of one document from its sorted, not empty shingle hashes."""
    bins = (sets >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    full, first = np.unique(bins, return_index=True)
    values = np.zeros(BINS, np.uint64)
    values[full] = sets[first]
    is_full = np.zeros(BINS, bool)
    is_full[full] = True
    empty = np.flatnonzero(~is_full)
    if len(empty):
        lenders = _LENDERS[empty]
        usable = is_full[lenders]
        found = usable.argmax(axis=1)
        # A bin that meets no full one in its whole order takes the first full bin.
        chosen = np.where(usable.any(axis=1), lenders[np.arange(len(empty)), found], full[0])
        values[empty] = values[chosen]
    keys = np.arange(BINS // BAND, dtype=np.uint64)
    for column in values.reshape(-1, BAND).T:
        keys = mix(keys + column)
    return keys


def _in_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ROWS rows, so that few sets are in memory at once."""
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, max(1, len(batch)), ROWS))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: shingle count, a 128-bit name of the set, and its bucket keys."""
    for batch in _in_turn(batches):
        counts, names, bands = [], [], []
        for text in batch.column("_text"):
            sets = shingles(word_hashes(text.as_py()), SHINGLE_WORDS)
            counts.append(len(sets))
            name = (int(sets.sum(dtype=np.uint64)), int(mix(sets ^ np.uint64(BINS)).sum(dtype=np.uint64)))
            names.append(f"{name[0]:016x}{name[1]:016x}" if len(sets) else None)
            bands.append(band_keys(sets).view(np.int64) if len(sets) else None)
        kept = [batch.column(c) for c in ("_id", "_text_key")]
        made = [pa.array(counts, pa.int64()), pa.array(names, pa.string()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(kept + made, ["_id", "_text_key", "n_shingles", "_name", "_bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_turn(batches):
        sets = [shingles(word_hashes(t.as_py()), SHINGLE_WORDS).view(np.int64) for t in batch.column("_text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of different components; one row of `members` is one pair of blocks."""
    for batch in batches:
        links = []
        for row in batch.column("members"):
            members = row.values
            node, root = (members.field(f).to_numpy(zero_copy_only=False) for f in ("node", "root"))
            sets = members.field("shingles")
            every, bounds = sets.flatten().to_numpy(), sets.offsets.to_numpy().astype(np.int64)
            bounds, size = bounds - bounds[0], np.diff(bounds)
            _, at, many = np.unique(root, return_inverse=True, return_counts=True)
            for i in np.flatnonzero(at != many.argmax()):
                own = np.sort(every[bounds[i] : bounds[i + 1]])
                found = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
                shared = np.add.reduceat(found, bounds[:-1], dtype=np.int64)
                linked = (100 * shared >= PERCENT * (size + size[i] - shared)) & (at != at[i])
                # One link to each other component is enough.
                _, one = np.unique(at[linked], return_index=True)
                links += [(int(node[i]), int(b)) for b in node[linked][one]]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _star_links(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the members of a bucket and its least member."""
    centres = buckets.groupBy("bucket").agg(F.min("node").alias("b"))
    pairs = buckets.join(centres, "bucket").filter("node <> b").select(F.col("node").alias("a"), "b").distinct()
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        .filter(100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared))
        .select("a", "b")
    )


def _remaining_links(buckets: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Links (a, b) between members of a bucket that are in different components so far."""
    placed = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = (
        placed.groupBy("bucket")
        .agg(F.min("root").alias("_low"), F.max("root").alias("_high"), F.count(F.lit(1)).alias("_members"))
        .filter("_low <> _high")
        .select("bucket", F.ceil(F.col("_members") / BLOCK).cast("int").alias("_blocks"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    return (
        placed.join(split, "bucket")
        .select("bucket", "node", "root", block.alias("_block"), other)
        .join(sets, "node")
        .groupBy("bucket", F.least("_block", "_other").alias("_i"), F.greatest("_block", "_other").alias("_j"))
        .agg(F.collect_list(F.struct("node", "root", "shingles")).alias("members"))
        .select("members")
        .mapInArrow(_links_in_blocks, "a long, b long")
    )


def label_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: id, `n_shingles`, `component_id` and whether the row is `kept`.

    Documents are linked when their sets of five-word shingles (A-Z as a-z)
    overlap by at least 75 percent of their union; a shorter text is one
    shingle. `component_id` is the least id that links lead to. The row of
    that id stays, one of them if the id repeats. Texts without words and
    null texts have no links and all stay. A null id is larger than any
    other, and gives a null `component_id` if its component has no other id.
    An empty table gives no rows.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(F.col(doc_id), whole).alias("_text_key"), whole.alias("_text"))
    made = "_text_key long, n_shingles long, _name string, _bands array<long>"
    id_type = docs.select(doc_id).dtypes[0][1]
    rows = keep(
        texts.mapInArrow(_describe, f"_id {id_type}, {made}").withColumn("_row", F.monotonically_increasing_id()),
        "shingle-bands",
    )
    # Equal sets are one node, named after one of their rows.
    named = rows.filter("_name is not null")
    nodes = keep(
        named.groupBy("_name").agg(F.min(F.struct("_row", "_text_key", "_bands")).alias("_least"))
        .select("_name", F.col("_least._row").alias("node"), "_least._text_key", "_least._bands"),
        "distinct-sets",
    )
    keys = nodes.select("node", F.explode("_bands").alias("bucket"))
    shared = keys.groupBy("bucket").count().filter("count > 1").select("bucket")
    buckets = keep(keys.join(shared, "bucket"), "shared-buckets")
    wanted = nodes.join(buckets.select("node").distinct(), "node").select("node", "_text_key")
    # Rows with the same id and text share a text key; one of them is enough.
    sets = keep(
        texts.join(wanted, "_text_key").select("node", "_text").mapInArrow(_sets, "node long, shingles array<long>")
        .dropDuplicates(["node"]),
        "shingle-sets",
    )
    stars = keep(_star_links(buckets, sets), "star-links")
    others = _remaining_links(buckets, sets, components(stars))
    roots = components(stars.unionByName(others))

    labelled = (
        rows.join(nodes.select("_name", "node"), "_name", "left").join(roots, "node", "left")
        .withColumn("_component", F.coalesce("root", "node", "_row"))
        .select("_row", "_id", "n_shingles", "_component")
    )
    first = F.min(F.struct(F.col("_id").isNull().alias("_none"), "_id", "_row")).alias("_first")
    return (
        labelled.join(labelled.groupBy("_component").agg(first), "_component")
        .select(
            F.col("_id").alias(doc_id), "n_shingles", F.col("_first._id").alias("component_id"),
            (F.col("_row") == F.col("_first._row")).alias("kept"),
        )
    )


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` whose id `label_near_copies` keeps, with their columns unchanged.

    `doc_id` must name one document; rows that repeat an id stay or go together.
    """
    labels = label_near_copies(docs, doc_id, text)
    gone = labels.groupBy(F.col(doc_id).alias("_gone")).agg(F.max("kept").alias("_kept")).filter("not _kept")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return rows.join(gone, F.col("doc")[doc_id].eqNullSafe(F.col("_gone")), "left_anti").select("doc.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return label_near_copies(read_table(spark, tables_dir, "documents"))
