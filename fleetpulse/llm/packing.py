"""Packing documents into training sequences of a fixed length with little padding.

Documents are cut at full windows, which leaves one shorter piece each. Only
the number of pieces of each length matters for packing them, a table of at
most one row per possible length. For the longest piece left, a bitset of
reachable sums finds the pieces that fill its window best, and the same set
is used again as often as the counts allow. A piece then finds its window
from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.encoding import encoder, tokenizer_path
from fleetpulse.llm.tables import keep, read_table

WINDOW = 2048
END_ID = 1
PIECES = 500  # pieces that leave a task at once


def fill(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How many pieces of each length fill `room` best, longer ones first; `counts` are those at hand."""
    reach, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... pieces together make any number
            many = min(many, left)
            steps.append((length, many, reach))
            reach |= reach << length * many & within
            left, many = left - many, many * 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + many
            total -= length * many
    return taken


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> Iterator[tuple[int, dict[int, int]]]:
    """Sets of pieces (length: number) that share a window, each with the number of windows filled so."""
    counts = {n: c for n, c in counts.items() if c}
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fill(window - longest, {n: c for n, c in counts.items() if c})
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[n] // k for n, k in chosen.items())
        for n, k in chosen.items():
            counts[n] -= times * k
            if not counts[n]:
                del counts[n]
        yield times, chosen


def _places(counts: dict[int, int], window: int) -> np.ndarray:
    """Rows (length, first rank, pieces per window, first window, offset) for `_place`, sorted."""
    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, chosen in plan_windows(counts, window):
        offset = 0
        for length, many in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], many, sequence, offset))
            used[length] += times * many
            offset += length * many
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


_RANKS = 1 << 48


def _place(places: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] * _RANKS + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            _, first, many, sequence, offset = places[np.searchsorted(keys, length * _RANKS + rank, "right") - 1].T
            batch = batch.append_column("sequence_id", pa.array(sequence + (rank - first) // many))
            yield batch.append_column("offset", pa.array(offset + (rank - first) % many * length))

    return place


def _cut(path: str, window: int, end_id: int, with_ids: bool):
    names = ["start", "length", "ids_crc32", "doc_tokens", "ids", "_task", "_rank"]
    kinds = [*[pa.int64()] * 4, pa.binary(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(window + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            which, rows = [], []

            def made() -> pa.RecordBatch:
                columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(names), kinds)]
                done = pa.RecordBatch.from_arrays([batch.column("_id").take(pa.array(which, pa.int64())), *columns], ["_id", *names])
                which.clear()
                rows.clear()
                return done

            for i, ids in enumerate(encoder(path).encode(batch.column("_text"))):
                ids = np.append(ids, np.uint32(end_id))
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    data = piece.astype("<u4").tobytes()
                    which.append(i)
                    rows.append((start, len(piece), zlib.crc32(data), len(ids), data if with_ids else None, task, seen[len(piece)]))
                    seen[len(piece)] += 1
                    if len(rows) == PIECES:
                        yield made()
            yield made()

    return cut


def pack_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
    window: int = WINDOW, end_id: int = END_ID, with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, with the sequence and offset it is packed at.

    Columns: the id, `start` (ids of the document before the piece),
    `length`, `ids_crc32`, `doc_tokens`, `sequence_id` and `offset` (gapless
    from 0 within the sequence), and `ids` (little-endian unsigned 32-bit) if
    `with_ids`. Every text gets `end_id` at its end, so a null or empty one is
    a piece of length 1. Repeated rows are separate documents. An empty table
    gives no rows; further columns are not carried.
    """
    id_type = docs.select(doc_id).dtypes[0][1]
    schema = f"_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, ids binary, _task long, _rank long"
    pieces = keep(
        docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
        .mapInArrow(_cut(tokenizer, window, end_id, with_ids), schema),
        "document-pieces",
    )
    by_task = keep(pieces.groupBy("length", "_task").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(before, ["length", "_task"]).select(
        "_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids, (F.col("_rank") + F.col("_before")).alias("_rank")
    )
    placed = ranked.mapInArrow(
        _place(_places(counts, window)), ", ".join(f"{n} {t}" for n, t in ranked.dtypes) + ", sequence_id long, offset long"
    )
    return placed.withColumnRenamed("_id", doc_id).drop("_rank")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), with_ids=False)
