"""Short codes for vectors: product quantisation in exact integer arithmetic.

Components become integers and vectors are cut into equal parts. Each part
position has a codebook, and a vector's code names the nearest entry for each
part. Codebooks move to the mean of their parts in rounds. Every part keeps
its entry and the exact distance to it, so where that entry has not moved,
only the entries that have are compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import keep, read_table

SCALE = 1024
LARGEST = 1 << 28  # bound of a scaled component, so that squared distances fit a BIGINT
ROWS = 4096  # vectors compared at once


def nearest(parts: np.ndarray, book: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the entries `which` of `book` to each part, lower index first, and its squared distance."""
    largest = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    # Whole numbers below 2^53 are exact as floats, which multiply faster.
    kind = np.float64 if 4 * parts.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    x, y = parts.astype(kind), book[which].astype(kind)
    distances = (x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)
    best = distances.argmin(axis=1)
    return which[best], distances[np.arange(len(x)), best].astype(np.int64)


def _assign(books: np.ndarray, moved: np.ndarray):
    """Give each part its nearest entry; `moved` tells the entries that changed since the last time."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, ROWS) for at in range(0, len(whole), ROWS)):
                vectors, codes, distances = (_matrix(batch.column(c)) for c in ("vector", "code", "distance"))
                codes, distances = codes.copy(), distances.copy()
                for k, book in enumerate(books):
                    part = vectors[:, k * book.shape[1] : (k + 1) * book.shape[1]]
                    again = moved[k][codes[:, k]] | (distances[:, k] < 0)
                    if again.any():
                        codes[again, k], distances[again, k] = nearest(part[again], book, np.arange(len(book)))
                    rest = np.flatnonzero(~again)
                    if len(rest) and moved[k].any():
                        entry, distance = nearest(part[rest], book, np.flatnonzero(moved[k]))
                        old, before = codes[rest, k], distances[rest, k]
                        better = (distance < before) | ((distance == before) & (entry < old))
                        codes[rest, k] = np.where(better, entry, old)
                        distances[rest, k] = np.where(better, distance, before)
                made = [_lists(codes.astype(np.int32)), _lists(distances)]
                yield pa.RecordBatch.from_arrays([batch.column("rest"), batch.column("vector"), *made], ["rest", "vector", "code", "distance"])

    return assign


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _totals(entries: int, parts: int):
    """Sums of the parts of each entry by component; the component after the last one counts them."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            vectors, codes = _matrix(batch.column("vector")), _matrix(batch.column("code"))
            if len(batch):
                split = vectors.reshape(len(vectors), parts, -1)
                if sums is None:
                    sums = np.zeros((parts, entries, split.shape[2] + 1), np.int64)
                for k in range(parts):
                    order = np.argsort(codes[:, k], kind="stable")
                    used, first, many = np.unique(codes[order, k], return_index=True, return_counts=True)
                    sums[k, used, :-1] += np.add.reduceat(split[order, k], first, axis=0)
                    sums[k, used, -1] += many
        if sums is not None:
            part, entry = np.nonzero(sums[:, :, -1])
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), _lists(sums[part, entry])], ["part", "entry", "sums"])

    return totals


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the rounded-down mean of its parts; at most one row an entry and component is collected."""
    parts, entries, width = books.shape
    sums = state.select("vector", "code").mapInArrow(_totals(entries, parts), "part long, entry long, sums array<long>")
    rows = sums.select("part", "entry", F.posexplode("sums").alias("at", "n")).groupBy("part", "entry", "at").agg(F.sum("n").alias("n"))
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for r in rows.collect():
        totals[r["part"], r["entry"], r["at"]] = r["n"]
    many = totals[:, :, -1:]
    return np.where(many > 0, totals[:, :, :-1] // np.maximum(1, many), books)


def _scaled(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))


def compress_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """The codes of `vectors`, and the codebooks (part, entry, component) that they refer to.

    The first result has the columns of `vectors` without `vector`, plus
    `code` (an entry for each part) and `error` (the sum of squared distances
    to them); columns of these names are replaced. Components are counted in
    steps of 1/1024, rounded down. Codebooks start from the `entries` smallest
    ids, of equal ids the smaller vectors; fewer rows give smaller codebooks.

    Vectors that are null, empty or hold a null or non-finite component are
    left out, as are those with a component of 262,144 or more in size, and
    those of another length than most. Repeated rows are separate vectors. An
    empty table gives no rows and empty codebooks. `parts` must divide the
    length.
    """
    rest = [c for c in vectors.columns if c not in (vector, "code", "error")]
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    none = F.array_repeat(F.lit(0), parts), F.array_repeat(F.lit(-1).cast("long"), parts)
    state = vectors.filter(fits & (F.size(vector) > 0)).select(
        F.struct(*rest).alias("rest"), _scaled(F.col(vector)).alias("vector"), none[0].alias("code"), none[1].alias("distance")
    )
    lengths = state.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    if length % parts:
        raise ValueError(f"vectors of length {length} have no {parts} equal parts")
    state = keep(state.filter(F.size("vector") == length), "scaled-vectors")
    first = state.orderBy(f"rest.`{vec_id}`", "vector").limit(entries).select("vector").collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)
    moved = np.ones(books.shape[:2], bool)
    schema = state.schema
    for round_ in range(rounds + 1):
        state = keep(state.mapInArrow(_assign(books, moved), schema), "vector-codes")
        if round_ < rounds and len(first):
            before, books = books, _moved_books(state, books)
            moved = (books != before).any(axis=2)
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b)
    return state.select("rest.*", "code", error.alias("error")), books


def restore_vector(code: list[int], codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for, each component at the middle of its step."""
    return (np.concatenate([book[entry] for book, entry in zip(codebooks, code)]) + 0.5) / SCALE


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as four bytes, with its error and that of its label."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )
