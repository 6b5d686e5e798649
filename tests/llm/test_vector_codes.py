"""Vector codes against a plain version of the same rounds in exact integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetpulse.llm.vector_codes import compress_vectors, embedding_codes, nearest, restore_vector


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (id, vector) rows, every part compared with every entry in every round."""
    rows = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    cut = [[v[k * width : (k + 1) * width] for k in range(parts)] for _, v in rows]
    books = [[own[k] for own in cut[:entries]] for k in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for round_ in range(rounds + 1):
        found = [[min((distance(own[k], e), i) for i, e in enumerate(books[k])) for k in range(parts)] for own in cut]
        if round_ < rounds:
            for k in range(parts):
                for i in range(len(books[k])):
                    members = [own[k] for own, f in zip(cut, found) if f[k][1] == i]
                    if members:
                        books[k][i] = [sum(c) // len(members) for c in zip(*members)]
    return sorted((i, [e for _, e in f], sum(d for d, _ in f)) for (i, _), f in zip(rows, found)), books


@pytest.mark.parametrize("size", [1.0, 100_000.0])
def test_codes_equal_a_plain_version(spark, size):
    rng = np.random.default_rng(8)
    # Coarse values give equal distances, and many copies give entries that no part uses.
    vectors = rng.integers(-3, 4, (400, 8)) / 4 * size
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("-inf")] * 8), (904, []), (905, [1.0]), (906, [1e30] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, distance string")
    codes, books = compress_vectors(table, parts=4, entries=16, rounds=3)
    want, want_books = _plain(rows, 4, 16, 3)
    assert codes.columns == ["vec_id", "distance", "code", "error"]
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == want
    assert books.tolist() == want_books
    none, empty = compress_vectors(table.limit(0))
    assert none.count() == 0 and empty.size == 0


def test_nearest_prefers_the_lower_of_equal_entries():
    book = np.array([[5, 5], [0, 2], [2, 0], [0, 2]])
    entry, distance = nearest(np.array([[0, 0], [0, 2]]), book, np.array([1, 2, 3]))
    assert entry.tolist() == [1, 1] and distance.tolist() == [4, 0]


def test_query_and_restored_vectors(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    table = spark.read.parquet(f"{path}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    want, books = _plain(rows, 4, 256, 4)
    got = sorted(embedding_codes(spark, path).collect())
    assert [(r["vec_id"], r["code"], r["error"]) for r in got] == [(i, bytes(c).hex(), e) for i, c, e in want]
    assert sum({r["label_error"] for r in got}) == sum(e for *_, e in want)
    codes, found = compress_vectors(table)
    assert found.tolist() == books
    vectors = dict(rows)
    off = [np.square(restore_vector(r["code"], found) - vectors[r["vec_id"]]).sum() for r in codes.collect()]
    assert np.mean(off) < 0.5 * np.mean([np.square(v).sum() for v in vectors.values()])
