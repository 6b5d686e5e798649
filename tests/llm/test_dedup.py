"""Exact copies, repeated lines and near copies against plain definitions, on small made-up texts."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.components import components
from fleetpulse.llm.exact_dedup import COPIES_SQL, drop_copies, label_copies
from fleetpulse.llm.line_dedup import REPEATED_LINES_SQL, documents_without_repeated_lines, drop_repeated_lines
from fleetpulse.llm.mixing import weigh_documents
from fleetpulse.llm.near_dedup import drop_near_copies, label_near_copies
from fleetpulse.llm.exact_dedup import document_copies
from fleetpulse.llm.sharding import shard_records
from fleetpulse.llm.words import PIECE, word_hashes

SCHEMA = "doc_id long, text string, kept string"
LONG_LINE = "this line is repeated in very many documents"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


@pytest.mark.parametrize(("query", "sql"), [(document_copies, COPIES_SQL), (documents_without_repeated_lines, REPEATED_LINES_SQL)])
def test_query_equals_its_sql(spark, data_dir, query, sql):
    path = f"{data_dir}/sf0.001"
    got = query(spark, path)
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    want = connection.sql(f"SELECT {', '.join(got.columns)} FROM ({sql})").fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_copies_of_odd_rows(spark):
    docs = _docs(spark, [(1, "a"), (3, "a"), (3, "a"), (None, "a"), (4, None), (5, ""), (6, "b" * 300_000)])
    kept = [r for r in label_copies(docs).collect() if r["kept"]]
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in kept) == [(3, 3, 4), (5, 5, 2), (6, 6, 1)]
    assert drop_copies(docs).columns == docs.columns
    assert sorted(r["doc_id"] for r in drop_copies(docs).collect()) == [3, 5, 6]
    assert label_copies(docs.limit(0)).count() == drop_copies(docs.limit(0)).count() == 0


def test_repeated_lines_of_odd_rows(spark):
    rows = [(i, f"own {i}\n  {LONG_LINE.upper()}\n\nend") for i in range(5)]
    docs = _docs(spark, [*rows, (9, f"{LONG_LINE}\n{LONG_LINE}"), (10, None), (10, None), (11, ""), (None, LONG_LINE)])
    out = {(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(docs).collect()}
    assert out == {
        *((i, f"own {i}\n\nend", 4, 1) for i in range(5)),
        (9, f"{LONG_LINE}\n{LONG_LINE}", 2, 0), (10, "", 1, 0), (11, "", 1, 0), (None, "", 1, 1),
    }
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def _brute_force_components(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and a != b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_copies_equal_brute_force(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[i : i + 44])) for i in range(12)]  # a chain: each is near the next ones only
    rows += [(20, "One  two\nthree"), (21, "one two three"), (22, "one two"), (23, ""), (24, None), (25, " \t"), (26, "É a"), (27, "é a")]
    rows += [(30 + i, f"{' '.join(words[:30])} {' '.join(f'v{i}x{k}' for k in range(8))}") for i in range(8)]
    got = {r["doc_id"]: r["component_id"] for r in label_near_copies(_docs(spark, rows)).collect()}
    assert got == _brute_force_components(rows)


def test_a_word_longer_than_a_piece_is_one_word():
    word = "ab" * PIECE
    hashes = word_hashes(f"x {word}c  {word}d yy {word}c x {'z' * (PIECE - 1)} x")
    assert len(hashes) == 8 and hashes[1] == hashes[4] != hashes[2]
    assert hashes[0] == hashes[5] == hashes[7] == word_hashes("x")[0] and hashes[3] == word_hashes("yy")[0]


def test_near_copies_of_odd_rows(spark):
    docs = _docs(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "x " * 700_000)])
    rows = label_near_copies(docs).collect()
    assert sorted((r["component_id"], r["kept"]) for r in rows) == [(1, False), (1, False), (1, True), (2, True)]
    assert drop_near_copies(docs).columns == docs.columns
    assert label_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(5, 5)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, **{100 + i: 100 for i in range(1, 9)}}


@pytest.mark.parametrize("operator", [
    drop_copies, drop_near_copies, drop_repeated_lines, weigh_documents,
    lambda docs: shard_records(docs, F.octet_length("text"), F.xxhash64("text"), 2),
])
def test_columns_keep_their_values_whatever_their_names(spark, operator):
    names = ["_row", "_text", "_dropped", "_gone", "_source", "_key", "_id", "_digest", "doc", "record", "cell", "chance"]
    texts = ["one two three", "four five six", None]
    docs = spark.createDataFrame([(i, t, "s", "en") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    docs = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names}).withColumn("_map", F.create_map(F.lit("a"), "doc_id"))
    rows = operator(docs).collect()
    assert len(rows) == 3 and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names) and all(r["_map"] == {"a": r["doc_id"]} for r in rows)
