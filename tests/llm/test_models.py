"""Language, toxicity and nearest neighbours against held-out labels and brute force."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from fleetpulse.llm.language import best_path, document_languages, drop_unidentified, identify_languages, learn_languages
from fleetpulse.llm.neighbours import nearest_vectors
from fleetpulse.llm.toxicity import document_toxicity, fit_toxicity, learn_toxicity, maximal_segments, score_toxicity


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = document_languages(spark, f"{data_dir}/sf0.01").filter("held_out").join(docs, "doc_id")
    right = found.filter("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "日本"), (5, "the " * 200_000)], "doc_id long, text string")
    rows = {r["doc_id"]: r["lang_pred"] for r in identify_languages(odd, learn_languages(docs)).collect()}
    assert [rows[i] for i in (1, 2, 3)] == ["und"] * 3 and rows[5] == "en"
    assert drop_unidentified(docs).columns == docs.columns


def test_texts_in_several_languages_are_identified(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    longest = docs.filter("lang is not null").groupBy("lang").agg(F.max_by("text", F.length("text")).alias("text"), F.count("*").alias("n"))
    parts = [r["text"].split() for r in longest.orderBy(F.desc("n")).limit(3).collect()]
    mixed = " ".join(w for words, n in zip(parts, (80, 60, 60)) for w in words[:n])
    # Made up for the test: a text of three languages, and one in a script that no document has.
    made = spark.createDataFrame([(-1, mixed), (-2, "ქართული ენა " * 50), (-3, "12 !?")], "doc_id long, text string")
    kept = drop_unidentified(docs.unionByName(made, allowMissingColumns=True)).filter("doc_id < 0")
    assert [r["doc_id"] for r in kept.collect()] == [-1]


def test_best_path_beats_all_others():
    rng = np.random.default_rng(3)
    for _ in range(30):
        scores = rng.normal(size=(6, 3)) * 3
        value = lambda p: scores[range(6), list(p)].sum() - 2.0 * np.count_nonzero(np.diff(p))
        assert np.isclose(value(best_path(scores, 2.0)), max(map(value, itertools.product(range(3), repeat=6))))


def _best_first(line, offset=0):
    """The best stretch of a line of scores, then those of what is left on both sides, as (first, last)."""
    sums = [(line[a:b].sum(), a, b) for a in range(len(line)) for b in range(a + 1, len(line) + 1)]
    best, a, b = max(sums, default=(0.0, 0, 0))
    if best <= 0:
        return []
    return _best_first(line[:a], offset) + [(offset + a, offset + b - 1)] + _best_first(line[b:], offset + b)


def test_maximal_segments_equal_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(40):
        at = np.flatnonzero(rng.random(30) < 0.4)
        gains = rng.random(len(at)) * 3 + 0.1
        line = np.full(30, -0.5)
        line[at] = gains
        found = maximal_segments(at, gains)
        assert [s[:2] for s in found] == _best_first(line)
        assert all(np.isclose(line[a : b + 1].sum(), s) for a, b, s in found)


def test_maximal_segments_of_many_hits_take_little_time():
    started = time.perf_counter()
    maximal_segments(np.arange(0, 1_600_000, 10), np.full(160_000, 1.0))
    assert time.perf_counter() - started < 5


def test_a_text_that_turns_toxic_late_teaches_its_end(spark):
    """Made-up words: `vile...` marks toxic texts, after more than 20,000 characters of ordinary ones."""
    start = "plain words of all kinds " * 1000
    rows = [(start + ("vilest vileness " * 20 if i % 4 == 0 else "mild kindness " * 20), int(i % 4 == 0)) for i in range(80)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    odd = spark.createDataFrame([(1, start), (2, start + "vilest vileness " * 20)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(odd, model).collect()}
    assert scores[1] < 0.3 < 0.7 < scores[2]


def test_documents_without_a_known_language(spark):
    docs = spark.createDataFrame([(1, "some words", None, {"a": 1}, 2), (2, None, None, None, 3)], "doc_id long, text string, lang string, _whole map<string,int>, _text int")
    assert [r["lang_pred"] for r in identify_languages(docs, learn_languages(docs)).collect()] == ["und", "und"]
    assert drop_unidentified(docs).count() == 2
    labelled = docs.withColumn("lang", F.lit("en")).unionByName(docs.withColumn("doc_id", F.col("doc_id") + 10).withColumn("lang", F.lit("en")))
    assert drop_unidentified(labelled).columns == docs.columns


def test_toxicity_of_held_out_documents(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet")
    rows = document_toxicity(spark, path).filter("held_out").join(labels, "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(toxic) > 0.8 and np.mean(clean) < 0.03
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 300_000)], "doc_id long, text string")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    assert all(r["score"] < 0.1 and not r["passages"] for r in score_toxicity(odd, learn_toxicity(docs, labels)).collect())


def test_neighbours_reach_brute_force_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert np.isclose(r["score"], vectors[r["query_id"]] @ vectors[r["vec_id"]])
    assert sorted(got) == list(range(0, 1500, 20)) and all(len(v) == 20 for v in got.values())
    hits = []
    for query, ids in got.items():
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:20]
        hits.append(len({*order} & {*ids}) / 20)
    assert np.mean(hits) > 0.95
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def _assert_exact(spark, vectors, every, **options):
    ids = pa.array(np.arange(len(vectors)))
    table = pa.table({"vec_id": ids, "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1]).cast(pa.list_(pa.float64()))})
    found = nearest_vectors(spark.createDataFrame(table), F.col("vec_id") % every == 0, **options).collect()
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    for query in range(0, len(vectors), every):
        order = [i for i in np.argsort(-(vectors @ vectors[query]))[:21] if i != query][:20]
        assert [got[query, k] for k in range(1, 21)] == order
    assert len(got) == 20 * len(range(0, len(vectors), every))


def test_neighbours_among_near_equal_vectors_and_beside_a_long_one(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 32))
    vectors[:1500] = vectors[0] + 0.003 * rng.normal(size=(1500, 32))
    vectors[2999] *= 100
    _assert_exact(spark, vectors, 50, block_bytes=100_000)


def test_neighbours_in_a_larger_table(spark):
    _assert_exact(spark, np.random.default_rng(7).normal(size=(30_000, 64)), 1000, block_bytes=5_000_000)


def test_pipeline_packs_what_its_stages_keep(spark, data_dir):
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0 < pieces.count()
