"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

from fleetpulse.llm import token_counts
from fleetpulse.llm.encoding import tokenizer_path
from fleetpulse.llm.token_counts import TokenCounter, balanced, count_tokens, document_token_counts

MODEL = tokenizer_path("piece_bpe_32k.model")


def test_counts_of_documents_equal_the_library(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    plain = SentencePieceProcessor(model_file=MODEL)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in document_token_counts(spark, path).collect()}
    sizes = {i: len(plain.encode(t)) for i, t in texts.items()}
    assert got == {i: (len(t.encode()), sizes[i], sizes[i] > 4096) for i, t in texts.items()}


def test_cut_texts_have_the_counts_of_whole_ones(monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 5)
    counter, plain, draw = TokenCounter(MODEL), SentencePieceProcessor(model_file=MODEL), random.Random(1)
    # Made up for the test: blanks of all kinds, the vocabulary's own blank, bytes without a piece, a special string.
    letters = ["a", "b", "ing", " ", "  ", "\n", "\t", "▁", "é", "日", "\x00", "<s>", ".", "　", "🙂"]
    texts = ["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(3000)]
    assert counter.count(texts).tolist() == [len(plain.encode(t)) for t in texts]
    assert any(len(counter.cut(t)) > 3 for t in texts)


def test_batches_are_balanced_and_complete():
    texts = ["é" * (i % 50) for i in range(1000)]
    batches = list(balanced(texts, 5000))
    sizes = [sum(len(t.encode()) for t in b) for b in batches]
    assert [t for b in batches for t in b] == texts and max(sizes) <= 5100 and min(sizes) > 4500
    assert list(balanced([])) == [] and list(balanced([""])) == [[""]]


def test_counts_of_odd_rows(spark):
    rows = [(1, None, "x", "y"), (1, None, "x", "y"), (None, "", None, None), (2, "a b " * 100_000, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rest string, n_tokens string")
    out = count_tokens(docs, MODEL)
    assert out.columns == ["doc_id", "rest", "n_bytes", "n_tokens"]
    plain = SentencePieceProcessor(model_file=MODEL)
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in out.collect()) == [(0, 0)] * 3 + [(400_000, len(plain.encode("a b " * 100_000)))]
    assert count_tokens(docs.limit(0), MODEL).count() == 0
