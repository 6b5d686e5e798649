"""Shards, mixes, packed sequences and token files: laws that hold for any table."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.encoding import Encoder, encoder, tokenizer_path
from fleetpulse.llm.mixing import mix_documents, weigh_documents
from fleetpulse.llm.packing import pack_documents, plan_windows
from fleetpulse.llm.sharding import shard_records, write_shards
from fleetpulse.llm.token_files import TokenFile, read_checksums, write_token_files

ODD_TEXTS = [
    "", None, "a", " lead", "trail ", "two  spaces", "x\ny", "x\n\ny", "x \ny", "\nq", "tab\tq", "it's John's", "É ñ ß",
    "<|endoftext|> hi", "\r\nq w", "!!! ?", "1234 56a", "x y", "Σας ΣΑΣ", "日本 語", "end.", "a.b,c .", "word, " * 3000,
]


def _docs(spark, texts):
    rows = [(i, t, f"s{i % 3}", None if i % 7 == 0 else "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")


def test_shards_are_near_equal_and_gapless(spark, scratch):
    docs = _docs(spark, ["same text"] * 300 + [f"text {i} " * (i % 50) for i in range(600)] + [None])
    rows = shard_records(docs, F.octet_length("text") + 8, F.xxhash64("text"), 6, rows_per_part=50).collect()
    assert len(rows) == 901
    sizes, slots = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(sizes) == list(range(6))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_records(docs.limit(0), F.lit(1), F.lit(1), 3).count() == 0
    write_shards(docs, f"{scratch}/shards", 4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(r["doc_id"] for r in back.collect()) == list(range(901))


def test_mix_moves_shares_towards_the_targets(spark):
    texts = [("physics " if i % 2 else "biology ") + f"note number {i} " * 5 for i in range(900)]
    docs = _docs(spark, [*texts, None, ""]).withColumn("source", F.when(F.col("doc_id") < 700, "big").otherwise(F.col("source")))
    rows = weigh_documents(docs, sides=("source",), share=0.25, evenness=0.0).collect()
    tokens = {}
    for r in rows:
        assert 0 <= r["probability"] <= 1
        tokens[r["source"]] = tokens.get(r["source"], 0) + r["tokens"] * r["probability"]
    assert len(rows) == 902 and max(tokens.values()) < 1.1 * min(tokens.values())
    drawn = mix_documents(docs, sides=("source",), share=0.25, evenness=0.0)
    assert drawn.columns == docs.columns and 150 < drawn.count() < 400
    assert weigh_documents(docs.limit(0)).count() == 0


def test_mix_meets_given_shares(spark):
    texts = [("physics " if i % 2 else "biology ") + f"note number {i} " * 5 for i in range(900)]
    docs = _docs(spark, texts).withColumn("source", F.when(F.col("doc_id") < 800, "big").otherwise(F.col("source")))
    targets = {"source": {"s1": 0.2, "big": 0.5}, "lang": {None: 0.4}, "topic": {"physics": 0.75}}
    rows = weigh_documents(docs, topics=0, targets=targets).collect()
    tokens = sum(r["tokens"] * r["probability"] for r in rows)
    for side, wanted in targets.items():
        for value, share in wanted.items():
            got = sum(r["tokens"] * r["probability"] for r in rows if r[side] == value) / tokens
            assert abs(got - share) < 0.02, (side, value, got)


def test_plan_uses_every_piece_once_and_fills_windows():
    rng = np.random.default_rng(1)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 100, 60), rng.integers(1, 30, 60))}
    used, windows = dict.fromkeys(counts, 0), 0
    for times, chosen in plan_windows(counts, 100):
        windows += times
        assert sum(n * k for n, k in chosen.items()) <= 100
        for n, k in chosen.items():
            used[n] += times * k
    assert used == counts
    rooms: list[int] = []  # first fit, longest pieces first
    for n in sorted(counts, reverse=True):
        for _ in range(counts[n]):
            k = next((k for k, room in enumerate(rooms) if room >= n), len(rooms))
            rooms[k:] = [100 - n] if k == len(rooms) else [rooms[k] - n, *rooms[k + 1 :]]
    assert windows <= 1.01 * len(rooms) + 1


def test_encoder_equals_the_tokenizer():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = Tokenizer.from_file(tokenizer_path(name))
        plain.encode_special_tokens = True
        got = [ids.tolist() for ids in encoder(tokenizer_path(name)).encode(pa.array(ODD_TEXTS))]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]


def test_encoder_handles_accents_and_punctuation_after_words():
    # Words made up for this test.
    words = ["İ", "İzmir,", "bİ!", "ΣΑΣ--", "end...", "can't,", "x''", "ab),", "mp3,", "", "\nİ.", "\nfoo;", "Foo", "foo", "foo;"]
    texts = [" ".join(words[i:] + words[:i]) for i in range(len(words))] + words
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = Tokenizer.from_file(tokenizer_path(name))
        plain.encode_special_tokens = True
        for _ in range(2):  # the second time from memory
            got = [ids.tolist() for ids in encoder(tokenizer_path(name)).encode(pa.array(texts))]
            assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_encoder_spends_one_call_on_words_that_differ_in_punctuation(monkeypatch):
    fresh, calls = Encoder(tokenizer_path("word_bpe_49k.json")), []
    whole = fresh._whole
    monkeypatch.setattr(fresh, "_whole", lambda text: calls.append(text) or whole(text))
    letters = "abcdefghij"
    texts = [f"{a}{b}{c}***" for a in letters for b in letters for c in letters]
    assert len([*fresh.encode(pa.array(texts))]) == 1000 and len(calls) <= 2


def test_packed_pieces_hold_the_documents(spark):
    docs = _docs(spark, ODD_TEXTS)
    path = tokenizer_path("word_bpe_49k.json")
    pieces = pack_documents(docs, path, window=64).orderBy("sequence_id", "offset").collect()
    ends, by_doc = {}, {}
    for p in pieces:
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
        by_doc.setdefault(p["doc_id"], {})[p["start"]] = bytes(p["ids"])
    assert max(ends.values()) <= 64 and sorted(ends) == list(range(len(ends)))
    for i, ids in enumerate(encoder(path).encode(pa.array(ODD_TEXTS))):
        assert b"".join(d for _, d in sorted(by_doc[i].items())) == np.append(ids, 1).astype("<u4").tobytes()
    assert pack_documents(docs.limit(0), path).count() == 0


def test_token_files_give_back_the_ids(spark, scratch):
    docs, path = _docs(spark, ODD_TEXTS), tokenizer_path("byte_bpe_50k.json")
    index = write_token_files(docs, f"file://{scratch}/tokens", path)
    want = [np.append(ids, 0).astype("<u4") for ids in encoder(path).encode(pa.array(ODD_TEXTS))]
    rows = read_checksums(index, f"file://{scratch}/tokens").collect()
    assert {r["doc_id"]: r["ids_crc32"] for r in rows} == {i: zlib.crc32(ids.tobytes()) for i, ids in enumerate(want)}
    last = next(r for r in rows if r["doc_id"] == len(ODD_TEXTS) - 1)
    assert TokenFile(f"file://{scratch}/tokens", last["part"]).ids(last["start"] + 2500, 10).tolist() == want[-1][2500:2510].tolist()
    assert write_token_files(docs.limit(0), f"file://{scratch}/none", path).count() == 0
