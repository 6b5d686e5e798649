"""Phrases against plain counting of every phrase as text."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from fleetpulse.llm import phrases
from fleetpulse.llm.phrases import Words, _slices, count_phrases, document_phrases, mine_phrases


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _plain(rows, least=30, contained=80, top=2000):
    """Rows (lang, rank, phrase, a, l, r, n, score) from (text, lang) rows."""
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", _lower(text)):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            counts.update((lang, *own[i : i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    chosen = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = Counter()
    for (lang, *own), a in chosen.items():
        for k in range(2, len(own)):
            for i in range(len(own) - k + 1):
                key = (lang, *own[i : i + k])
                inside[key] = max(inside[key], a)
    out = {}
    for p, a in chosen.items():
        lang, *own = p
        if 100 * inside[p] >= contained * a:
            continue
        cuts = [(counts[lang, *own[:k]], counts[lang, *own[k:]]) for k in range(1, len(own))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(own).encode(), l, r))
    return sorted(
        (lang, rank, p.decode(), -a, l, r, words[lang], -score)
        for lang, found in out.items() for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)
    )


def test_query_equals_plain_counting(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rows = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{path}/documents.parquet").select("text", "lang").collect()]
    got = sorted(map(tuple, document_phrases(spark, path).collect()))
    assert len(got) > 100 and got == _plain(rows)


def test_phrases_of_odd_rows(spark):
    draw = random.Random(2)
    words = ["New", "new", "york", "É", "é", "a\xa0b", "日", "x\ty", "of", "the", ".", "\n", " ", "", "Q"]
    rows = [(" ".join(draw.choices(words, k=60)), draw.choice(["en", "de", None, "und"])) for _ in range(200)]
    rows += [(None, "en"), ("", None), ("of the " * 20_000, "en"), ("of the " * 20, "en"), ("of the " * 20, "en")]
    docs = spark.createDataFrame([(i // 2, t, g, 1) for i, (t, g) in enumerate(rows)], "doc_id long, text string, lang string, key int")
    got = mine_phrases(docs, least=5, top=50)
    assert sorted(map(tuple, got.collect())) == _plain(rows, 5, top=50)
    assert mine_phrases(docs.limit(0)).count() == count_phrases(docs.filter("text is null")).count() == 0


def test_slices_divide_no_phrase(monkeypatch):
    texts = ["a b c. d e\nf " * 20, "g h", "", "i j k l m n o p"]
    columns = [pa.array(range(4)), pa.array([7] * 4), pa.array(texts)]
    batch = pa.RecordBatch.from_arrays(columns, ["key", "language", "text"])
    seen = []
    for size in (phrases.SLICE, 10):
        monkeypatch.setattr(phrases, "SLICE", size)
        seen.append(Counter(
            (int(keys[words.text[i]]), words.read(i, k)) for keys, words in _slices(batch) for k in (1, 2, 3) for i in words.phrases(k)[0]
        ))
    assert seen[0] == seen[1] and seen[0][0, "a b c"] == 20


def test_fingerprints_tell_phrases_apart():
    words = Words(["a b a b, B a\tb", "a b"], np.array([1, 2]))
    at, large, small = words.phrases(2)
    assert [words.read(i, 2) for i in at] == ["a b", "b a", "a b", "b a", "a b", "a b"]
    for codes in (large, small):
        assert codes[0] == codes[2] == codes[4] != codes[1] == codes[3]
    assert large[5] not in large[:5]  # another language
