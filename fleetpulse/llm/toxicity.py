"""Toxic passages and the toxicity of whole texts.

Word beginnings of several lengths get the log-odds of toxic against clean
texts, with a Dirichlet prior from all words, where the difference is
significant. A word gains what its best beginning does, so inflected and
compound forms count; a word without one costs a little.
One pass over a text finds its maximal segments, the passages that no longer
or shorter one outscores. How often chance gives such a score in a text of
that length follows an extreme-value law, and a curve fitted on labelled
texts turns this surprise into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import keep, read_table
from fleetpulse.llm.vocabulary import held_out, sample_rows, words_of

SAMPLE_DOCS = 12_000  # labelled documents, about, whose whole texts a model is fitted on
PRIOR_WORDS = 100_000.0  # weight of the prior, in words
WORD_COST = 0.5
SIGNIFICANT = 4.0  # standard errors by which log-odds must exceed 0
STEMS = (4, 5, 6, 8, 16)  # letters of the beginnings; a shorter word is its own


def maximal_segments(at: np.ndarray, gains: np.ndarray, cost: float = WORD_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score).

    Words at the sorted places `at` add `gains` (positive), every other word
    takes `cost`. Each segment knows the nearest one before it that starts at
    a lower total, so the time needed grows with the number of words alone.
    """
    segments: list[tuple[int, int, float, float, int]] = []  # first, last, total before and after, the lower one
    total, last = 0.0, -1
    for place, gain in zip(at.tolist(), gains.tolist()):
        total -= cost * (place - last - 1)
        first, before, after = place, total, total + gain
        total, last = after, place
        k = len(segments) - 1
        while True:
            while k >= 0 and segments[k][2] >= before:
                k = segments[k][4]
            if k < 0 or segments[k][3] >= after:
                break
            first, _, before, _, lower = segments[k]
            del segments[k:]
            k = lower
        segments.append((first, place, before, after, k))
    return [(a, b, after - before) for a, b, before, after, _ in segments]


@dataclass
class ToxicityModel:
    """Gains by toxic beginning for each of STEMS, the decay of chance scores, and the curve to a probability."""

    gains: list[dict[str, float]]
    decay: float = 1.0
    curve: tuple[float, float] = field(default=(0.0, 1.0))

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """The gain of each word, 0 where it has none."""
        out = np.zeros(len(words))
        for letters, gains in zip(STEMS, self.gains):
            if gains:
                place = pc.index_in(pc.utf8_slice_codeunits(words, 0, letters), pa.array(gains, words.type)).fill_null(-1)
                out = np.maximum(out, np.array([*gains.values(), 0.0])[place.to_numpy()])
        return out

    def surprise(self, segments: list[tuple[int, int, float]], words: int) -> float:
        """Sum of minus the log of each passage's expected number by chance, where below one."""
        return sum(max(0.0, self.decay * score - np.log(words)) for *_, score in segments)

    def probability(self, surprise: float) -> float:
        a, b = self.curve
        return float(1 / (1 + np.exp(-np.clip(a + b * np.log1p(surprise), -30, 30))))

    def read(self, texts: pa.Array) -> Iterator[tuple[list[tuple[int, int, float]], int]]:
        """The maximal segments and number of words of each text."""
        for distinct, which, bounds in words_of(texts):
            gains = self.word_gains(distinct)[which]
            hits = np.flatnonzero(gains)
            cuts = np.searchsorted(hits, bounds)
            for a, b, i, j in zip(bounds[:-1], bounds[1:], cuts[:-1], cuts[1:]):
                yield maximal_segments(hits[i:j] - a, gains[hits[i:j]]) if j > i else [], int(b - a)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method with a weak pull to (0, 0)."""
    design, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often toxic and clean texts use each word beginning of STEMS."""
    for batch in batches:
        for label in (0, 1):
            for distinct, which, _ in words_of(batch.column("text").filter(pc.equal(batch.column("label"), label))):
                times = pa.array(np.bincount(which, minlength=len(distinct)))
                none = pa.array(np.zeros(len(times), np.int64))
                for letters in STEMS:
                    stems = pc.utf8_slice_codeunits(distinct, 0, letters).cast(pa.string())
                    counts = (times, none) if label else (none, times)
                    yield pa.RecordBatch.from_arrays([pa.array([letters] * len(times)), stems, *counts], ["letters", "stem", "toxic", "clean"])


def _stem_gains(sample: DataFrame) -> list[dict[str, float]]:
    """For each of STEMS, the log-odds of the beginnings that are significantly toxic; only these reach the driver."""
    counts = keep(
        sample.mapInArrow(_count_stems, "letters long, stem string, toxic long, clean long")
        .groupBy("letters", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "word-beginnings",
    )
    totals = counts.groupBy("letters").agg(F.sum("toxic").alias("_toxic"), F.sum("clean").alias("_clean"))
    prior = (F.col("toxic") + F.col("clean")) / (F.col("_toxic") + F.col("_clean")) * PRIOR_WORDS
    smooth = {k: F.col(k) + prior for k in ("toxic", "clean")}
    odds = {k: F.log(v / (F.col(f"_{k}") + PRIOR_WORDS - v)) for k, v in smooth.items()}
    error = F.sqrt(1 / smooth["toxic"] + 1 / smooth["clean"])
    found = counts.join(F.broadcast(totals), "letters").withColumns({"gain": odds["toxic"] - odds["clean"], "error": error})
    found = found.filter((F.col("stem") != "") & (F.col("gain") > F.greatest(F.lit(1.0), SIGNIFICANT * F.col("error"))))
    gains: dict[int, dict[str, float]] = {letters: {} for letters in STEMS}
    for r in found.select("letters", "stem", "gain").collect():
        gains[r["letters"]][r["stem"]] = r["gain"]
    return list(gains.values())


def _clean_gains(model: ToxicityModel):
    """How many words of clean texts have each gain."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for distinct, which, _ in words_of(batch.column("text")):
                gains, place = np.unique(model.word_gains(distinct), return_inverse=True)
                times = np.bincount(place[which], minlength=len(gains))
                yield pa.RecordBatch.from_arrays([pa.array(gains), pa.array(times)], ["gain", "n"])

    return count


def _surprises(model: ToxicityModel):
    def surprises(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.surprise(*x) for x in model.read(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.float64())], ["label", "surprise"])

    return surprises


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """A model from rows of `text` and `label` (1: toxic)."""
    sample = keep(sample.select(F.coalesce("text", F.lit("")).alias("text"), (F.col("label") == 1).cast("int").alias("label")), "labelled-texts")
    if {r["label"] for r in sample.select("label").distinct().collect()} != {0, 1}:
        return ToxicityModel([], curve=(-3.0, 0.0))
    model = ToxicityModel(_stem_gains(sample))

    # The decay makes the mean of exp(decay * score) over the words of clean texts 1; half a word more of the
    # highest gain than was seen keeps it finite.
    clean = sample.filter("label = 0").select("text").mapInArrow(_clean_gains(model), "gain double, n long")
    times = {r["gain"]: r["n"] for r in clean.groupBy("gain").agg(F.sum("n").alias("n")).collect()}
    total, words = sum(times.values()) + 0.5, times.pop(0.0, 0)
    hit = np.array([*times, max(times, default=1.0)])
    share, missed = np.array([*times.values(), 0.5]) / total, words / total
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (share * np.exp(middle * hit)).sum() + missed * np.exp(-middle * WORD_COST)
        low, high = (middle, high) if mean < 1 else (low, middle)
    model.decay = low or 1.0
    scored = sample.mapInArrow(_surprises(model), "label int, surprise double").toArrow()
    model.curve = _logistic(np.log1p(scored["surprise"].to_numpy()), scored["label"].to_numpy().astype(float))
    return model


def _score(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])
        for batch in batches:
            scores, passages = [], []
            for segments, words in model.read(batch.column("_text")):
                scores.append(model.probability(model.surprise(segments, words)))
                passages.append([dict(zip(("first", "last", "score"), s)) for s in segments if model.decay * s[2] > np.log(words)])
            keys = [n for n in batch.schema.names if n != "_text"]
            made = [pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), *made], [*keys, "score", "passages"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`docs` without `text`, plus `score` (0 to 1) and `passages`.

    `passages` are the significant toxic passages by first and last word
    (counted from 0 over runs of letters and digits, an empty run at either
    end included) and score. A null, empty or clean text has none and gets
    the lowest score. Equal texts get equal scores, an empty table gives no
    rows. Existing columns of these names are replaced.
    """
    rest = [c for c in docs.columns if c not in (text, "score", "passages")]
    rows = docs.select(*rest, F.col(text).alias("_text"))
    kept = "".join(f"`{n}` {t}, " for n, t in rows.select(*rest).dtypes)
    return rows.mapInArrow(_score(model), f"{kept}score double, passages array<struct<first long, last long, score double>>")


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """A model from the whole texts of about SAMPLE_DOCS rows of `labels` (the id and `toxic`) that are not held out."""
    labelled = labels.filter(~held_out(doc_id) & F.col("toxic").isNotNull())
    chosen = sample_rows(labelled, doc_id, SAMPLE_DOCS).select(F.col(doc_id).alias("_id"), F.col("toxic").alias("label"))
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")
    return fit_toxicity(texts)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, with those kept from the fit marked."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages"
    )
