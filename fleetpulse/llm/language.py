"""Language of whole texts and of the spans of mixed-language texts.

A word's script leaves only the languages written in it. Each of these gets a
score for the word from the frequency of its three-byte pieces and of the
word itself. The best path through a text's words, with a penalty for each
change of language, gives its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import read_table
from fleetpulse.llm.vocabulary import held_out, sample_rows, words_of
from fleetpulse.llm.words import word_hashes

SAMPLE_DOCS = 6000  # labelled documents, about, whose whole texts a model is fitted on
SWITCH_PENALTY = 15.0
UNKNOWN = "und"

#: First code points of blocks of letters, and the script each belongs to ("" for none of them).
SCRIPTS = [
    (0x0000, ""), (0x0041, "Latin"), (0x0250, ""), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0780, ""), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, ""),
    (0x0B80, "Tamil"), (0x0C00, ""), (0x0E00, "Thai"), (0x0E80, ""), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""), (0x3040, "Kana"), (0x3100, ""), (0x3400, "Han"),
    (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""), (0x20000, "Han"), (0x32000, ""),
]
_FIRST = np.array([first for first, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])

_TABLE = 1 << 16


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table places of all three-byte pieces, the first of each word, each word's own place, and its script."""
    data = np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8).astype(np.int64)
    starts = np.flatnonzero(data == 32)[:-1]
    pieces = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 40503 % _TABLE
    whole = (word_hashes(" ".join(words)) >> np.uint64(48)).astype(np.int64)
    script = _SCRIPT[np.searchsorted(_FIRST, [ord(w[0]) for w in words], "right") - 1]
    # The piece that starts at a word's last byte reaches into the next word and is left out.
    inside = np.ones(len(pieces), bool)
    inside[starts[1:] - 1] = False
    return pieces[inside], starts - np.arange(len(starts)), whole, script


@dataclass
class LanguageModel:
    """Log frequencies of pieces and words by language, and which languages use which script."""

    languages: list[str]
    pieces: np.ndarray
    words: np.ndarray
    scripts: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """A row of scores for each word, 0 for all languages where it tells nothing."""
        lettered = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in words], bool)
        out = np.zeros((len(words), len(self.languages)))
        if not lettered.any():
            return out
        pieces, starts, whole, script = _features([w for w, ok in zip(words, lettered) if ok])
        found = np.add.reduceat(self.pieces[pieces], starts) + self.words[whole]
        allowed = self.scripts[script]
        found = np.where(allowed, found, found.min() - SWITCH_PENALTY)
        found[~allowed.any(axis=1)] = 0
        out[lettered] = found - found.max(axis=1, keepdims=True)
        return out


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often texts of each label use each piece, word and script, from all texts of a task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for label in pc.unique(batch.column("label")).to_pylist():
            own = counts.setdefault(label, np.zeros((3, _TABLE), np.int64))
            for distinct, which, _ in words_of(batch.column("text").filter(pc.equal(batch.column("label"), label))):
                distinct, count = distinct.to_pylist(), np.bincount(which, minlength=len(distinct))
                used = [i for i, w in enumerate(distinct) if any(map(str.isalpha, w))]
                if used:
                    found, starts, whole, script = _features([distinct[i] for i in used])
                    times = count[used]
                    repeated = np.repeat(times, np.diff([*starts, len(found)]))
                    for row, places, weights in zip(own, (found, whole, script), (repeated, times, times)):
                        row += np.bincount(places, weights, _TABLE).astype(np.int64)
    for label, own in counts.items():
        kind, place = np.nonzero(own)
        columns = [pa.array([label] * len(kind), pa.string()), *map(pa.array, (kind, place, own[kind, place]))]
        yield pa.RecordBatch.from_arrays(columns, ["label", "kind", "place", "n"])


def fit_languages(sample: DataFrame) -> LanguageModel:
    """A model from rows of `text` and `label`; only counts reach the driver, a bounded number for each label."""
    counts = sample.select("text", F.col("label").cast("string")).mapInArrow(_count_features, "label string, kind long, place long, n long")
    found = counts.groupBy("label", "kind", "place").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(found["label"].unique().to_pylist())
    which = pc.index_in(found["label"], pa.array(languages, pa.string())).to_numpy()
    sums = np.zeros((3, _TABLE, len(languages)))
    sums[found["kind"].to_numpy(), found["place"].to_numpy(), which] = found["n"].to_numpy()
    pieces, words, scripts = sums[0] + 0.05, sums[1] + 0.05, sums[2, : len(_NAMES)]
    allowed = scripts >= 0.001 * np.maximum(1, scripts.sum(axis=0))
    allowed[_NAMES.index("")] = True
    return LanguageModel(languages, *(np.log(x / x.sum(axis=0)) for x in (pieces, words)), allowed)


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the path with the highest sum of scores less `penalty` a change."""
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, [best]], axis=0)
    low = np.minimum(0, np.minimum.accumulate(gain, axis=0))
    if (gain - low).max(initial=0) <= penalty:  # no stretch gains enough to pay for a change
        return np.full(len(scores), best)
    came, now = np.empty(scores.shape, np.int64), scores[0]
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(now.argmax())
        changed = now[top] - penalty > now
        came[i] = np.where(changed, top, stay)
        now = np.where(changed, now[top] - penalty, now) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = now.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def _identify(model: LanguageModel, inside: str | None):
    """Adds results to the column `rest`; the text is its field `inside`, or else the column `text`."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for distinct, which, bounds in words_of(batch.column("rest").field(inside) if inside else batch.column("text")):
                distinct = distinct.to_pylist() if model.languages else []
                lettered = np.array([any(map(str.isalpha, w)) for w in distinct], bool)
                table = model.scores(distinct)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    own = which[a:b][lettered[which[a:b]]] if model.languages else []
                    if not len(own):
                        rows.append((UNKNOWN, 0.0, 0.0, []))
                        continue
                    scores = table[own]
                    path = best_path(scores)
                    many = np.bincount(path, minlength=len(model.languages))
                    top, found = int(many.argmax()), np.flatnonzero(many)
                    totals = [scores[path == k].sum(axis=0) for k in found]
                    sure = np.zeros(len(many))
                    sure[found] = [1 / np.exp(np.minimum(700, t - t[k])).sum() for k, t in zip(found, totals)]
                    share = sure * many / len(path)
                    cuts = np.flatnonzero(np.diff(path, prepend=-1))
                    spans = [{"lang": model.languages[path[i]], "words": int(n)} for i, n in zip(cuts, np.diff([*cuts, len(path)]))]
                    rows.append((model.languages[top], float(share[top]), float(share.sum()), spans))
            columns = list(zip(*rows)) or [()] * 4
            spans = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
            made = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.float64(), spans))]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), *made], ["rest", *FOUND])

    return identify


FOUND = ["lang_pred", "score", "certainty", "spans"]
_FOUND_TYPES = "lang_pred string, score double, certainty double, spans array<struct<lang string, words long>>"


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` plus `lang_pred`, `score`, `certainty` and `spans`, without `text`.

    `spans` lists language and length in words (those with letters) from the
    start of the text on. `lang_pred` is the language of most words, `score`
    its share of them times the certainty that they are in it, `certainty` the
    sum of this over all languages of the text. A text without letters, empty
    or null gets `und`, 0, 0 and no spans, as does every text if the model
    knows no language. Equal rows get equal results, an empty table none.
    Existing columns of these names are replaced.
    """
    rest = [c for c in docs.columns if c not in (text, *FOUND)]
    rows = docs.select(F.struct(*rest).alias("rest"), F.col(text).alias("text"))
    return rows.mapInArrow(_identify(model, None), f"rest {rows.schema['rest'].dataType.simpleString()}, {_FOUND_TYPES}").select("rest.*", *FOUND)


def learn_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model from about SAMPLE_DOCS labelled documents that are not held out; their whole texts count."""
    labelled = docs.filter(~held_out(doc_id) & F.col(lang).isNotNull())
    return fit_languages(sample_rows(labelled, doc_id, SAMPLE_DOCS).select(F.col(text).alias("text"), F.col(lang).alias("label")))


def drop_unidentified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose languages, one or several, are told with a certainty of at least `least`, columns unchanged.

    Null and empty texts and those without letters go. Texts count whole,
    however long; equal rows share their fate, ties between languages do not
    matter, and an empty table stays empty. If no document has a `lang` to
    learn from, nothing can be told and all rows stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    rows = docs.select(F.struct(*docs.columns).alias("rest"))
    found = rows.mapInArrow(_identify(model, "text"), f"rest {rows.schema['rest'].dataType.simpleString()}, {_FOUND_TYPES}")
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("certainty") >= least)).select("rest.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with those kept from the fit marked."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")
