"""Phrases whose words go together more often than apart, per language.

Words and phrases are named by Rabin-Karp fingerprints, which running totals
of polynomials give for many texts at once. Only fingerprints are shuffled,
with their count and two of the texts they occur in. Single words and pairs
come first; longer phrases follow only where all pairs in them are frequent,
which a filter of fixed size tells. The frequent ones are then looked up in
their two texts, where both must read the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import keep, read_table
from fleetpulse.llm.words import mix

LEAST, LONGEST = 30, 4  # occurrences and words of a phrase
CONTAINED = 80  # percent of a phrase's occurrences inside a longer one from which on it is dropped
TOP = 2000
UNKNOWN = "und"

SLICE = 250_000  # characters handled at once
FILTER_BITS = 27  # the filter of frequent pairs has two to this power bits

_KIND = np.zeros(256, np.uint8)  # 0: part of a word, 1: blank, 2: ends a piece
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 2
_PIECE_END = re.compile("[.,;:!?\n\x0b\x0c\r]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd
_PRIME, _SMALL_BASE = np.uint64((1 << 31) - 1), np.uint64(1_103_515_245)


def _small_powers(count: int) -> np.ndarray:
    """The first `count` powers of _SMALL_BASE modulo _PRIME, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * (out[-1] * _SMALL_BASE % _PRIME) % _PRIME])
    return out[:count]


class Words:
    """The words of some texts, and the fingerprints of their phrases."""

    def __init__(self, texts: list[str], languages: np.ndarray):
        """`languages` holds a number for the language of each text."""
        data = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
        self.data, kind = _LOWER[data], _KIND[data]
        edges = np.flatnonzero(np.diff(kind > 0, prepend=True, append=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text = np.searchsorted(np.cumsum([len(t.encode()) + 1 for t in texts]), self.starts, "right")
        self.language = languages.view(np.uint64)[self.text]
        piece = np.cumsum(kind == 2)[self.starts]
        self.room = np.searchsorted(piece, piece, "right") - np.arange(len(piece))  # words left in the piece, from each on
        self.large, self.small = self._fingerprints()

    def _fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Two fingerprints of each word: modulo 2^64, and modulo a prime."""
        size = self.ends - self.starts
        letters = np.cumsum(np.bincount(self.starts, minlength=len(self.data)) - np.bincount(self.ends, minlength=len(self.data) + 1)[:-1])
        place = np.arange(len(self.data))[letters > 0] - np.repeat(self.starts, size)
        bytes_, longest = self.data[letters > 0], int(size.max(initial=1))
        bounds = np.append(0, np.cumsum(size))
        powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(longest - 1, _BASE)))
        total = np.append(np.uint64(0), np.cumsum(_CODES[bytes_] * powers[place]))
        large = mix(np.diff(total[bounds]))
        total[1:] = np.cumsum((bytes_ + np.uint64(1)) * _small_powers(longest)[place] % _PRIME)
        return large, np.diff(total[bounds]) % _PRIME

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and both fingerprints of each phrase of `length` words; a phrase of none stands for its language."""
        at = np.flatnonzero(self.room >= length)
        large, small = mix(self.language[at] + np.uint64(length)), np.zeros(len(at), np.uint64)
        for i in range(length):
            large = mix(large * _BASE + self.large[at + i])
            small = (small * _SMALL_BASE + self.small[at + i]) % _PRIME
        return at, large, small

    def read(self, first: int, length: int) -> str:
        """The phrase of `length` words from word `first` on, in lower case with single blanks."""
        spans = zip(self.starts[first : first + length], self.ends[first : first + length])
        return b" ".join(self.data[a:b].tobytes() for a, b in spans).decode()


def _parts(text: str) -> Iterator[str]:
    """`text` cut after about every SLICE characters where a piece ends, so that no phrase is divided."""
    at = 0
    while end := _PIECE_END.search(text, at + SLICE):
        yield text[at : end.end()]
        at = end.end()
    yield text[at:]


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Words]]:
    """The words of about SLICE characters at a time, with the keys of their texts."""
    keys, languages = (batch.column(c).to_numpy() for c in ("key", "language"))
    rows, parts, held = [], [], 0
    for row, text in enumerate(batch.column("text")):
        for part in _parts(text.as_py()):
            if held and held + len(part) > SLICE:
                yield keys[rows], Words(parts, languages[rows])
                rows, parts, held = [], [], 0
            rows.append(row)
            parts.append(part)
            held += len(part)
    if rows:
        yield keys[rows], Words(parts, languages[rows])


def _slots(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    """The two bits that stand for each fingerprint in the filter."""
    return ((fingerprints >> np.uint64(s) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64) for s in (0, FILTER_BITS))


def _count(lengths: list[int], pairs: np.ndarray | None):
    """Phrases of `lengths` words, each with its count and a text; with `pairs`, only those made of pairs in that filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, words in _slices(batch):
                if pairs is not None:
                    at, found, _ = words.phrases(2)
                    known = np.logical_and(*(pairs[slot >> 6] >> (slot & 63) & 1 for slot in _slots(found)))
                    rare = np.ones(len(words.room) + 1, np.int64)
                    rare[at + 1] = ~known
                    rare = np.cumsum(rare)  # rare pairs up to the one that starts before each word
                for length in lengths:
                    at, large, small = words.phrases(length)
                    if pairs is not None:
                        usable = rare[at + length - 1] == rare[at]
                        at, large, small = at[usable], large[usable], small[usable]
                    order = np.argsort(large)
                    large, small = large[order], small[order]
                    new = np.flatnonzero(np.append(True, (large[1:] != large[:-1]) | (small[1:] != small[:-1]))[: len(at)])
                    many, text = np.diff(np.append(new, len(at))), words.text[at[order[new]]]
                    by_text = np.argsort(text)  # neighbours that share their text's key compress well
                    new, text = new[by_text], keys[text[by_text]]
                    columns = large[new].view(np.int64), small[new].view(np.int64), many[by_text], text
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["large", "small", "n", "text"])

    return count


def _frequent(texts: DataFrame, lengths: list[int], least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Fingerprints of the phrases that occur `least` times or more, their counts, and two of the texts each is in."""
    counted = texts.select("key", "language", "text").mapInArrow(_count(lengths, pairs), "large long, small long, n long, text long")
    sums = counted.groupBy("large", "small").agg(F.sum("n").alias("n"), F.min("text").alias("one"), F.max("text").alias("other"))
    return keep(sums.filter(F.col("n") >= least), "frequent-phrases")


def _filter(frequent: DataFrame) -> np.ndarray:
    """The filter that holds all of `frequent`; its size does not depend on their number."""
    slot = F.explode(F.array(*(F.shiftrightunsigned("large", s).bitwiseAND((1 << FILTER_BITS) - 1) for s in (0, FILTER_BITS))))
    bits = frequent.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS INT)))").alias("bits")
    ).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return out


def _look_up(longest: int):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            languages, wanted = batch.column("language").to_numpy(), batch.column("wanted")
            for i, text in enumerate(batch.column("text")):
                asked = np.sort(wanted[i].values.to_numpy())
                for part in _parts(text.as_py()):
                    words = Words([part], languages[i : i + 1])
                    for length in range(longest + 1):
                        at, large, small = words.phrases(length)
                        large, small = large.view(np.int64), small.view(np.int64)
                        hits = np.flatnonzero(asked[np.minimum(np.searchsorted(asked, large), len(asked) - 1)] == large)
                        hits = hits[np.unique(np.stack([large[hits], small[hits]]), axis=1, return_index=True)[1]]
                        rows += [(int(large[h]), int(small[h]), i, length, words.read(at[h], length)) for h in hits]
            large, small, row, length, phrase = zip(*rows) if rows else [()] * 5
            columns = [*(pa.array(c, pa.int64()) for c in (large, small)), batch.column("lang").take(pa.array(row, pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(length, pa.int32()), pa.array(phrase, pa.string())], ["large", "small", "lang", "length", "phrase"]
            )

    return look_up


def count_phrases(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST
) -> DataFrame:
    """`lang`, `length`, `phrase` and `n`: phrases of 1 to `longest` words that occur `least` times or more.

    Words are runs of characters other than blanks and tabs; phrases do not
    reach over line breaks or any of `.,;:!?`. A-Z count as a-z. The row of
    length 0 has the number of all words of the language. Null is the
    language `und`, null texts are empty, repeated rows all count, and an
    empty table gives no rows.
    """
    texts = docs.select(
        F.xxhash64(doc_id, text, lang).alias("key"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("language", F.xxhash64("lang"))
    found = _frequent(texts, [0, 1, 2][: longest + 1], least)
    if longest > 2:
        found = found.unionByName(_frequent(texts, [*range(3, longest + 1)], least, _filter(found)))
    asked = found.select("large", F.explode(F.array_distinct(F.array("one", "other"))).alias("key"))
    asked = asked.groupBy("key").agg(F.collect_set("large").alias("wanted"))
    read = texts.join(asked, "key").select("language", "lang", "text", "wanted").mapInArrow(
        _look_up(longest), "large long, small long, lang string, length int, phrase string"
    )
    same = F.min("phrase") == F.max("phrase")
    phrases = read.groupBy("large", "small").agg(
        F.min("lang").alias("lang"), F.min("length").alias("length"),
        F.when(same, F.min("phrase")).otherwise(F.raise_error(F.lit("two phrases share both fingerprints"))).alias("phrase"),
    )
    return keep(found.join(phrases, ["large", "small"]).select("lang", "length", "phrase", "n"), "phrase-counts")


def mine_phrases(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    least: int = LEAST, longest: int = LONGEST, contained: int = CONTAINED, top: int = TOP,
) -> DataFrame:
    """Each language's `top` phrases of 2 to `longest` words by how much their parts belong together.

    A phrase (`a` occurrences) is cut in two where its parts (`l` and `r`
    occurrences) stick together least; its `score` is 2000000 * a / (l + r),
    rounded down, and `n` the number of words of the language. A phrase is
    left out if `contained` percent of its occurrences could lie in one longer
    phrase. Ties go to the more frequent phrase, then to the first in byte
    order. Odd rows are handled as in `count_phrases`.
    """
    counts = count_phrases(docs, doc_id, text, lang, least, longest)
    chosen = counts.filter("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"))
    cut = chosen.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    part = lambda name, count: counts.filter("length > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = (
        cut.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - length)")})
        .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr("cast(a AS DECIMAL(20)) * 2000000 DIV (l + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    words = F.split("phrase", " ")
    within = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("length") - m + 1), lambda i: F.array_join(F.slice(F.col("words"), i, m), " "))))
    longer = (
        chosen.filter("length > 2").withColumn("words", words)
        .select("lang", F.explode(within).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    total = counts.filter("length = 0").select("lang", "n")
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    # A language's phrases are ranked in 64 parts first, so that no task sees them all.
    best = [Window.partitionBy("lang", *part).orderBy(*order) for part in ([F.pmod(F.xxhash64("phrase"), F.lit(64))], [])]
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .filter(F.coalesce(F.col("longer") * 100 < F.col("a") * contained, F.lit(True)))
        .withColumn("rank", F.row_number().over(best[0])).filter(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(best[1])).filter(F.col("rank") <= top)
        .join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
