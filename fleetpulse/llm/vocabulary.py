"""Texts as indexes into the distinct words of their batch, and bounded samples of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000  # text handled at once; a longer text is handled alone


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from every fit: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows of `df`, or all if it has fewer, chosen by a hash of `key` where they lie."""
    share = rows / max(1, df.count())
    return df.filter(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(share * (1 << 40)))


def words_of(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each slice of texts: its distinct lower-case words, each word's index there, and the texts' bounds."""
    texts = texts.cast(pa.large_string()).fill_null("")
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, done + SLICE_BYTES, "right")))
        words = pc.split_pattern_regex(pc.utf8_lower(texts[at:end]), r"[^\pL\pM\pN]+")
        coded = words.flatten().dictionary_encode()
        yield coded.dictionary, coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
        at = end
