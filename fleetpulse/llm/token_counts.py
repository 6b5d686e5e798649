"""Token counts of whole texts, without keeping any token.

Texts are encoded in batches of near-equal bytes, and only the lengths leave
the task. A long text is cut between characters that no piece of the
vocabulary holds side by side; no token reaches over such a place, so the
counts of its parts add up to its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.encoding import tokenizer_path
from fleetpulse.llm.tables import read_table

BATCH_BYTES = 1_000_000  # text encoded in one call
PART_CHARS = 50_000  # length from which on a text is cut
LIMIT = 4096

_SPACE = "▁"  # how the vocabulary writes a blank


def balanced(texts: list[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """`texts` in order, in batches of near-equal bytes, about `limit` at most; no text is divided."""
    ends = np.cumsum([len(t.encode()) for t in texts])
    if len(texts):
        batches = -(-int(ends[-1]) // limit) or 1
        cuts = np.searchsorted(ends, np.arange(1, batches) * (ends[-1] / batches), "right")
        for a, b in zip([0, *cuts], [*cuts, len(texts)]):
            if a < b:
                yield texts[a:b]


class TokenCounter:
    """Counts tokens with the model in a file; strings of special tokens count as text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i))]
        self._pairs = np.array(sorted({ord(a) << 32 | ord(b) for p in pieces for a, b in zip(p, p[1:])}), np.int64)
        if len(model.encode("\n")) != 2:
            raise ValueError(f"{path} does not read a line break as a token of its own")

    def cut(self, text: str) -> list[str]:
        """`text` cut about every PART_CHARS characters, where two characters meet that no piece joins.

        Parts after the first get a line break in front. It keeps them from
        being read as the start of a text, and adds two tokens.
        """
        codes = np.frombuffer(text.replace(" ", _SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        safe = np.flatnonzero(~np.isin(codes[:-1] << 32 | codes[1:], self._pairs)) + 1
        wanted = np.searchsorted(safe, np.arange(PART_CHARS, len(text), PART_CHARS))
        cuts = np.unique(safe[wanted[wanted < len(safe)]]).tolist()
        return [("\n" if a else "") + text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        parts = [self.cut(t) if len(t) > PART_CHARS else [t] for t in texts]
        flat = [p for own in parts for p in own]
        sizes = [len(ids) for batch in balanced(flat) for ids in self._model.encode(batch, num_threads=1)]
        many = np.array([*map(len, parts)], np.int64)
        total = np.append(0, np.cumsum(np.array(sizes, np.int64)))
        return np.diff(total[np.append(0, np.cumsum(many))]) - 2 * (many - 1)


_counters: dict[str, TokenCounter] = {}


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _counters:
            _counters[path] = TokenCounter(path)
        for batch in batches:
            counts = _counters[path].count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(counts, pa.int64())], ["rest", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """`docs` without `text`, plus `n_bytes` (UTF-8) and `n_tokens`, as the sentencepiece model in a file counts them.

    Begin and end tokens are not counted. A null or empty text has 0 of both.
    Equal rows get equal counts, an empty table gives no rows, texts may be
    of any length. Existing columns named `n_bytes` or `n_tokens` are replaced.
    """
    rest = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select(F.struct(*rest, size).alias("rest"), F.col(text).alias("text"))
    return rows.mapInArrow(_count(model), f"rest {rows.schema['rest'].dataType.simpleString()}, n_tokens long").select("rest.*", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it passes 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("piece_bpe_32k.model")).withColumn("over_limit", F.col("n_tokens") > LIMIT)
