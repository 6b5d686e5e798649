"""Token ids in Arrow files of equal-length sequences.

Each file holds record batches of two fixed-size-list columns, `ids` and
`mask`, so sequence n lies at a computable place and a reader maps it into
memory without a copy. Documents follow each other in id order across the
files; only a file's last sequence is padded, where the mask is false. An
index table says where each document starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.encoding import encoder, tokenizer_path
from fleetpulse.llm.tables import keep, read_table
from fleetpulse.session import fresh_dir

SEQUENCE = 2048
BATCH = 256  # sequences in a record batch


def _file_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(id_type, SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])


def _record_batch(ids: np.ndarray, id_type: pa.DataType) -> pa.RecordBatch:
    """`ids` as whole sequences, padded with masked zeros."""
    padded = np.zeros(-(-len(ids) // SEQUENCE) * SEQUENCE, id_type.to_pandas_dtype())
    padded[: len(ids)] = ids
    columns = [pa.array(padded), pa.array(np.arange(len(padded)) < len(ids))]
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(c, SEQUENCE) for c in columns], schema=_file_schema(id_type))


def _write(folder: str, tokenizer: str, end_id: int, id_type: pa.DataType):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, draft = f"{root}/part-{part:06d}.arrow", f"{root}/_{uuid.uuid4().hex}"
        index, waiting, held, start = [], [], 0, 0
        with store.open_output_stream(draft) as out, pa.ipc.new_file(out, _file_schema(id_type)) as file:
            for batch in batches:
                sizes = []
                for ids in encoder(tokenizer).encode(batch.column("_text")):
                    waiting += [ids, [end_id]]
                    held += len(ids) + 1
                    sizes.append(len(ids) + 1)
                    if held >= BATCH * SEQUENCE:
                        every = np.concatenate(waiting)
                        whole = len(every) // (BATCH * SEQUENCE) * BATCH * SEQUENCE
                        for at in range(0, whole, BATCH * SEQUENCE):
                            file.write_batch(_record_batch(every[at : at + BATCH * SEQUENCE], id_type))
                        waiting, held = [every[whole:]], len(every) - whole
                starts = start + np.cumsum([0, *sizes])
                start = int(starts[-1])
                index.append((batch.column("_id"), starts[:-1], sizes))
            if held:
                file.write_batch(_record_batch(np.concatenate(waiting), id_type))
        store.move(draft, name)  # a repeated task puts the same file in the same place
        for doc_ids, starts, sizes in index:
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([part] * len(sizes), pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                ["_id", "part", "start", "n_tokens"],
            )

    return write


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, folder: str, part: int):
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/part-{part:06d}.arrow"
        local = isinstance(store, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))

    def ids(self, start: int, count: int) -> np.ndarray:
        """`count` ids from position `start` of the file on."""
        out, whole = [], BATCH * SEQUENCE
        while count:
            batch = self._file.get_batch(start // whole).column("ids").flatten().to_numpy()
            out.append(batch[start % whole : start % whole + count])
            start, count = start + len(out[-1]), count - len(out[-1])
        return np.concatenate(out) if len(out) != 1 else out[0]


def _checksums(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, file = None, None
        for batch in batches:
            sums = []
            for p, start, count in zip(*(batch.column(c).to_pylist() for c in ("part", "start", "n_tokens"))):
                if p != part:
                    part, file = p, TokenFile(folder, p)
                sums.append(zlib.crc32(file.ids(start, count).astype("<u4").tobytes()))
            yield batch.append_column("ids_crc32", pa.array(sums, pa.int64()))

    return read


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
    doc_id: str = "doc_id", text: str = "text", id_type: pa.DataType = pa.uint16(),
) -> DataFrame:
    """Write the ids of `docs` in ascending id order to the new folder `folder`, a URI that all executors reach.

    Returns the index: the document's id, `part` (number of its file),
    `start` within the file, and `n_tokens`, with `end_id` counted. A null or
    empty text has the end id only. Null ids come first, repeated ids follow
    each other. An empty table gives an empty index. `id_type` must hold the
    tokenizer's largest id.
    """
    kind = docs.select(doc_id).dtypes[0][1]
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    ordered = (
        docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
        .sort("_id", F.xxhash64("_text")).select("_id", "_text")
    )
    index = ordered.mapInArrow(
        _write(folder, tokenizer, end_id, id_type), f"_id {kind}, part int, start long, n_tokens long"
    )
    return keep(index, "token-index").withColumnRenamed("_id", doc_id)


def read_checksums(index: DataFrame, folder: str) -> DataFrame:
    """`index` plus `ids_crc32`, computed from the ids that the files of `folder` hold."""
    schema = ", ".join(f"{n} {t}" for n, t in index.dtypes)
    return index.mapInArrow(_checksums(folder), f"{schema}, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back: place, length and checksum of each."""
    folder = fresh_dir(spark, "token-files")
    index = write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
    parts = parts.select("part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_before"))
    return read_checksums(index, folder).join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"
    )
