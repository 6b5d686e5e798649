"""From a table of documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on what the one before
it kept; `run` writes each result to the shared checkpoint folder and reads
it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm.encoding import tokenizer_path
from fleetpulse.llm.exact_dedup import drop_copies
from fleetpulse.llm.language import drop_unidentified
from fleetpulse.llm.mixing import mix_documents
from fleetpulse.llm.near_dedup import drop_near_copies
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.tables import keep, read_table


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return drop_unidentified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A draw of documents with the target shares of sources, languages and topics."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 2048."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
