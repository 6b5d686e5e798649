"""Loading the tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.tables import read_ledger, read_messages, read_sources, read_store, table_path

MESSAGES = "sensor_messages"
STORE = "reading_store"
LEDGER = "export_ledger"
SOURCES = "reading_source"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log table of a folder."""
    return read_messages(spark, table_path(tables_dir, MESSAGES))


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading store table of a folder."""
    return read_store(spark, table_path(tables_dir, STORE))


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export ledger table of a folder."""
    return read_ledger(spark, table_path(tables_dir, LEDGER))


def sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of a folder that names the message behind each stored reading."""
    return read_sources(spark, table_path(tables_dir, SOURCES))


def stream_path(path: str) -> str:
    """A path a file stream can watch: a local folder as is, a single file or a remote path as a glob.

    File streams watch folders; a table kept as one file is matched by a glob
    on its own name instead, which finds a folder of that name as well.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in path or os.path.isfile(local):
        return path + "*"
    return path
