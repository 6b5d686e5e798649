"""Reading the document tables and keeping working tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import fresh_dir
from fleetpulse.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table `name` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def keep(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder under the shared checkpoint folder, and read back.

    The reader no longer depends on the tasks that made the rows, so a lost
    executor costs no recomputation, and values such as row numbers stay what
    they were.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
