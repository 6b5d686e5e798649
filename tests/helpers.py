"""Comparison helpers: DuckDB SQL against Spark results, order-insensitive."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, TimestampType

TABLES = ("sensor_messages", "reading_store", "export_ledger", "reading_source", "documents")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", (value - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if isinstance(value, dict):
        return ("map", tuple(sorted((norm(k), norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def _spark_micros(df: DataFrame) -> DataFrame:
    """Timestamps as epoch microseconds, so no time zone touches the comparison."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def spark_rows(df: DataFrame) -> list[tuple]:
    nested = any(isinstance(f.dataType, (ArrayType, MapType, StructType)) for f in df.schema.fields)
    if nested:
        rows = df.collect()
        return [tuple(norm(v) for v in r) for r in rows]
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    rows = _spark_micros(df).collect()
    out = []
    for r in rows:
        out.append(tuple(("ts", v) if (name in ts_cols and v is not None) else norm(v) for name, v in zip(df.columns, r)))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    actual = spark_rows(df)
    missing = Counter(expected) - Counter(actual)
    extra = Counter(actual) - Counter(expected)
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
