"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("prod_sku", "prod_sku_changes", "launch_requests", "dest_listing")


def duckdb_rows(tables_dir: str, sql: str, timestamp_columns: set[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    rel = con.execute(f"SELECT * FROM ({sql}) AS q")
    columns = [d[0] for d in rel.description]
    if timestamp_columns:
        replaced = ", ".join(f"epoch_us({c}) AS {c}" for c in timestamp_columns)
        rel = con.execute(f"SELECT * REPLACE ({replaced}) FROM ({sql}) AS q")
    return columns, rel.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple], set[str]]:
    stamps = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    out = df.select(*[F.unix_micros(F.col(c)).alias(c) if c in stamps else F.col(c) for c in df.columns])
    return df.columns, [tuple(r) for r in out.collect()], stamps


def canonical(value):
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    columns, rows, stamps = spark_rows(df)
    expected_columns, expected = duckdb_rows(tables_dir, sql, stamps)
    assert [c.lower() for c in columns] == [c.lower() for c in expected_columns]
    got = Counter(tuple(canonical(v) for v in r) for r in rows)
    want = Counter(tuple(canonical(v) for v in r) for r in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    return len(rows)
