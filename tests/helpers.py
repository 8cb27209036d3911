"""Shared test helpers: canonical row values and DuckDB views over a data folder."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``, named after the file."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value):
    """A hashable form of a value that is equal across Spark rows and DuckDB results."""
    if isinstance(value, Row):
        return tuple((k, canonical(v)) for k, v in value.asDict(recursive=False).items())
    if isinstance(value, dict):
        return tuple((k, canonical(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return ("[",) + tuple(canonical(v) for v in value)
    if isinstance(value, Decimal):
        return ("dec", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("int", value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(canonical(v) for v in r) for r in rows)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(canonical(v) for v in r) for r in rel.fetchall())


def diff_summary(a: Counter, b: Counter, limit: int = 3) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in Spark ({sum((a - b).values())}): {only_a}\nonly in SQL ({sum((b - a).values())}): {only_b}"


def assert_same_as_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert s_rows == d_rows, diff_summary(s_rows, d_rows)
