"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bounds on a table broadcast to every task: its rows, and its estimated
# size (a fixed cost per row plus the UTF-8 bytes of its text columns).
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size check passes, else unchanged.

    A larger table is joined with a shuffle instead, where adaptive execution
    still splits skewed keys.
    """
    return sized_broadcast(df, fit_for_broadcast({"t": df}, max_rows)["t"])


def _size(df: DataFrame):
    text = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) for f in df.schema.fields
            if isinstance(f.dataType, T.StringType)]
    text_bytes = reduce(lambda a, b: a + b, text) if text else F.lit(0)
    return F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(text_bytes), F.lit(0)).cast("long").alias("text_bytes")


def fit_for_broadcast(
    tables: dict[str, DataFrame], max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> dict[str, bool]:
    """Size checks of several tables in one job: name -> small enough to broadcast.

    A table passes with at most ``max_rows`` rows and an estimated size of at
    most ``max_bytes``.  The tables are measured together and the job returns
    one small row per table.
    """
    if not tables:
        return {}
    parts = [df.agg(*_size(df)).select(F.lit(name).alias("name"), "n", "text_bytes") for name, df in tables.items()]
    return {
        r["name"]: r["n"] <= max_rows and r["n"] * ROW_OVERHEAD_BYTES + r["text_bytes"] <= max_bytes
        for r in reduce(DataFrame.unionByName, parts).collect()
    }


def sized_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """``df`` marked for broadcast when its size check passed, else unchanged."""
    return F.broadcast(df) if small else df
