"""Choosing one whole row per key by a total order.

A shop table often has several rows where the feed shows one (several stock
rows, one text per language).  The feed takes one *whole* row, the first by a
fixed order with NULLs last, so that fields never mix across rows and the
result does not depend on file order or partitioning.

``first_per_key`` is ``row_number() = 1`` over a window partitioned by the key.
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so each
task ships at most one row per key and the shuffle is no larger than the
number of distinct keys per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def asc(name: str) -> Column:
    """Ascending with NULLs last."""
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    """Descending with NULLs last."""
    return F.col(name).desc_nulls_last()


def _order(order: Order) -> list[Column]:
    return [asc(o) if isinstance(o, str) else o for o in order]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """The first row of ``df`` for each value of ``keys`` by ``order`` (strings mean ascending, NULLs last)."""
    window = Window.partitionBy(*keys).orderBy(*_order(order))
    rank = "__first_rank"
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def sort_key(*parts: tuple[str | Column, bool]) -> Column:
    """A struct that sorts like ``ORDER BY`` the given (column, ascending) parts, NULLs last.

    Structs compare field by field with NULL smallest, so each part becomes a
    NULL flag followed by the value (negated for descending order, so
    descending parts must be numeric).  Used to sort arrays of structs and for
    ``min`` over structs.
    """
    fields = []
    for i, (c, ascending) in enumerate(parts):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.isNull().alias(f"n{i}"))
        value = col if ascending else F.negative(col.cast("decimal(38,6)"))
        fields.append(value.alias(f"v{i}"))
    return F.struct(*fields)
