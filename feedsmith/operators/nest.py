"""Nesting child rows into ordered lists of the parent row.

The feed nests discounts under products, variants under products, and images
and supplier prices under variants.  ``nest`` groups the child table on the
parent key (one shuffle of plain rows, which take less room than lists) and sorts
each list by an explicit order, since ``collect_list`` alone keeps no
repeatable order.  ``attach`` left-joins the lists to the parents and turns a
missing list into an empty one of the right type, so that parents without
children keep an empty list, never NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.operators.pick import sort_key

_KEY = "k"
_VALUE = "v"


def nest(
    child: DataFrame,
    key: str,
    element: Column,
    order: Sequence[tuple[str | Column, bool]],
    name: str,
) -> DataFrame:
    """One row per ``key`` of ``child`` with ``name``, the list of ``element`` sorted by ``order``.

    ``order`` is a sequence of (column, ascending) pairs with NULLs last;
    rows that tie on it keep their relative order unspecified but are all kept.
    """
    return child.repartition(key).groupBy(key).agg(sorted_list(element, order).alias(name))


def sorted_list(element: Column, order: Sequence[tuple[str | Column, bool]]) -> Column:
    """Aggregate: the list of ``element``, without NULLs, sorted by ``order`` as in :func:`nest`."""
    item = F.struct(sort_key(*order).alias(_KEY), element.alias(_VALUE))
    # sort_array and taking a field of an array of structs are compiled
    # expressions; no lambda runs per element.
    return F.sort_array(F.collect_list(F.when(element.isNotNull(), item))).getField(_VALUE)


def empty_array(element_type: T.DataType) -> Column:
    """An empty array of the given element type."""
    return F.array().cast(T.ArrayType(element_type, True))


def attach(parent: DataFrame, lists: DataFrame, key: str, name: str, parent_key: str | None = None) -> DataFrame:
    """``parent`` with the list column ``name`` of ``lists`` joined on ``key``; empty when absent."""
    element_type = lists.schema[name].dataType.elementType
    pk = parent_key or key
    joined = parent.join(lists.withColumnRenamed(key, pk), pk, "left")
    return joined.withColumn(name, F.coalesce(F.col(name), empty_array(element_type)))
