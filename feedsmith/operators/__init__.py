"""Relational building blocks of the feed: picking rows, nesting lists, sized broadcasts."""

from feedsmith.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from feedsmith.operators.nest import attach, empty_array, nest
from feedsmith.operators.pick import asc, desc, first_per_key, sort_key

__all__ = [
    "BROADCAST_MAX_ROWS",
    "asc",
    "attach",
    "broadcast_if_small",
    "desc",
    "empty_array",
    "first_per_key",
    "nest",
    "sort_key",
]
