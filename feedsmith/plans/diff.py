"""Comparing two feed snapshots.

Each product of each snapshot is reduced to one digest per section (its
product fields, and each list column), computed where the row lives; only
ids and digests are shuffled for the full outer join on the product id.  So
the comparison moves a few dozen bytes per product however large the
descriptions and lists are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "product_id"
PRODUCT_SECTION = "product"


def feed_sections(feed: DataFrame) -> dict[str, list[str]]:
    """Sections of a feed: ``product`` (its scalar fields) and one per list column."""
    scalar = [f.name for f in feed.schema.fields if f.name != KEY and not isinstance(f.dataType, T.ArrayType)]
    lists = [f.name for f in feed.schema.fields if isinstance(f.dataType, T.ArrayType)]
    sections = {PRODUCT_SECTION: scalar}
    sections.update({name: [name] for name in lists})
    return sections


def _digests(feed: DataFrame, sections: dict[str, list[str]]) -> DataFrame:
    cols = [F.col(KEY)]
    for name, columns in sections.items():
        present = [c for c in columns if c in feed.columns]
        value = F.to_json(F.struct(*[F.col(f"`{c}`") for c in present])) if present else F.lit("")
        cols.append(F.sha2(value, 256).alias(f"d_{name}"))
    return feed.select(*cols)


def feed_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products added, removed or changed between two feed snapshots.

    Columns: ``product_id``, ``change`` (``added``, ``removed`` or ``changed``)
    and ``sections``, the names of the sections that differ: ``product`` for the
    product fields, then the lists by their names, in feed order.  A section
    present in only one snapshot counts as changed.  Unchanged products are not
    listed.
    """
    sections = feed_sections(old)
    for name, columns in feed_sections(new).items():
        merged = sections.setdefault(name, [])
        merged.extend(c for c in columns if c not in merged)
    names = list(sections)
    a = _digests(old, sections).select(KEY, *[F.col(f"d_{n}").alias(f"a_{n}") for n in names], F.lit(True).alias("in_old"))
    b = _digests(new, sections).select(KEY, *[F.col(f"d_{n}").alias(f"b_{n}") for n in names], F.lit(True).alias("in_new"))
    joined = a.join(b, KEY, "full_outer")
    differs = [F.when(F.col(f"a_{n}") != F.col(f"b_{n}"), F.lit(n)) for n in names]
    changed = F.array_compact(F.array(*differs))
    result = joined.select(
        KEY,
        F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").otherwise("changed").alias("change"),
        # A product in one snapshot only has no digests to compare, which leaves its array empty.
        changed.alias("sections"),
    )
    return result.where((F.col("change") != "changed") | (F.size("sections") > 0))
