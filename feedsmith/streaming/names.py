"""Variant names maintained as variant-attribute links arrive as a stream.

Attribute texts are a small dimension read whole.  Each arriving link is
looked up there, and the streaming state keeps, per variant, the set of its
distinct (attribute, name) pairs, bounded by the number of attributes.  The
name is rebuilt from that set by the batch rules: non-NULL names in collation
order, joined with ``' - '``, NULL when none.  A link arriving again leaves the
set unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.operators.joins import broadcast_if_small
from feedsmith.plans.dimensions import language_key
from feedsmith.plans.variants import NAME_COLLATION, NAME_SEPARATOR
from feedsmith.sources.schema import FEED_LANGUAGE


def variant_name_updates(
    links: DataFrame,
    attribute_lang: DataFrame,
    language: str | int = FEED_LANGUAGE,
    languages: DataFrame | None = None,
) -> DataFrame:
    """Streaming aggregate: ``id_product_attribute``, ``name`` per variant seen so far.

    ``languages`` is the shop's language table, if it has one.
    """
    names = attribute_lang.where(F.col("id_lang") == language_key(language, languages)).select("id_attribute", "name")
    looked_up = links.select("id_product_attribute", "id_attribute").join(
        broadcast_if_small(names), "id_attribute", "left"
    )
    sets = looked_up.groupBy("id_product_attribute").agg(
        F.collect_set(F.struct("id_attribute", "name")).alias("parts")
    )
    named = F.filter(F.col("parts"), lambda p: p.getField("name").isNotNull())
    ordered = F.array_sort(
        F.transform(
            named,
            lambda p: F.struct(
                F.collate(p.getField("name"), NAME_COLLATION).alias("c"), p.getField("name").alias("n")
            ),
        )
    )
    joined = F.array_join(F.transform(ordered, lambda x: x.getField("n")), NAME_SEPARATOR)
    return sets.select(
        "id_product_attribute", F.when(F.size(named) > 0, joined).otherwise(F.lit(None).cast("string")).alias("name")
    )
