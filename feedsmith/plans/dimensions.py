"""The small dimension tables of the catalog, and the size check that lets them be broadcast.

Brands, category texts, attribute texts and suppliers are small: hundreds to
thousands of rows whatever the size of the catalog.  Joining the large tables
to them with a broadcast keeps the hot keys of those joins (one attribute on a
tenth of the links, one supplier on a third of the supplier prices) out of any
shuffle.  Each is broadcast only after a check that it holds at most
:data:`~feedsmith.operators.joins.BROADCAST_MAX_ROWS` rows and an estimated
:data:`~feedsmith.operators.joins.BROADCAST_MAX_BYTES`; otherwise it is joined
with a shuffle, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.operators.joins import fit_for_broadcast, sized_broadcast
from feedsmith.operators.pick import first_per_key
from feedsmith.sources.catalog import Catalog
from feedsmith.sources.schema import FEED_LANGUAGE, LANGUAGE_IDS


def language_id(language: str | int) -> int:
    """The id of an ISO language code in a shop without a language table (or an id given as is)."""
    if isinstance(language, int) and not isinstance(language, bool):
        return language
    try:
        return LANGUAGE_IDS[str(language)]
    except KeyError:
        raise ValueError(f"unknown language {language!r}; known: {', '.join(LANGUAGE_IDS)}") from None


def language_key(language: str | int, languages: DataFrame | None = None) -> Column:
    """The id of a language as a column; a code is looked up in the shop's ``languages`` table if it has one.

    A code that the table lacks gives NULL, so no text is in that language.
    """
    if languages is None or not isinstance(language, str):
        return F.lit(language_id(language)).cast("bigint")
    return languages.where(F.col("iso_code") == language).agg(F.min("id_lang")).scalar()


def language_table(cat: Catalog) -> DataFrame | None:
    return cat.lang if "lang" in cat else None


def brands(cat: Catalog) -> DataFrame:
    """``id_manufacturer``, ``brand``: the brand names as stored."""
    return cat.manufacturer.select("id_manufacturer", F.col("name").alias("brand"))


def category_pick(cat: Catalog) -> DataFrame:
    """``id_category``, ``category_slug``: the chosen text row of each category (language, then slug)."""
    c = cat.category_lang.select("id_category", "id_lang", "link_rewrite")
    return first_per_key(c, ["id_category"], ["id_lang", "link_rewrite"]).select(
        "id_category", F.col("link_rewrite").alias("category_slug")
    )


def attribute_names(cat: Catalog, language: str | int | None = FEED_LANGUAGE) -> DataFrame:
    """``id_attribute``, ``id_lang``, ``name``: attribute texts, of one language or of all."""
    names = cat.attribute_lang.select("id_attribute", "id_lang", "name")
    if language is not None:
        names = names.where(F.col("id_lang") == language_key(language, language_table(cat)))
    return names


def suppliers(cat: Catalog) -> DataFrame:
    """``id_supplier``, ``name``: supplier names as stored."""
    return cat.supplier.select("id_supplier", "name")


# The table each dimension comes from; it has at least as many rows and text bytes, so it is what the check measures.
SOURCE_TABLES = {"brand": "manufacturer", "category": "category_lang", "attribute": "attribute_lang", "supplier": "supplier"}


def measure(cat: Catalog, *kinds: str, **others: DataFrame) -> None:
    """Check the sizes of these dimensions, and of ``others``, in one job, unless known; plans that need several call this first."""
    sizes = cat.memo("dimension_checks", dict)
    tables = {kind: cat[SOURCE_TABLES[kind]] for kind in kinds} | others
    sizes.update(fit_for_broadcast({name: table for name, table in tables.items() if name not in sizes}))


def measured(cat: Catalog, name: str, table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast when its size check, known under ``name``, passed."""
    measure(cat, **{name: table})
    return sized_broadcast(table, cat.memo("dimension_checks", dict)[name])


def dimension(cat: Catalog, kind: str) -> DataFrame:
    """A dimension of the catalog, marked for broadcast when its size check passed; only its own table is read."""
    make = {"brand": brands, "category": category_pick, "supplier": suppliers}[kind]
    measure(cat, kind)
    return cat.memo(f"dimension:{kind}", lambda: measured(cat, kind, make(cat)))


def attribute_dimension(cat: Catalog, language: str | int | None = FEED_LANGUAGE) -> DataFrame:
    """Attribute texts of one language (``id_attribute``, ``name``), or of all (with ``id_lang``)."""
    measure(cat, "attribute")
    names = attribute_names(cat, language)
    return cat.memo(
        f"attributes:{language!r}", lambda: measured(cat, "attribute", names if language is None else names.drop("id_lang"))
    )
