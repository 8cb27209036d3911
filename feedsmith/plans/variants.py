"""Variants of the feed: their rows, names and images.

A variant's name joins the names of its attributes in the feed language with
``' - '`` (``Azul - S``).  Each distinct (variant, attribute) link counts once,
attributes without a name add nothing, and parts are sorted alphabetically by
the Unicode root collation ignoring case and accents (ties by code point), so
names are repeatable whatever the storage order.

The link table is the largest table and one attribute (a "one size" value)
can sit on a large share of its rows.  Names are therefore built as: the set
of attribute ids per variant (one shuffle on the variant id, deduplicated on
the map side), then a broadcast lookup of the small attribute-text dimension,
then ``listagg`` per variant, which reuses the same partitioning.  No step
groups or shuffles on the attribute id.

A variant's images come from its own ``image_ids`` list where the extract has
it, so listing them needs no join or shuffle: they are sorted by id and numbered
in place.  Tables copied from a shop's database link variants to images in a
table of its own, which is grouped on the variant id first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.links import image_link, legacy_image_link
from feedsmith.plans.products import exported_product_slugs
from feedsmith.sources.catalog import Catalog
from feedsmith.plans.dimensions import attribute_dimension, language_table
from feedsmith.sources.schema import FEED_LANGUAGE, LANGUAGE_IDS

NAME_SEPARATOR = " - "
# Collation that orders name parts alphabetically, ignoring case and accents.
NAME_COLLATION = "UNICODE_CI_AI"

VARIANT_COLUMNS = ("id_product_attribute", "reference", "price", "unit_price_impact", "weight")


def join_names(name: str = "name") -> Column:
    """Aggregate: the non-NULL values of column ``name`` joined with ``' - '`` in collation order.

    NULL when the group has no non-NULL value.  Equal parts are all kept.
    """
    return F.expr(
        f"listagg(`{name}`, '{NAME_SEPARATOR}') WITHIN GROUP "
        f"(ORDER BY collate(`{name}`, '{NAME_COLLATION}'), `{name}`)"
    )


def linked_attributes(cat: Catalog, variant_ids: DataFrame | None = None) -> DataFrame:
    """``id_product_attribute``, ``id_attribute``: the distinct links, grouped on the variant id."""
    links = cat.product_attribute_combination.select("id_product_attribute", "id_attribute")
    if variant_ids is not None:
        links = links.join(variant_ids, "id_product_attribute", "left_semi")
    sets = links.groupBy("id_product_attribute").agg(F.collect_set("id_attribute").alias("attributes"))
    return sets.select("id_product_attribute", F.explode("attributes").alias("id_attribute"))


def names_per_variant(
    cat: Catalog, language: str | int = FEED_LANGUAGE, variant_ids: DataFrame | None = None
) -> DataFrame:
    """``id_product_attribute``, ``name`` for the variants that have at least one named attribute."""
    named = linked_attributes(cat, variant_ids).join(attribute_dimension(cat, language), "id_attribute")
    return (
        named.where(F.col("name").isNotNull())
        .groupBy("id_product_attribute")
        .agg(join_names("name").alias("name"))
    )


def variant_names(cat: Catalog, language: str | int = FEED_LANGUAGE) -> DataFrame:
    """One row per variant: ``id_product_attribute`` and its ``name`` (NULL when nothing names it)."""
    variants = cat.product_attribute.select("id_product_attribute")
    return variants.join(names_per_variant(cat, language), "id_product_attribute", "left")


def variant_names_by_language(cat: Catalog, languages: tuple[int, ...] | None = None) -> DataFrame:
    """One row per variant and shop language: ``id_product_attribute``, ``id_lang``, ``name``.

    A variant's names meet in one row, keyed by language, so the links are
    shuffled once and the join with the variants uses the same partitioning.
    """
    table = language_table(cat)
    if languages is None and table is not None:
        langs = table.agg(F.sort_array(F.collect_set("id_lang"))).scalar()
    else:
        langs = F.array(*[F.lit(i).cast("bigint") for i in languages or sorted(LANGUAGE_IDS.values())])
    named = linked_attributes(cat).join(attribute_dimension(cat, None), "id_attribute")
    names = (
        named.where(F.col("name").isNotNull() & F.col("id_lang").isNotNull())
        .groupBy("id_product_attribute", "id_lang")
        .agg(join_names("name").alias("name"))
        .groupBy("id_product_attribute")
        .agg(F.map_from_entries(F.collect_list(F.struct("id_lang", "name"))).alias("names"))
    )
    variants = cat.product_attribute.select("id_product_attribute").join(names, "id_product_attribute", "left")
    by_language = variants.select("id_product_attribute", "names", F.explode(langs).alias("id_lang"))
    return by_language.select("id_product_attribute", "id_lang", F.col("names")[F.col("id_lang")].alias("name"))


def variant_attribute_pairs(cat: Catalog, language: str | int = FEED_LANGUAGE) -> DataFrame:
    """The distinct variant-attribute links with the attribute's name in the feed language."""
    pairs = cat.product_attribute_combination.select("id_product_attribute", "id_attribute").distinct()
    return pairs.join(attribute_dimension(cat, language), "id_attribute", "left").select(
        "id_product_attribute", "id_attribute", "name"
    )


def variants_of_product(cat: Catalog, product_id: int) -> DataFrame:
    """``id_product_attribute`` of one product's variants."""
    return cat.product_attribute.where(F.col("id_product") == F.lit(product_id).cast("bigint")).select("id_product_attribute")


def with_image_ids(cat: Catalog, variants: DataFrame, variant_ids: DataFrame | None = None) -> DataFrame:
    """The variants with ``image_ids``: their own list, or the images that the shop's link table names.

    ``variant_ids`` says which variants these are, if not all.
    """
    if "product_attribute_image" not in cat:
        return variants
    links = cat.product_attribute_image
    if variant_ids is not None:
        links = links.join(variant_ids, "id_product_attribute", "left_semi")
    lists = links.groupBy("id_product_attribute").agg(F.sort_array(F.collect_list("id_image")).alias("image_ids"))
    return variants.drop("image_ids").join(lists, "id_product_attribute", "left")


def exported_variants(cat: Catalog, product_id: int | None = None) -> DataFrame:
    """Variants of exported products with their parent's slug (``productlangrewrite``)."""
    v = cat.product_attribute
    if product_id is not None:
        v = v.where(F.col("id_product") == F.lit(product_id).cast("bigint"))
    return v.join(exported_product_slugs(cat, product_id), "id_product")


def variant_rows(cat: Catalog) -> DataFrame:
    """The variant fields of the feed for every variant of an exported product."""
    return exported_variants(cat).select(F.col("id_product").alias("product_id"), *VARIANT_COLUMNS)


def sorted_image_ids(image_ids: Column | str = "image_ids") -> Column:
    """The variant's image ids without NULLs, ascending; repeats kept."""
    ids = F.col(image_ids) if isinstance(image_ids, str) else image_ids
    return F.sort_array(F.array_compact(F.coalesce(ids, F.array().cast("array<bigint>"))))


def image_element(id_image: Column, slug: Column) -> Column:
    """The ``image`` element of a variant: id, page-style link and legacy link."""
    return F.struct(
        id_image.alias("id_image"),
        image_link(id_image, F.coalesce(slug, F.lit(""))).alias("imagelink"),
        legacy_image_link(id_image).alias("imagelegacylink"),
    )


def images_list(image_ids: Column | str = "image_ids", slug: Column | str = "productlangrewrite") -> Column:
    """The ``images`` list of a variant, built in place from its own ``image_ids``."""
    s = F.col(slug) if isinstance(slug, str) else slug
    return image_elements(sorted_image_ids(image_ids), s)


def image_elements(sorted_ids: Column, slug: Column) -> Column:
    """The ``image`` elements of a list of image ids, linked with the product's slug."""
    return F.transform(sorted_ids, lambda i: image_element(i, slug))


def variant_images(cat: Catalog) -> DataFrame:
    """One row per image id listed by a variant of an exported product, with its links.

    ``position`` numbers the variant's ids after sorting them ascending; a
    variant image link uses the parent product's slug, or ``''`` without one.
    """
    v = with_image_ids(cat, exported_variants(cat))
    exploded = v.select(
        "id_product_attribute",
        "productlangrewrite",
        F.posexplode(sorted_image_ids()).alias("pos", "id_image"),
    )
    return exploded.select(
        "id_product_attribute",
        (F.col("pos") + 1).cast("int").alias("position"),
        "id_image",
        image_link("id_image", F.coalesce(F.col("productlangrewrite"), F.lit(""))).alias("imagelink"),
        legacy_image_link("id_image").alias("imagelegacylink"),
    )


def nest_variant_images(cat: Catalog) -> DataFrame:
    """One row per exported variant with its ``images`` list (empty, never NULL, when it has none)."""
    variants = with_image_ids(cat, exported_variants(cat))
    return variants.select("id_product_attribute", images_list().alias("images"))


def variant_details(cat: Catalog, language: str | int = FEED_LANGUAGE) -> DataFrame:
    """One row per exported variant with its fields, its ``name`` in a language, and its ``images`` list."""
    v = with_image_ids(cat, exported_variants(cat)).join(names_per_variant(cat, language), "id_product_attribute", "left")
    return v.select(F.col("id_product").alias("product_id"), *VARIANT_COLUMNS, "name", images_list().alias("images"))


def variant_images_outside_product(cat: Catalog) -> DataFrame:
    """Variant image links pointing at no image, or at another product's image.

    One row per non-NULL element of a variant's ``image_ids`` whose image is not
    an image of the variant's own product; ``list_position`` is the 1-based
    place in the stored list (by image id, if a link table holds the images).
    """
    v = with_image_ids(cat, cat.product_attribute).select(
        "id_product_attribute",
        F.col("id_product").alias("variant_product"),
        F.posexplode("image_ids").alias("pos", "id_image"),
    ).where(F.col("id_image").isNotNull())
    images = cat.image.select("id_image", F.col("id_product").alias("image_product"))
    joined = v.join(images, "id_image", "left")
    return joined.where(
        F.col("image_product").isNull() | (F.col("image_product") != F.col("variant_product"))
    ).select(
        "id_product_attribute",
        (F.col("pos") + 1).cast("int").alias("list_position"),
        "id_image",
        F.when(F.col("image_product").isNull(), F.lit("unknown_image")).otherwise(F.lit("other_product")).alias("reason"),
    )
