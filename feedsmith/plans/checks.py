"""Quality checks of a catalog extract.

The extract is taken as it is, without referential checks, and the feed
silently drops what does not join.  These jobs say what is broken: rows that
point at missing parents, link rows stored twice, variant image links that
point at no image or at another product's image, and text the XML feed
cannot carry.  Each is one job over whole tables, with map-side aggregation
before every shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.xmltext import has_xml_forbidden, strip_xml_forbidden
from feedsmith.operators.joins import fit_for_broadcast, sized_broadcast
from feedsmith.plans.variants import with_image_ids
from feedsmith.sources.catalog import Catalog


def _keys(df: DataFrame, column: str, as_name: str) -> DataFrame:
    return df.select(F.col(column).alias(as_name)).where(F.col(as_name).isNotNull()).distinct()


def _count_unknown(name: str, child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    # Rows are first counted per id, with partial aggregation before the
    # shuffle, so a hot id reaches the anti-join as one row; ids that match no
    # parent key (NULL matches nothing) then add up their counts.
    per_id = child.groupBy(F.col(column).alias("__id")).agg(F.count(F.lit(1)).alias("__rows"))
    unknown = per_id.join(parent_keys, "__id", "left_anti")
    return unknown.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("check"), "rows"
    )


def orphan_child_rows(cat: Catalog) -> DataFrame:
    """One row per referential check, ``check`` and ``rows`` failing it; all fourteen always present.

    Ids of 0 mean "none" or "all" where the shop uses them (brand, variant and
    discount product), so they are not counted there.
    """
    products = _keys(cat.product, "id_product", "__id")
    variants = _keys(cat.product_attribute, "id_product_attribute", "__id")
    dims = {
        "brands": _keys(cat.manufacturer, "id_manufacturer", "__id"),
        "categories": _keys(cat.category_lang, "id_category", "__id"),
        "attributes": _keys(cat.attribute_lang, "id_attribute", "__id"),
        "suppliers": _keys(cat.supplier, "id_supplier", "__id"),
    }
    small = fit_for_broadcast(dims)
    brands, categories, attributes, suppliers = (sized_broadcast(dims[k], small[k]) for k in dims)
    images = _keys(cat.image, "id_image", "__id")

    p = cat.product
    sa = cat.stock_available
    sp = cat.specific_price
    ps = cat.product_supplier
    checks = [
        _count_unknown(
            "product_unknown_manufacturer",
            p.where(F.col("id_manufacturer").isNotNull() & (F.col("id_manufacturer") != 0)),
            "id_manufacturer",
            brands,
        ),
        _count_unknown("product_unknown_category", p, "id_category_default", categories),
        _count_unknown("product_lang_unknown_product", cat.product_lang, "id_product", products),
        _count_unknown("stock_unknown_product", sa, "id_product", products),
        _count_unknown(
            "stock_unknown_variant",
            sa.where(F.col("id_product_attribute").isNull() | (F.col("id_product_attribute") != 0)),
            "id_product_attribute",
            variants,
        ),
        _count_unknown("image_unknown_product", cat.image, "id_product", products),
        _count_unknown("variant_unknown_product", cat.product_attribute, "id_product", products),
        _count_unknown(
            "combination_unknown_variant", cat.product_attribute_combination, "id_product_attribute", variants
        ),
        _count_unknown(
            "combination_unknown_attribute", cat.product_attribute_combination, "id_attribute", attributes
        ),
        _count_unknown(
            "variant_image_unknown_image",
            with_image_ids(cat, cat.product_attribute).select(F.explode("image_ids").alias("id_image")),
            "id_image",
            images,
        ),
        _count_unknown(
            "discount_unknown_product",
            sp.where(F.col("id_product").isNull() | (F.col("id_product") != 0)),
            "id_product",
            products,
        ),
        _count_unknown(
            "discount_unknown_variant",
            sp.where(F.col("id_product_attribute").isNull() | (F.col("id_product_attribute") != 0)),
            "id_product_attribute",
            variants,
        ),
        _count_unknown("supplier_price_unknown_supplier", ps, "id_supplier", suppliers),
        _count_unknown(
            "supplier_price_unknown_variant",
            ps.where(F.col("id_product_attribute").isNull() | (F.col("id_product_attribute") != 0)),
            "id_product_attribute",
            variants,
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def repeated_bridge_pairs(cat: Catalog) -> DataFrame:
    """Variant-attribute links stored more than once, with ``copies``, the number of rows holding each."""
    return (
        cat.product_attribute_combination.groupBy("id_product_attribute", "id_attribute")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


# The text columns the feeds write, per table.
FEED_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "product": ("ean13", "reference"),
    "product_lang": ("name", "link_rewrite", "description"),
    "category_lang": ("link_rewrite",),
    "manufacturer": ("name",),
    "product_attribute": ("reference",),
    "attribute_lang": ("name",),
    "specific_price": ("reduction_type", "from", "to"),
    "product_supplier": ("product_supplier_reference",),
    "supplier": ("name",),
}


def xml_forbidden_characters(cat: Catalog, prefix: str = "shop_") -> DataFrame:
    """Per (table, column) the feeds write: how many stored values hold an XML-forbidden character.

    Each table is scanned once, for its text columns only; (table, column)
    pairs without such values are left out.  ``table_name`` carries the
    catalog's table-name prefix.
    """
    parts = []
    for table, columns in FEED_TEXT_COLUMNS.items():
        if table not in cat:
            continue
        sums = [
            F.sum(F.when(has_xml_forbidden(F.col(f"`{c}`")), 1).otherwise(0)).cast("bigint").alias(c)
            for c in columns
        ]
        counts = cat[table].agg(*sums)
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("rows")) for c in columns])
            ).alias("s")
        ).select(F.lit(f"{prefix}{table}").alias("table_name"), "s.column_name", F.coalesce("s.rows", F.lit(0)).alias("rows"))
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts).where(F.col("rows") > 0)


def xml_clean_product_text(cat: Catalog) -> DataFrame:
    """Product texts with XML-forbidden characters removed and nothing else changed, row for row."""
    return cat.product_lang.select(
        "id_product",
        "id_lang",
        strip_xml_forbidden("name").alias("name"),
        strip_xml_forbidden("link_rewrite").alias("link_rewrite"),
        strip_xml_forbidden("description").alias("description"),
    )
