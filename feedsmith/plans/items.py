"""The flat item feed of marketplaces and price comparison sites, and checks of it.

An item is what a customer orders: a variant of an exported product, or a
product that has none.  Variant fields (name, stock, image) are grouped and
joined on the variant id, then the variants meet their products once, on the
product id.  A product without variants keeps its own row in that left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.functions.links import deeplink, image_link
from feedsmith.plans.products import exported_products, product_parts, titled_products
from feedsmith.plans.variants import names_per_variant, with_image_ids
from feedsmith.sources.catalog import Catalog
from feedsmith.sources.schema import FEED_LANGUAGE

#: The variant id of an item that is a product without variants.
NO_VARIANT = 0


def variant_stock(cat: Catalog) -> DataFrame:
    """``id_product_attribute``, ``available_stock`` of the variants with stock rows: the largest quantity of any shop."""
    rows = cat.stock_available.where(F.col("id_product_attribute") != NO_VARIANT)
    return rows.groupBy("id_product_attribute").agg(F.max("quantity").alias("available_stock"))


def variant_stock_pick(cat: Catalog) -> DataFrame:
    """The stock figure of every variant, NULL without a stock row; a product's own stock never stands in."""
    return cat.product_attribute.select("id_product_attribute").join(variant_stock(cat), "id_product_attribute", "left")


def _with_variants(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Products with each of their variants, or once with ``id_product_attribute`` 0."""
    items = products.join(variants, "id_product", "left")
    return items.withColumn("id_product_attribute", F.coalesce("id_product_attribute", F.lit(NO_VARIANT).cast("bigint")))


def _is_variant() -> Column:
    return F.col("id_product_attribute") != NO_VARIANT


def _item_price() -> Column:
    """The product's price, with the variant's impact on it."""
    impact = F.when(_is_variant(), F.col("price_impact")).otherwise(F.lit(0).cast("decimal(20,6)"))
    return (F.col("price") + impact).cast("decimal(21,6)")


def _item_image() -> Column:
    own = image_link("variant_image", F.coalesce("productlangrewrite", F.lit("")))
    return F.coalesce(own, image_link("id_image", "productlangrewrite"))


def _variant_fields(cat: Catalog, language: str | int) -> DataFrame:
    """Variants with what their items show besides stock; the image is the one with the lowest id."""
    v = with_image_ids(cat, cat.product_attribute).join(names_per_variant(cat, language), "id_product_attribute", "left")
    return v.select(
        "id_product",
        "id_product_attribute",
        F.col("name").alias("variant_name"),
        F.col("reference").alias("variant_reference"),
        F.col("price").alias("price_impact"),
        F.array_min("image_ids").alias("variant_image"),
    )


def item_prices(cat: Catalog) -> DataFrame:
    """``product_id``, ``id_product_attribute`` and ``price`` of every item, without reading texts."""
    variants = cat.product_attribute.select("id_product", "id_product_attribute", F.col("price").alias("price_impact"))
    items = _with_variants(exported_products(cat).select("id_product", "price"), variants)
    return items.select(F.col("id_product").alias("product_id"), "id_product_attribute", _item_price().alias("price"))


def item_feed(cat: Catalog, language: str | int = FEED_LANGUAGE) -> DataFrame:
    """One row per item to order, with its own price, stock and image; inactive products are included.

    Prices exclude tax and discounts.  An item's image is its variant's first, or
    else the product's.
    """
    stock = variant_stock(cat).withColumnRenamed("available_stock", "variant_stock")
    variants = _variant_fields(cat, language).join(stock, "id_product_attribute", "left")
    items = _with_variants(product_parts(cat), variants)
    return items.select(
        F.col("id_product").alias("product_id"),
        "id_product_attribute",
        "ean13",
        F.col("reference").alias("product_reference"),
        "variant_reference",
        "brand",
        "active",
        "title",
        "variant_name",
        "description",
        _item_price().alias("price"),
        F.when(_is_variant(), F.col("variant_stock")).otherwise(F.col("available_stock")).alias("available_stock"),
        deeplink("category_slug", "productlangrewrite").alias("deeplink"),
        _item_image().alias("imagelink"),
    )


def missing_barcode(ean13: Column) -> Column:
    return F.coalesce(ean13.isin("", "0"), F.lit(True))


def valid_barcode(ean13: Column) -> Column:
    """Whether a text is 13 digits whose sum, weighted 1 and 3 in turn, is a multiple of 10."""
    digits = [F.ascii(F.substring(ean13, i + 1, 1)) - ord("0") for i in range(13)]
    weighted = sum((d * (3 if i % 2 else 1) for i, d in enumerate(digits)), F.lit(0))
    return ean13.rlike(r"\A[0-9]{13}\z") & (weighted % 10 == 0)


def _shared_barcodes(products: DataFrame) -> DataFrame:
    """The valid barcodes that several products have."""
    valid = products.where(valid_barcode(F.col("ean13"))).groupBy("ean13")
    spread = valid.agg(F.min("id_product").alias("lo"), F.max("id_product").alias("hi"))
    return spread.where("lo < hi").select("ean13", F.lit(True).alias("shared"))


def item_feed_problems(cat: Catalog, language: str | int = FEED_LANGUAGE) -> DataFrame:
    """Why a marketplace would refuse an item or mix it up: one row per item and ``problem``.

    The problems: ``no_barcode``, ``bad_barcode``, ``shared_barcode`` (with
    another product), ``no_title``, ``no_price``, ``no_link``, ``no_image`` and
    ``same_name`` (as another variant of the product, or neither has one).
    """
    products = titled_products(cat)
    checked = products.join(_shared_barcodes(products), "ean13", "left")
    items = _with_variants(checked, _variant_fields(cat, language))
    ean13 = F.col("ean13")
    alike = F.count(F.lit(1)).over(Window.partitionBy("id_product", "variant_name"))
    problems = {
        "no_barcode": missing_barcode(ean13),
        "bad_barcode": ~missing_barcode(ean13) & ~valid_barcode(ean13),
        "shared_barcode": F.col("shared").isNotNull(),
        "no_title": ~F.coalesce(F.col("title").rlike(r"(?U)\S"), F.lit(False)),
        "no_price": _item_price() <= 0,
        "no_link": deeplink("category_slug", "productlangrewrite").isNull(),
        "no_image": _item_image().isNull(),
        "same_name": _is_variant() & (alike > 1),
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in problems.items()]))
    return items.select("id_product", "id_product_attribute", found.alias("problems")).select(
        F.col("id_product").alias("product_id"), "id_product_attribute", F.explode("problems").alias("problem")
    )
