"""Size and gap figures of the feed, computed without building its lists.

The counts are taken from the same flat rows the feed nests (exported
products, their discounts, their variants with names, images and supplier
prices), so they equal the lengths of the feed's lists while only ids and
counters cross the shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.plans.pricing import product_discounts, supplier_dimension
from feedsmith.plans.products import exported_products
from feedsmith.plans.variants import names_per_variant, sorted_image_ids, with_image_ids
from feedsmith.sources.catalog import Catalog
from feedsmith.sources.schema import FEED_LANGUAGE


def _variant_stats(cat: Catalog, exported: DataFrame, language: str | int = FEED_LANGUAGE) -> DataFrame:
    variants = with_image_ids(cat, cat.product_attribute).select("id_product_attribute", "id_product", "image_ids")
    v = variants.join(exported, "id_product")
    names = names_per_variant(cat, language).select("id_product_attribute", F.lit(True).alias("named"))
    supplier_counts = (
        cat.product_supplier.where(F.col("id_product_attribute") != 0)
        .join(supplier_dimension(cat).select("id_supplier"), "id_supplier")
        .groupBy("id_product_attribute")
        .agg(F.count(F.lit(1)).alias("n_supplier_prices"))
    )
    return (
        v.join(names, "id_product_attribute", "left")
        .join(supplier_counts, "id_product_attribute", "left")
        .select(
            "id_product",
            F.col("named").isNull().alias("no_name"),
            F.size(sorted_image_ids()).alias("n_images"),
            F.coalesce(F.col("n_supplier_prices"), F.lit(0)).alias("n_supplier_prices"),
        )
    )


def _per_product(cat: Catalog) -> DataFrame:
    exported = exported_products(cat).select("id_product")
    discounts = product_discounts(cat).groupBy("id_product").agg(F.count(F.lit(1)).alias("n_discounts"))
    variants = (
        _variant_stats(cat, exported)
        .groupBy("id_product")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("n_images").alias("n_variant_images"),
            F.sum("n_supplier_prices").alias("n_supplier_prices"),
            F.sum(F.col("no_name").cast("int")).alias("n_unnamed"),
            F.sum((F.col("n_images") == 0).cast("int")).alias("n_no_images"),
            F.sum((F.col("n_supplier_prices") == 0).cast("int")).alias("n_no_supplier_prices"),
        )
    )
    counted = exported.join(discounts, "id_product", "left").join(variants, "id_product", "left")
    cols = [
        "n_discounts",
        "n_variants",
        "n_variant_images",
        "n_supplier_prices",
        "n_unnamed",
        "n_no_images",
        "n_no_supplier_prices",
    ]
    return counted.select(
        F.col("id_product").alias("product_id"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def product_child_counts(cat: Catalog) -> DataFrame:
    """Per exported product: how many discounts, variants, variant images and supplier prices it lists."""
    return _per_product(cat).select(
        "product_id",
        *[F.col(c).cast("int").alias(c) for c in ("n_discounts", "n_variants", "n_variant_images", "n_supplier_prices")],
    )


def feed_counts(cat: Catalog) -> DataFrame:
    """One row of totals over the extended feed: products, list elements and empty lists."""
    per = _per_product(cat)
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per.agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        total((F.col("n_variants") == 0).cast("int")).alias("products_without_variants"),
        total((F.col("n_discounts") == 0).cast("int")).alias("products_without_discounts"),
        total("n_discounts").alias("discounts"),
        total("n_variants").alias("variants"),
        total("n_unnamed").alias("variants_without_name"),
        total("n_no_images").alias("variants_without_images"),
        total("n_no_supplier_prices").alias("variants_without_supplier_prices"),
        total("n_variant_images").alias("variant_images"),
        total("n_supplier_prices").alias("supplier_prices"),
    )
