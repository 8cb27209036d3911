"""Product rows of the feed: one row per exported product.

A product is exported when it has at least one row in each of five tables:
stock, brand, text, default-category text and image.  From each of them the
feed shows one whole row, chosen by a fixed order (:mod:`feedsmith.operators.pick`):

* stock: ``id_product_attribute`` ascending (the product-level row 0 first),
  then ``quantity`` descending; stock is picked, not summed;
* text: ``id_lang``, ``link_rewrite``, ``name``, ``description``;
* category text: ``id_lang``, ``link_rewrite``;
* image: the lowest ``id_image``.

Every table is reduced to one row per key *before* the joins, so the joins
never multiply rows.  The product-keyed picks are all hash-partitioned on the
product id and join without further shuffles; the two dimensions (brands and
category texts) are broadcast when their size check allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.links import deeplink, image_link
from feedsmith.operators.joins import broadcast_if_small, fit_for_broadcast, sized_broadcast
from feedsmith.operators.pick import asc, desc, first_per_key
from feedsmith.plans.dimensions import dimension, measure, measured
from feedsmith.sources.catalog import Catalog

# Output columns of a product, in feed order.  ``wholesale_price`` is only in
# the extended feed.
PRODUCT_COLUMNS = (
    "product_id",
    "ean13",
    "price",
    "product_reference",
    "available_stock",
    "brand",
    "active",
    "description",
    "wholesale_price",
    "title",
    "productlangrewrite",
    "deeplink",
    "imagelink",
)


def product_columns(wholesale_price: bool = True) -> list[str]:
    return [c for c in PRODUCT_COLUMNS if wholesale_price or c != "wholesale_price"]


def _products(cat: Catalog, product_id: int | None = None) -> DataFrame:
    p = cat.product
    if product_id is not None:
        p = p.where(F.col("id_product") == F.lit(product_id).cast("bigint"))
    return p


def stock_pick(cat: Catalog) -> DataFrame:
    """``id_product``, ``available_stock``: the chosen stock row of each product."""
    s = cat.stock_available.select("id_product", "id_product_attribute", "quantity")
    return first_per_key(s, ["id_product"], [asc("id_product_attribute"), desc("quantity")]).select(
        "id_product", F.col("quantity").alias("available_stock")
    )


def text_pick(cat: Catalog) -> DataFrame:
    """``id_product``, ``id_lang``, ``title``, ``productlangrewrite``, ``description`` of the chosen text row."""
    t = cat.product_lang.select("id_product", "id_lang", "name", "link_rewrite", "description")
    picked = first_per_key(t, ["id_product"], ["id_lang", "link_rewrite", "name", "description"])
    return picked.select(
        "id_product",
        "id_lang",
        F.col("name").alias("title"),
        F.col("link_rewrite").alias("productlangrewrite"),
        "description",
    )


def slug_pick(cat: Catalog) -> DataFrame:
    """``id_product``, ``productlangrewrite``: the slug of the text row that :func:`text_pick` chooses.

    Language and slug come first in that choice, so titles and descriptions need not be read.
    """
    t = cat.product_lang.select("id_product", "id_lang", "link_rewrite")
    picked = first_per_key(t, ["id_product"], ["id_lang", "link_rewrite"])
    return picked.select("id_product", F.col("link_rewrite").alias("productlangrewrite"))


def title_pick(cat: Catalog) -> DataFrame:
    """``id_product``, ``title``, ``productlangrewrite`` of the text row that :func:`text_pick` chooses."""
    t = cat.product_lang.select("id_product", "id_lang", "link_rewrite", "name")
    picked = first_per_key(t, ["id_product"], ["id_lang", "link_rewrite", "name"])
    return picked.select("id_product", F.col("name").alias("title"), F.col("link_rewrite").alias("productlangrewrite"))


def cover_image(cat: Catalog) -> DataFrame:
    """``id_product``, ``id_image``: the lowest image id of each product."""
    return cat.image.groupBy("id_product").agg(F.min("id_image").alias("id_image"))


def brand_dimension(cat: Catalog) -> DataFrame:
    """The brand names, broadcast when their size check passed."""
    return dimension(cat, "brand")


def category_dimension(cat: Catalog) -> DataFrame:
    """The chosen category slugs, broadcast when their size check passed."""
    return dimension(cat, "category")


def product_stock_pick(cat: Catalog) -> DataFrame:
    """The stock figure of every product with stock rows (``product_id``, ``available_stock``)."""
    return stock_pick(cat).withColumnRenamed("id_product", "product_id")


def product_text_pick(cat: Catalog) -> DataFrame:
    """The text row the feed shows for every product with texts."""
    return text_pick(cat).withColumnRenamed("id_product", "product_id")


def product_brand(cat: Catalog) -> DataFrame:
    """``product_id``, ``brand`` for the products whose brand id is a known brand."""
    p = cat.product.select("id_product", "id_manufacturer")
    return p.join(brand_dimension(cat), "id_manufacturer").select(F.col("id_product").alias("product_id"), "brand")


def product_category_slug(cat: Catalog) -> DataFrame:
    """``product_id``, ``category_slug``: the default category's slug of each product that has one."""
    p = cat.product.select("id_product", "id_category_default")
    c = category_dimension(cat)
    return p.join(c, p.id_category_default == c.id_category).select(
        F.col("id_product").alias("product_id"), "category_slug"
    )


def product_cover_image(cat: Catalog) -> DataFrame:
    """``product_id``, ``id_image``: the image the main image link uses, for every product with images."""
    return cover_image(cat).withColumnRenamed("id_product", "product_id")


def product_parts(cat: Catalog, product_id: int | None = None) -> DataFrame:
    """Exported products with every field the feed needs, keyed by ``id_product``.

    The same DataFrame is returned for repeated calls on one loaded catalog, so
    a plan that uses it twice shares its shuffles.
    """
    return cat.memo(f"product_parts:{product_id}", lambda: _product_parts(cat, product_id))


def _exported(cat: Catalog, product_id: int | None, texts: DataFrame) -> DataFrame:
    """The product rows joined with the five tables that decide whether a product is exported."""
    p = _products(cat, product_id)
    measure(cat, "brand", "category")
    categories = category_dimension(cat)
    return (
        p.join(brand_dimension(cat), "id_manufacturer")
        .join(categories, p.id_category_default == categories.id_category)
        .join(stock_pick(cat), "id_product")
        .join(texts, "id_product")
        .join(cover_image(cat), "id_product")
    )


def exported_products(cat: Catalog, product_id: int | None = None) -> DataFrame:
    """``id_product`` of the exported products and what their links are made of, without reading descriptions."""
    return cat.memo(
        f"exported_products:{product_id}",
        lambda: _exported(cat, product_id, slug_pick(cat)).select(
            "id_product", "price", "productlangrewrite", "category_slug", "id_image"
        ),
    )


def titled_products(cat: Catalog) -> DataFrame:
    """The exported products' barcodes, titles, prices and what their links are made of, without reading descriptions."""
    columns = ["id_product", "ean13", "price", "title", "productlangrewrite", "category_slug", "id_image"]
    return _exported(cat, None, title_pick(cat)).select(*columns)


def _product_parts(cat: Catalog, product_id: int | None) -> DataFrame:
    return _exported(cat, product_id, text_pick(cat)).select(
        "id_product",
        "ean13",
        "price",
        "reference",
        "available_stock",
        "brand",
        "active",
        "description",
        "wholesale_price",
        "title",
        "productlangrewrite",
        "category_slug",
        "id_image",
    )


def product_output(df: DataFrame, wholesale_price: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """The product fields of the feed, in feed order, from the joined parts of :func:`product_parts`."""
    cols = {
        "product_id": F.col("id_product"),
        "ean13": F.col("ean13"),
        "price": F.col("price"),
        "product_reference": F.col("reference"),
        "available_stock": F.col("available_stock"),
        "brand": F.col("brand"),
        "active": F.col("active"),
        "description": F.col("description"),
        "wholesale_price": F.col("wholesale_price"),
        "title": F.col("title"),
        "productlangrewrite": F.col("productlangrewrite"),
        "deeplink": deeplink("category_slug", "productlangrewrite"),
        "imagelink": image_link("id_image", "productlangrewrite"),
    }
    return df.select(*[cols[c].alias(c) for c in product_columns(wholesale_price)], *extra)


def product_rows(cat: Catalog, product_id: int | None = None, wholesale_price: bool = True) -> DataFrame:
    """One flat row per exported product: the 13 product fields of the extended feed.

    With ``product_id`` only that product is read; the filter reaches the scan of
    every product-keyed table.
    """
    return product_output(product_parts(cat, product_id), wholesale_price)


def product_links(cat: Catalog) -> DataFrame:
    """``product_id``, ``deeplink``, ``imagelink`` of every exported product."""
    return exported_products(cat).select(
        F.col("id_product").alias("product_id"),
        deeplink("category_slug", "productlangrewrite").alias("deeplink"),
        image_link("id_image", "productlangrewrite").alias("imagelink"),
    )


def exported_product_slugs(cat: Catalog, product_id: int | None = None) -> DataFrame:
    """``id_product``, ``productlangrewrite`` of the exported products: the parents of variants and discounts."""
    return exported_products(cat, product_id).select("id_product", "productlangrewrite")


def product_join_distinct(cat: Catalog) -> DataFrame:
    """Every distinct combination of product fields over the unreduced five-table join.

    Each side is first reduced to the distinct values that reach the output
    (quantities, texts, category slugs, image ids per key), and product and brand
    ids are unique, so the joined rows differ without a further ``distinct``.  A
    text without a slug has neither link: there, a category text and an image
    only have to exist, and adding them all would only repeat the row.
    """
    p = cat.product.select(
        "id_product", "id_manufacturer", "id_category_default", "ean13", "price", "wholesale_price", "reference", "active"
    )
    stock = cat.stock_available.select("id_product", F.col("quantity").alias("available_stock")).distinct()
    texts = cat.product_lang.select(
        "id_product", F.col("name").alias("title"), F.col("link_rewrite").alias("productlangrewrite"), "description"
    ).distinct()
    images = cat.image.select("id_product", "id_image").distinct()
    category_texts = cat.category_lang.select(
        F.col("id_category").alias("id_category_default"), F.col("link_rewrite").alias("category_slug")
    ).distinct()
    measure(cat, "brand", "category")
    categories = measured(cat, "category", category_texts)
    joined = p.join(brand_dimension(cat), "id_manufacturer").join(stock, "id_product").join(texts, "id_product")
    with_slug = joined.where("productlangrewrite is not null").join(categories, "id_category_default").join(images, "id_product")
    without_slug = (
        joined.where("productlangrewrite is null")
        .join(categories, "id_category_default", "left_semi")
        .join(images, "id_product", "left_semi")
        .withColumns({"category_slug": F.lit(None).cast("string"), "id_image": F.lit(None).cast("bigint")})
    )
    return product_output(with_slug).unionByName(product_output(without_slug))


def product_rows_by_language(cat: Catalog) -> DataFrame:
    """Exported product fields per (product, language), with texts and slugs all in that language.

    A product gets a row for each language in which both the product and its
    default category have a text.  Stock, brand and image are as in
    :func:`product_rows`; ``id_lang`` is the language.
    """
    p = cat.product.select(
        "id_product", "id_manufacturer", "id_category_default", "ean13", "price", "wholesale_price", "reference", "active"
    )
    # Texts are hash-partitioned on the product id once: that partitioning
    # serves both the per-language pick and the join on the product id, so
    # the texts (the largest table in bytes) are shuffled a single time.
    texts = first_per_key(
        cat.product_lang.select("id_product", "id_lang", "name", "link_rewrite", "description").repartition(
            "id_product"
        ),
        ["id_product", "id_lang"],
        ["link_rewrite", "name", "description"],
    ).select(
        "id_product",
        "id_lang",
        F.col("name").alias("title"),
        F.col("link_rewrite").alias("productlangrewrite"),
        "description",
    )
    categories = broadcast_if_small(
        first_per_key(
            cat.category_lang.select("id_category", "id_lang", "link_rewrite"), ["id_category", "id_lang"], ["link_rewrite"]
        ).select(F.col("id_category"), F.col("id_lang").alias("category_lang"), F.col("link_rewrite").alias("category_slug"))
    )
    joined = (
        p.join(brand_dimension(cat), "id_manufacturer")
        .join(stock_pick(cat), "id_product")
        .join(cover_image(cat), "id_product")
        .join(texts, "id_product")
    )
    joined = joined.join(
        categories,
        (joined.id_category_default == categories.id_category) & (joined.id_lang == categories.category_lang),
    )
    return product_output(joined, extra=("id_lang",))


def dropped_products_report(cat: Catalog) -> DataFrame:
    """Why products are missing from the feed: one row per left-out product with a flag per missing link.

    Each flag comes from a left join to the distinct keys of one table, which
    Spark aggregates on the map side before shuffling.  ``active`` is copied;
    it is never a reason.
    """
    p = cat.product.select("id_product", "active", "id_manufacturer", "id_category_default")

    def keys(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))

    dims = {
        "brands": keys(cat.manufacturer, "id_manufacturer", "has_brand"),
        "categories": keys(cat.category_lang, "id_category", "has_category_text").withColumnRenamed(
            "id_category", "id_category_default"
        ),
    }
    small = fit_for_broadcast(dims)
    flagged = (
        p.join(keys(cat.stock_available, "id_product", "has_stock"), "id_product", "left")
        .join(sized_broadcast(dims["brands"], small["brands"]), "id_manufacturer", "left")
        .join(keys(cat.product_lang, "id_product", "has_text"), "id_product", "left")
        .join(sized_broadcast(dims["categories"], small["categories"]), "id_category_default", "left")
        .join(keys(cat.image, "id_product", "has_image"), "id_product", "left")
    )
    report = flagged.select(
        F.col("id_product").alias("product_id"),
        "active",
        F.col("has_stock").isNull().alias("no_stock"),
        F.col("has_brand").isNull().alias("no_brand"),
        F.col("has_text").isNull().alias("no_text"),
        F.col("has_category_text").isNull().alias("no_category_text"),
        F.col("has_image").isNull().alias("no_image"),
    )
    return report.where(
        F.col("no_stock") | F.col("no_brand") | F.col("no_text") | F.col("no_category_text") | F.col("no_image")
    )
