"""Ready-to-run jobs: each reads the catalog from a folder and returns a DataFrame.

Every job takes the Spark session and ``location``, the folder holding the
catalog extract (one Parquet dataset per table named ``prefix || base name``,
as :func:`feedsmith.sources.jdbc.extract_catalog` writes it).  Jobs that write
files put them under the session's shared output folder
(:mod:`feedsmith.storage`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsmith.functions.ids import parse_product_id
from feedsmith.plans import checks, diff, feed, items, offers, pricing, products, stats, variants
from feedsmith.plans.dimensions import language_table
from feedsmith.sinks import xml
from feedsmith.sources.catalog import DEFAULT_PREFIX, Catalog, load_catalog, table_row_counts
from feedsmith.sources.schema import FEED_LANGUAGE
from feedsmith.storage import checkpoint_root, job_dir, new_run_name
from feedsmith.streaming import (
    current_table,
    read_table_stream,
    start_changelog,
    stock_pick_updates,
    variant_name_updates,
)


def _catalog(spark: SparkSession, location: str, extended: bool = True, prefix: str = DEFAULT_PREFIX) -> Catalog:
    return load_catalog(spark, location, prefix=prefix, extended=extended)


# Reading the catalog.


def catalog_scan(spark: SparkSession, location: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Read all twelve tables with their declared types; one row per table with its row count."""
    return table_row_counts(_catalog(spark, location, True, prefix).load_all())


# Products.


def product_rows(spark: SparkSession, location: str) -> DataFrame:
    return products.product_rows(_catalog(spark, location))


def product_stock_pick(spark: SparkSession, location: str) -> DataFrame:
    return products.product_stock_pick(_catalog(spark, location))


def product_brand(spark: SparkSession, location: str) -> DataFrame:
    return products.product_brand(_catalog(spark, location))


def product_text_pick(spark: SparkSession, location: str) -> DataFrame:
    return products.product_text_pick(_catalog(spark, location))


def product_category_slug(spark: SparkSession, location: str) -> DataFrame:
    return products.product_category_slug(_catalog(spark, location))


def product_cover_image(spark: SparkSession, location: str) -> DataFrame:
    return products.product_cover_image(_catalog(spark, location))


def product_links(spark: SparkSession, location: str) -> DataFrame:
    return products.product_links(_catalog(spark, location))


def product_join_distinct(spark: SparkSession, location: str) -> DataFrame:
    return products.product_join_distinct(_catalog(spark, location))


def product_rows_by_language(spark: SparkSession, location: str) -> DataFrame:
    return products.product_rows_by_language(_catalog(spark, location))


def dropped_products_report(spark: SparkSession, location: str) -> DataFrame:
    return products.dropped_products_report(_catalog(spark, location))


# Variants, discounts and supplier prices.


def variant_rows(spark: SparkSession, location: str) -> DataFrame:
    return variants.variant_rows(_catalog(spark, location))


def variant_names(spark: SparkSession, location: str) -> DataFrame:
    return variants.variant_names(_catalog(spark, location))


def variant_attribute_pairs(spark: SparkSession, location: str) -> DataFrame:
    return variants.variant_attribute_pairs(_catalog(spark, location))


def variant_names_by_language(spark: SparkSession, location: str) -> DataFrame:
    return variants.variant_names_by_language(_catalog(spark, location))


def variant_images(spark: SparkSession, location: str) -> DataFrame:
    return variants.variant_images(_catalog(spark, location))


def nest_variant_images(spark: SparkSession, location: str) -> DataFrame:
    return variants.nest_variant_images(_catalog(spark, location))


def variant_images_outside_product(spark: SparkSession, location: str) -> DataFrame:
    return variants.variant_images_outside_product(_catalog(spark, location))


def variant_supplier_prices(spark: SparkSession, location: str) -> DataFrame:
    return pricing.variant_supplier_prices(_catalog(spark, location))


def nest_supplier_prices(spark: SparkSession, location: str) -> DataFrame:
    return pricing.nest_supplier_prices(_catalog(spark, location))


def discount_rows(spark: SparkSession, location: str) -> DataFrame:
    return pricing.discount_rows(_catalog(spark, location))


def variant_details(spark: SparkSession, location: str, language: str | int = FEED_LANGUAGE) -> DataFrame:
    return variants.variant_details(_catalog(spark, location), language)


# Items to order, for marketplaces.


def variant_stock_pick(spark: SparkSession, location: str) -> DataFrame:
    return items.variant_stock_pick(_catalog(spark, location))


def item_feed(spark: SparkSession, location: str) -> DataFrame:
    return items.item_feed(_catalog(spark, location))


def item_feed_problems(spark: SparkSession, location: str) -> DataFrame:
    return items.item_feed_problems(_catalog(spark, location))


def item_sale_prices(spark: SparkSession, location: str, sale: offers.Sale = offers.Sale()) -> DataFrame:
    return offers.item_sale_prices(_catalog(spark, location), sale)


def item_margins(spark: SparkSession, location: str, sale: offers.Sale = offers.Sale()) -> DataFrame:
    return offers.item_margins(_catalog(spark, location), sale)


# Checks of the extract and figures of the feed.


def orphan_child_rows(spark: SparkSession, location: str) -> DataFrame:
    return checks.orphan_child_rows(_catalog(spark, location))


def repeated_bridge_pairs(spark: SparkSession, location: str) -> DataFrame:
    return checks.repeated_bridge_pairs(_catalog(spark, location))


def xml_forbidden_characters(spark: SparkSession, location: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return checks.xml_forbidden_characters(_catalog(spark, location, True, prefix), prefix)


def xml_clean_product_text(spark: SparkSession, location: str) -> DataFrame:
    return checks.xml_clean_product_text(_catalog(spark, location))


def feed_counts(spark: SparkSession, location: str) -> DataFrame:
    return stats.feed_counts(_catalog(spark, location))


def product_child_counts(spark: SparkSession, location: str) -> DataFrame:
    return stats.product_child_counts(_catalog(spark, location))


# The feeds.


def feed_basic(spark: SparkSession, location: str) -> DataFrame:
    """The basic feed as a nested DataFrame."""
    return feed.feed_basic(_catalog(spark, location, extended=False))


def feed_extended(spark: SparkSession, location: str) -> DataFrame:
    """The extended feed as a nested DataFrame."""
    return feed.feed_extended(_catalog(spark, location))


def feed_one_product(spark: SparkSession, location: str, product_id: int | str = 1) -> DataFrame:
    """The extended feed of one product: 0 or 1 nested rows."""
    pid = parse_product_id(product_id)
    return feed.feed_extended(_catalog(spark, location), pid)


def feed_one_product_basic(spark: SparkSession, location: str, product_id: int | str = 1) -> DataFrame:
    """The basic feed of one product: 0 or 1 nested rows."""
    pid = parse_product_id(product_id)
    return feed.feed_basic(_catalog(spark, location, extended=False), pid)


def nest_discounts(spark: SparkSession, location: str) -> DataFrame:
    return feed.nest_discounts(_catalog(spark, location))


def nest_variants(spark: SparkSession, location: str) -> DataFrame:
    return feed.nest_variants(_catalog(spark, location))


def feed_custom(
    spark: SparkSession,
    location: str,
    options: feed.FeedOptions = feed.BASIC,
    extra: DataFrame | None = None,
) -> DataFrame:
    """A feed with the chosen optional parts and extra product columns from ``extra``."""
    return feed.build_feed(_catalog(spark, location, extended=options.extended_tables), options, extra=extra)


def _xml_folder(spark: SparkSession, data: DataFrame, job: str) -> DataFrame:
    run_dir = xml.write_feed_xml_folder(data, job_dir(spark, job))
    return xml.read_product_elements(spark, run_dir)


def feed_xml_folder(spark: SparkSession, location: str) -> DataFrame:
    """Write the extended feed as a folder of XML documents; return its product elements."""
    return _xml_folder(spark, feed.feed_extended(_catalog(spark, location)), "feed_xml_folder")


def feed_basic_xml_folder(spark: SparkSession, location: str) -> DataFrame:
    """Write the basic feed as a folder of XML documents; return its product elements."""
    return _xml_folder(spark, feed.feed_basic(_catalog(spark, location, extended=False)), "feed_basic_xml_folder")


def _document(spark: SparkSession, data: DataFrame, job: str) -> DataFrame:
    path = xml.write_feed_document(data, job_dir(spark, job))
    return xml.read_document(spark, path)


def feed_xml_document(spark: SparkSession, location: str) -> DataFrame:
    """Write the whole extended feed as one XML file; return it as one row."""
    return _document(spark, feed.feed_extended(_catalog(spark, location)), "feed_xml_document")


def feed_basic_xml_document(spark: SparkSession, location: str) -> DataFrame:
    """Write the whole basic feed as one XML file; return it as one row."""
    return _document(spark, feed.feed_basic(_catalog(spark, location, extended=False)), "feed_basic_xml_document")


def feed_one_product_reply(spark: SparkSession, location: str, product_id: int | str = 1) -> DataFrame:
    """The extended download of one product: a document holding that product, or an empty root."""
    pid = parse_product_id(product_id)
    data = feed.feed_extended(_catalog(spark, location), pid)
    return _document(spark, data, "feed_one_product_reply")


def feed_one_product_basic_reply(spark: SparkSession, location: str, product_id: int | str = 1) -> DataFrame:
    """The basic download of one product: a document holding that product, or an empty root."""
    pid = parse_product_id(product_id)
    data = feed.feed_basic(_catalog(spark, location, extended=False), pid)
    return _document(spark, data, "feed_one_product_basic_reply")


def feed_diff(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Compare two feed snapshots saved as Parquet (for example by :func:`save_feed_snapshot`)."""
    return diff.feed_diff(spark.read.parquet(old_path), spark.read.parquet(new_path))


def feed_update_folder(spark: SparkSession, old: DataFrame, new: DataFrame) -> DataFrame:
    """Write what changed between two feed snapshots, for partners that take updates.

    Returns one row per product that differs: its ``change``, and its element in
    the new feed as ``product_xml``, NULL for a removed product.
    """
    checkpoint_root(spark)
    changes = diff.feed_diff(old, new).drop("sections").checkpoint()
    run_dir = xml.write_feed_update(new, changes, job_dir(spark, "feed_update_folder"))
    elements = xml.read_product_elements(spark, f"{run_dir}/{xml.UPDATED_PRODUCTS}")
    return changes.join(elements, "product_id", "left")


def save_feed_snapshot(spark: SparkSession, location: str, out_dir: str, extended: bool = True) -> str:
    """Save the nested feed as a Parquet snapshot in a new run folder; return its path."""
    cat = _catalog(spark, location, extended=extended)
    data = feed.feed_extended(cat) if extended else feed.feed_basic(cat)
    path = f"{out_dir.rstrip('/')}/{new_run_name()}"
    data.write.mode("errorifexists").parquet(path)
    return path


# Streams.


def stream_stock_pick(
    spark: SparkSession,
    location: str,
    work_dir: str | None = None,
    file_glob: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Process the stock files that have arrived in ``location`` and return the stock figure per product.

    Progress and state live in ``work_dir`` (a new run folder when not given), so
    calling again with the same ``work_dir`` resumes: only new files are read.
    """
    work = work_dir or f"{job_dir(spark, 'stream_stock_pick')}/{new_run_name()}"
    glob = file_glob if file_glob is not None else f"{prefix}stock_available*"
    stream = read_table_stream(spark, location, "stock_available", glob)
    query = start_changelog(stock_pick_updates(stream), f"{work}/checkpoint", f"{work}/table")
    query.awaitTermination()
    return current_table(spark, f"{work}/table", ["product_id"]).select("product_id", "available_stock")


def stream_variant_names(
    spark: SparkSession,
    location: str,
    work_dir: str | None = None,
    file_glob: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Process the link files that have arrived in ``location`` and return the name per variant seen.

    Attribute texts are read whole from the catalog in ``location``.
    """
    work = work_dir or f"{job_dir(spark, 'stream_variant_names')}/{new_run_name()}"
    glob = file_glob if file_glob is not None else f"{prefix}product_attribute_combination*"
    links = read_table_stream(spark, location, "product_attribute_combination", glob)
    cat = _catalog(spark, location, prefix=prefix)
    updates = variant_name_updates(links, cat.attribute_lang, languages=language_table(cat))
    query = start_changelog(updates, f"{work}/checkpoint", f"{work}/table")
    query.awaitTermination()
    return current_table(spark, f"{work}/table", ["id_product_attribute"]).select("id_product_attribute", "name")
