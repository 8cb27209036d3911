"""Every query with a fixed result equals its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from feedsmith import jobs
from feedsmith.plans import checks_sql, feed_sql, items_sql, pricing_sql, products_sql, variants_sql
from feedsmith.sources import catalog_sql

from tests.helpers import assert_same_as_sql, data_dir, duck

CASES = {
    "catalog_scan": (jobs.catalog_scan, catalog_sql.CATALOG_SCAN_SQL),
    "product_rows": (jobs.product_rows, products_sql.PRODUCT_ROWS_SQL),
    "product_links": (jobs.product_links, products_sql.PRODUCT_LINKS_SQL),
    "product_stock_pick": (jobs.product_stock_pick, products_sql.PRODUCT_STOCK_PICK_SQL),
    "product_text_pick": (jobs.product_text_pick, products_sql.PRODUCT_TEXT_PICK_SQL),
    "product_brand": (jobs.product_brand, products_sql.PRODUCT_BRAND_SQL),
    "product_category_slug": (jobs.product_category_slug, products_sql.PRODUCT_CATEGORY_SLUG_SQL),
    "product_cover_image": (jobs.product_cover_image, products_sql.PRODUCT_COVER_IMAGE_SQL),
    "product_join_distinct": (jobs.product_join_distinct, products_sql.PRODUCT_JOIN_DISTINCT_SQL),
    "product_rows_by_language": (jobs.product_rows_by_language, products_sql.PRODUCT_ROWS_BY_LANGUAGE_SQL),
    "dropped_products_report": (jobs.dropped_products_report, products_sql.DROPPED_PRODUCTS_REPORT_SQL),
    "variant_rows": (jobs.variant_rows, variants_sql.VARIANT_ROWS_SQL),
    "variant_names": (jobs.variant_names, variants_sql.VARIANT_NAMES_SQL),
    "variant_names_by_language": (jobs.variant_names_by_language, variants_sql.VARIANT_NAMES_BY_LANGUAGE_SQL),
    "variant_attribute_pairs": (jobs.variant_attribute_pairs, variants_sql.VARIANT_ATTRIBUTE_PAIRS_SQL),
    "variant_images": (jobs.variant_images, variants_sql.VARIANT_IMAGES_SQL),
    "nest_variant_images": (jobs.nest_variant_images, variants_sql.NEST_VARIANT_IMAGES_SQL),
    "variant_images_outside_product": (
        jobs.variant_images_outside_product,
        variants_sql.VARIANT_IMAGES_OUTSIDE_PRODUCT_SQL,
    ),
    "variant_supplier_prices": (jobs.variant_supplier_prices, pricing_sql.VARIANT_SUPPLIER_PRICES_SQL),
    "nest_supplier_prices": (jobs.nest_supplier_prices, pricing_sql.NEST_SUPPLIER_PRICES_SQL),
    "discount_rows": (jobs.discount_rows, pricing_sql.DISCOUNT_ROWS_SQL),
    "variant_stock_pick": (jobs.variant_stock_pick, items_sql.VARIANT_STOCK_PICK_SQL),
    "item_feed": (jobs.item_feed, items_sql.ITEM_FEED_SQL),
    "item_feed_problems": (jobs.item_feed_problems, items_sql.ITEM_FEED_PROBLEMS_SQL),
    "item_sale_prices": (jobs.item_sale_prices, items_sql.ITEM_SALE_PRICES_SQL),
    "item_margins": (jobs.item_margins, items_sql.ITEM_MARGINS_SQL),
    "orphan_child_rows": (jobs.orphan_child_rows, checks_sql.ORPHAN_CHILD_ROWS_SQL),
    "repeated_bridge_pairs": (jobs.repeated_bridge_pairs, checks_sql.REPEATED_BRIDGE_PAIRS_SQL),
    "xml_forbidden_characters": (jobs.xml_forbidden_characters, checks_sql.XML_FORBIDDEN_CHARACTERS_SQL),
    "xml_clean_product_text": (jobs.xml_clean_product_text, checks_sql.XML_CLEAN_PRODUCT_TEXT_SQL),
    "feed_extended": (jobs.feed_extended, feed_sql.FEED_EXTENDED_SQL),
    "feed_basic": (jobs.feed_basic, feed_sql.FEED_BASIC_SQL),
    "product_child_counts": (jobs.product_child_counts, feed_sql.PRODUCT_CHILD_COUNTS_SQL),
    "nest_discounts": (jobs.nest_discounts, feed_sql.NEST_DISCOUNTS_SQL),
    "nest_variants": (jobs.nest_variants, feed_sql.NEST_VARIANTS_SQL),
    "feed_one_product": (jobs.feed_one_product, feed_sql.FEED_ONE_PRODUCT_SQL),
    "feed_one_product_basic": (jobs.feed_one_product_basic, feed_sql.FEED_ONE_PRODUCT_BASIC_SQL),
    "feed_counts": (jobs.feed_counts, feed_sql.FEED_COUNTS_SQL),
    "stream_stock_pick": (jobs.stream_stock_pick, products_sql.PRODUCT_STOCK_PICK_SQL),
    "stream_variant_names": (jobs.stream_variant_names, variants_sql.STREAM_VARIANT_NAMES_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, scale, name):
    folder, con = scale
    job, sql = CASES[name]
    assert_same_as_sql(job(spark, folder), con, sql)
