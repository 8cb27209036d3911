"""Properties of the feed: one product equals the full feed filtered, partitioning changes nothing."""

from __future__ import annotations

import pytest
from feedsmith.plans.products import product_rows, product_rows_by_language, product_text_pick
from feedsmith.sources.catalog import load_catalog

from tests.helpers import canonical, data_dir


def _rows(df):
    return sorted((canonical(tuple(r)) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def catalog(spark):
    return load_catalog(spark, data_dir("odd"))


def test_languages_agree_with_the_default_pick(catalog):
    """A product whose first text and first category text share a language has the same row there."""
    by_language = {(r.product_id, r.id_lang): r for r in product_rows_by_language(catalog).collect()}
    text = {r.product_id: r.id_lang for r in product_text_pick(catalog).collect()}
    first = catalog.category_lang.groupBy("id_category").min("id_lang").toDF("id_category_default", "id_lang")
    category = {r.id_product: r.id_lang for r in catalog.product.join(first, "id_category_default").collect()}
    same = [r for r in product_rows(catalog).collect() if text[r.product_id] == category[r.product_id]]
    assert same
    for row in same:
        other = by_language[row.product_id, text[row.product_id]].asDict()
        assert {k: other[k] for k in row.asDict()} == row.asDict()
