"""The item feed's rules on small made-up catalogs, and tables as a shop's database holds them."""

from __future__ import annotations

import os

import pytest
from feedsmith.plans.items import item_feed, item_feed_problems, variant_stock_pick
from feedsmith.plans.offers import Sale, item_margins, item_sale_prices

from tests.sample_catalog import ZERO_DATE, D, make_catalog, sample_rows


def catalog(spark, **changed):
    return make_catalog(spark, **(sample_rows() | changed))


def stock(variant, quantity, product=1):
    return dict(id_product=product, id_product_attribute=variant, quantity=quantity)


def by_item(df):
    return {(r.product_id, r.id_product_attribute): r for r in df.collect()}


def test_variant_stock_is_its_own_and_the_largest(spark):
    rows = [stock(0, 99), stock(1, None), stock(1, -3), stock(1, -7), stock(2, None), stock(3, 4, product=777)]
    got = {r.id_product_attribute: r.available_stock for r in variant_stock_pick(catalog(spark, stock_available=rows)).collect()}
    assert got == {1: -3, 2: None, 3: 4} | dict.fromkeys(range(4, 13))


def test_items_are_variants_or_products_without_any(spark):
    variants = [dict(v, image_ids=None) if v["id_product_attribute"] == 1 else v for v in sample_rows()["product_attribute"]]
    got = by_item(item_feed(catalog(spark, product_attribute=[v for v in variants if v["id_product"] == 1])))
    assert sorted(got) == [(1, i) for i in range(1, 7)] + [(2, 0)]
    first, whole = got[1, 1], got[2, 0]
    assert (first.variant_name, first.price, first.available_stock) == ("Naranja - S", D(22.51), 300)
    assert first.imagelink == "/1-large_default/faded-short-sleeves-tshirt.jpg"
    assert got[1, 2].imagelink == "/3-large_default/faded-short-sleeves-tshirt.jpg" and got[1, 2].available_stock is None
    assert (whole.variant_name, whole.price, whole.available_stock, whole.active) == (None, D(26.999852), 1799, 0)


@pytest.mark.parametrize(
    "barcode,problem",
    [(None, "no_barcode"), ("", "no_barcode"), ("0", "no_barcode"), ("4006381333931", None), ("4006381333932", "bad_barcode"),
     (" 4006381333931", "bad_barcode"), ("4006381333931\n", "bad_barcode"), ("٤006381333931", "bad_barcode")],
)
def test_barcode_checks(spark, barcode, problem):
    products = [dict(sample_rows()["product"][0], ean13=barcode)]
    got = {r.problem for r in item_feed_problems(catalog(spark, product=products)).collect()}
    assert got == ({problem} - {None})


def test_shared_barcodes_and_equal_names(spark):
    products = [dict(p, ean13="4006381333931", price=D(0)) for p in sample_rows()["product"]]
    links = [r for r in sample_rows()["product_attribute_combination"] if r["id_product_attribute"] not in (7, 8)]
    found = item_feed_problems(catalog(spark, product=products, product_attribute_combination=links)).collect()
    by_problem = {}
    for r in found:
        by_problem.setdefault(r.problem, set()).add(r.id_product_attribute)
    assert by_problem == {"shared_barcode": set(range(1, 13)), "same_name": {7, 8}, "no_price": set(range(2, 13))}


def discount(number, **fields):
    ids = ("id_specific_price_rule", "id_cart", "id_shop", "id_shop_group", "id_currency", "id_country", "id_group", "id_customer")
    base = dict.fromkeys((*ids, "id_product_attribute", "reduction_tax"), 0)
    base |= {"id_specific_price": number, "id_product": 2, "price": D(-1), "from_quantity": 1, "reduction": D(0), "from": ZERO_DATE, "to": ZERO_DATE}
    return base | {"reduction_type": "amount"} | fields


def test_the_lowest_discount_that_applies_counts(spark):
    half = dict(reduction=D(0.5), reduction_type="percentage")
    rows = [
        discount(9, reduction=D(2)), discount(3, reduction=D(2)), discount(4, **half, id_shop=2), discount(5, **half, id_customer=8),
        discount(6, **half, to="2026-05-31 23:59:59"), discount(7, **half, **{"from": "soon"}), discount(8, **half, id_product_attribute=7),
        discount(10, **half, from_quantity=2), discount(11, price=D(500)), discount(12, reduction=D(99), id_product_attribute=8),
        discount(13, price=D(30), reduction=D(0.333333), reduction_type="percentage", id_product_attribute=9),
    ]
    cat = catalog(spark, specific_price=rows)
    got = {i[1]: (r.sale_price, r.id_specific_price) for i, r in by_item(item_sale_prices(cat)).items() if i[0] == 2}
    assert got == {7: (D(13.499926), 8), 8: (D(0), 12), 9: (D(20.00001), 13), 10: (D(24.999852), 3), 11: (D(24.999852), 3), 12: (D(24.999852), 3)}
    other_shop = by_item(item_sale_prices(cat, Sale(id_shop=2)))
    assert other_shop[2, 10].id_specific_price == 4 and other_shop[1, 1].sale_price is None


def test_margins_use_the_cheapest_known_supplier(spark):
    def price(variant, supplier, cost, product=1, currency=1):
        return dict(id_product=product, id_product_attribute=variant, id_supplier=supplier, product_supplier_price_te=D(cost), id_currency=currency)

    rows = [price(1, 2, 30), price(1, 1, 30), price(1, 9, 1), price(1, 1, 2, currency=2), price(1, 1, 0), price(0, 1, 5), price(0, 2, 20, product=2)]
    suppliers = [dict(id_supplier=1, name="A", active=0), dict(id_supplier=2, name=None, active=1)]
    variants = [v for v in sample_rows()["product_attribute"] if v["id_product"] == 1]
    got = by_item(item_margins(catalog(spark, product_supplier=rows, supplier=suppliers, product_attribute=variants, specific_price=[])))
    assert (got[1, 1].cost, got[1, 1].id_supplier, got[1, 1].margin) == (D(30), 1, D(-7.49))
    assert got[1, 2].cost is None and got[1, 2].margin is None
    assert (got[2, 0].id_supplier, got[2, 0].margin) == (2, D(6.999852))
