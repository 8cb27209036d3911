"""One small made-up case per rule of the feed: join losses, NULLs, repeats, ordering, text."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import pytest

from feedsmith.plans import  products, variants

from tests.sample_catalog import D, make_catalog


def product(pid, **kw):
    row = dict(id_product=pid, id_manufacturer=1, id_category_default=1, ean13=None, reference=f"r{pid}",
               price=D(1), wholesale_price=D(0.5), active=1)
    row.update(kw)
    return row


def complete(pid, slug="slug", **kw):
    """Rows giving product ``pid`` every link it needs to be exported."""
    return dict(
        product=[product(pid, **kw)],
        stock_available=[dict(id_stock_available=pid, id_product=pid, id_product_attribute=0, quantity=5)],
        product_lang=[dict(id_product=pid, id_lang=1, name=f"P{pid}", link_rewrite=slug, description="d")],
        image=[dict(id_image=pid * 100, id_product=pid)],
    )


def merged(*parts, **extra):
    out: dict[str, list] = {}
    for part in parts:
        for k, v in part.items():
            out.setdefault(k, []).extend(v)
    for k, v in extra.items():
        out.setdefault(k, []).extend(v)
    out.setdefault("manufacturer", []).append(dict(id_manufacturer=1, name="Brand"))
    out.setdefault("category_lang", []).append(dict(id_category=1, id_lang=1, name="C", link_rewrite="cat"))
    return out


def test_pick_takes_whole_rows_and_ignores_file_order(spark):
    rows = merged(complete(1))
    rows["stock_available"] += [
        dict(id_stock_available=2, id_product=1, id_product_attribute=0, quantity=9),
        dict(id_stock_available=3, id_product=1, id_product_attribute=7, quantity=50),
        dict(id_stock_available=4, id_product=1, id_product_attribute=None, quantity=99),
    ]
    rows["product_lang"] = [
        dict(id_product=1, id_lang=2, name="B", link_rewrite="b", description="has text"),
        dict(id_product=1, id_lang=1, name="A", link_rewrite="a", description=None),
    ]
    rows["image"] += [dict(id_image=3, id_product=1), dict(id_image=50, id_product=1)]
    cat = make_catalog(spark, **rows)
    row = products.product_rows(cat).first()
    assert row.available_stock == 9
    assert (row.title, row.productlangrewrite, row.description) == ("A", "a", None)
    assert row.imagelink == "/3-large_default/a.jpg"
    shuffled = cat.replace(**{k: cat[k].repartition(7) for k in ("stock_available", "product_lang", "image")})
    assert products.product_rows(shuffled).collect() == products.product_rows(cat).collect()


def _names(spark, combos, names):
    rows = merged(complete(1))
    rows["product_attribute"] = [dict(id_product_attribute=v, id_product=1, price=D(0), unit_price_impact=D(0))
                                 for v in sorted({c[0] for c in combos} | {99})]
    rows["product_attribute_combination"] = [dict(id_product_attribute=v, id_attribute=a) for v, a in combos]
    rows["attribute_lang"] = [dict(id_attribute=a, id_lang=lang, name=n) for a, lang, n in names]
    cat = make_catalog(spark, **rows)
    return {r.id_product_attribute: r.name for r in variants.variant_names(cat).collect()}


def test_variant_name_rules(spark):
    got = _names(
        spark,
        combos=[(1, 1), (1, 1), (1, 2), (1, 3), (2, 4), (2, 5), (2, 6), (3, 7), (4, 8)],
        names=[(1, 2, "M"), (2, 2, "M"), (3, 2, None), (4, 2, "S"), (5, 2, "azul"), (6, 2, "Ébano"),
               (7, 1, "Only English"), (8, 2, "x" * 5000)],
    )
    assert got[1] == "M - M"
    assert got[2] == "azul - Ébano - S"
    assert got[3] is None
    assert got[4] == "x" * 5000
    assert got[99] is None
