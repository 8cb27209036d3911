"""Small catalogs typed by hand for golden and edge-case tests.

The two-product sample follows a typical shop's feed; all other rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from feedsmith.sources.catalog import Catalog, conform
from feedsmith.sources.schema import TABLES

ZERO_DATE = "0000-00-00 00:00:00"


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.000001"))


def make_catalog(spark: SparkSession, extended: bool = True, **rows: list[dict]) -> Catalog:
    """A catalog whose tables hold the given rows (dicts by column name); other tables are empty."""
    tables = {}
    for name, table in TABLES.items():
        if table.extended_only and not extended:
            continue
        data = rows.get(name, [])
        cols = [c.name for c in table.columns]
        tuples = [tuple(r.get(c) for c in cols) for r in data]
        tables[name] = conform(spark.createDataFrame(tuples, table.schema), table, extended)
    return Catalog(tables, extended)


def sample_rows() -> dict[str, list[dict]]:
    """Two products of a demo clothes shop, with variants, images, discounts and supplier prices."""
    product = [
        dict(id_product=1, id_manufacturer=1, id_category_default=5, ean13="0", reference="demo_1",
             price=D(16.51), wholesale_price=D(4.95), active=1),
        dict(id_product=2, id_manufacturer=1, id_category_default=7, ean13="0", reference="demo_2",
             price=D(26.999852), wholesale_price=D(8.1), active=0),
    ]
    stock = [
        dict(id_stock_available=1, id_product=1, id_product_attribute=0, id_shop=1, quantity=1799),
        dict(id_stock_available=2, id_product=1, id_product_attribute=1, id_shop=1, quantity=300),
        dict(id_stock_available=3, id_product=2, id_product_attribute=0, id_shop=1, quantity=1799),
    ]
    product_lang = [
        dict(id_product=1, id_lang=1, name="Faded Short Sleeves T-shirt", link_rewrite="faded-short-sleeves-tshirt",
             description="<p>A soft shirt, it's light & easy.</p>"),
        dict(id_product=1, id_lang=2, name="Camiseta", link_rewrite="camiseta", description="<p>Suave</p>"),
        dict(id_product=2, id_lang=1, name="Blouse", link_rewrite="blouse", description="<p>A blouse.</p>"),
    ]
    category_lang = [
        dict(id_category=5, id_lang=1, name="T-shirts", link_rewrite="tshirts"),
        dict(id_category=5, id_lang=2, name="Camisetas", link_rewrite="camisetas"),
        dict(id_category=7, id_lang=1, name="Blouses", link_rewrite="blouses"),
    ]
    image = [dict(id_image=i, id_product=1 if i <= 4 else 2, position=i, cover=None) for i in range(1, 8)]
    # Variant id -> (product, attribute ids, image ids)
    layout = {
        1: (1, [5, 1], [1, 2]), 2: (1, [4, 1], [3, 4]), 3: (1, [5, 2], [1, 2]), 4: (1, [4, 2], [3, 4]),
        5: (1, [5, 3], [1, 2]), 6: (1, [4, 3], [3, 4]), 7: (2, [7, 1], [7]), 8: (2, [6, 1], [5, 6]),
        9: (2, [7, 2], [7]), 10: (2, [6, 2], [5, 6]), 11: (2, [7, 3], [7]), 12: (2, [6, 3], [5, 6]),
    }
    variants = []
    combos = []
    suppliers = []
    for vid, (pid, attrs, images) in layout.items():
        price, upi, weight = (D(6), D(0.123), D(-0.5)) if vid == 1 else (D(0), D(1234), D(12)) if vid == 2 else (D(0), D(0), D(0))
        variants.append(dict(id_product_attribute=vid, id_product=pid, reference="", price=price,
                             unit_price_impact=upi, weight=weight, image_ids=images))
        combos += [dict(id_product_attribute=vid, id_attribute=a) for a in attrs]
        suppliers.append(dict(id_product_supplier=vid, id_product=pid, id_product_attribute=vid, id_supplier=1,
                              product_supplier_reference="1234" if vid == 1 else "",
                              product_supplier_price_te=D(7) if vid == 1 else D(0), id_currency=1))
    names = {1: "S", 2: "M", 3: "L", 4: "Azul", 5: "Naranja", 6: "Blanco", 7: "Negro"}
    attribute_lang = [dict(id_attribute=a, id_lang=2, name=n) for a, n in names.items()]
    attribute_lang += [dict(id_attribute=4, id_lang=1, name="Blue")]

    def discount(sid, rule, shop, attr, reduction, kind):
        return dict(id_specific_price=sid, id_specific_price_rule=rule, id_cart=0, id_product=1, id_shop=shop,
                    id_shop_group=0, id_currency=0, id_country=0, id_group=0, id_customer=0,
                    id_product_attribute=attr, price=D(-1), from_quantity=1, reduction=D(reduction),
                    reduction_tax=1, reduction_type=kind, **{"from": ZERO_DATE, "to": ZERO_DATE})

    specific_price = [
        discount(24, 0, 0, 1, 3, "amount"),
        discount(13, 0, 0, 0, 0.123, "percentage"),
        discount(25, 2, 1, 0, 0.789, "percentage"),
    ]
    return dict(
        product=product, stock_available=stock, manufacturer=[dict(id_manufacturer=1, name="Fashion Manufacturer")],
        product_lang=product_lang, category_lang=category_lang, image=image, product_attribute=variants,
        product_attribute_combination=combos, attribute_lang=attribute_lang, specific_price=specific_price,
        product_supplier=suppliers, supplier=[dict(id_supplier=1, name="Fashion Supplier", active=1)],
    )
