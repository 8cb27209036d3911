"""Declared column types of the shop catalog tables.

Every table is described by its base name (without the shop's table-name
prefix) and an ordered list of columns.  A column is *required* when a feed
reads it: loading fails when it is missing.  Optional columns are read when
present and are otherwise filled with a typed NULL, so that jobs which do not
need them (for example the basic feed, which never reads ``wholesale_price``)
still run on a smaller extract.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 6)
ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
TIMESTAMP = T.TimestampType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    extended_only: bool = False

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def required_columns(self, extended: bool) -> list[str]:
        if self.name == "product" and not extended:
            return [c.name for c in self.columns if c.required and c.name != "wholesale_price"]
        return [c.name for c in self.columns if c.required]


def _t(name: str, *cols: Column, extended_only: bool = False) -> Table:
    return Table(name, tuple(cols), extended_only)


# The twelve catalog tables, in the order the feeds use them.
TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        _t(
            "product",
            Column("id_product", ID),
            Column("id_manufacturer", ID),
            Column("id_category_default", ID),
            Column("ean13", TEXT),
            Column("reference", TEXT),
            Column("price", MONEY),
            Column("wholesale_price", MONEY),
            Column("active", INT),
            Column("date_add", TIMESTAMP, required=False),
            Column("date_upd", TIMESTAMP, required=False),
        ),
        _t(
            "product_lang",
            Column("id_product", ID),
            Column("id_lang", ID),
            Column("name", TEXT),
            Column("link_rewrite", TEXT),
            Column("description", TEXT),
        ),
        _t(
            "stock_available",
            Column("id_stock_available", ID, required=False),
            Column("id_product", ID),
            Column("id_product_attribute", ID),
            Column("id_shop", ID, required=False),
            Column("quantity", INT),
        ),
        _t(
            "manufacturer",
            Column("id_manufacturer", ID),
            Column("name", TEXT),
            Column("active", INT, required=False),
            Column("date_add", TIMESTAMP, required=False),
        ),
        _t(
            "category_lang",
            Column("id_category", ID),
            Column("id_lang", ID),
            Column("name", TEXT, required=False),
            Column("link_rewrite", TEXT),
        ),
        _t(
            "image",
            Column("id_image", ID),
            Column("id_product", ID),
            Column("position", INT, required=False),
            Column("cover", INT, required=False),
        ),
        _t(
            "product_attribute",
            Column("id_product_attribute", ID),
            Column("id_product", ID),
            Column("reference", TEXT),
            Column("price", MONEY),
            Column("unit_price_impact", MONEY),
            Column("weight", MONEY),
            Column("image_ids", T.ArrayType(ID, True)),
        ),
        _t(
            "product_attribute_combination",
            Column("id_attribute", ID),
            Column("id_product_attribute", ID),
        ),
        _t(
            "attribute_lang",
            Column("id_attribute", ID),
            Column("id_lang", ID),
            Column("name", TEXT),
        ),
        _t(
            "specific_price",
            Column("id_specific_price", ID),
            Column("id_specific_price_rule", ID),
            Column("id_cart", ID),
            Column("id_product", ID),
            Column("id_shop", ID),
            Column("id_shop_group", ID),
            Column("id_currency", ID),
            Column("id_country", ID),
            Column("id_group", ID),
            Column("id_customer", ID),
            Column("id_product_attribute", ID),
            Column("price", MONEY),
            Column("from_quantity", INT),
            Column("reduction", MONEY),
            Column("reduction_tax", INT),
            Column("reduction_type", TEXT),
            Column("from", TEXT),
            Column("to", TEXT),
            extended_only=True,
        ),
        _t(
            "product_supplier",
            Column("id_product_supplier", ID, required=False),
            Column("id_product", ID, required=False),
            Column("id_product_attribute", ID),
            Column("id_supplier", ID),
            Column("product_supplier_reference", TEXT),
            Column("product_supplier_price_te", MONEY),
            Column("id_currency", ID, required=False),
            extended_only=True,
        ),
        _t(
            "supplier",
            Column("id_supplier", ID),
            Column("name", TEXT),
            Column("active", INT, required=False),
            extended_only=True,
        ),
    ]
}

BASE_NAMES: tuple[str, ...] = tuple(TABLES)

# Two more tables that the shop's database holds.  An extract may leave them out:
# variants then list their images in ``image_ids``, and languages have the ids of ``LANGUAGE_IDS``.
DATABASE_TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        _t("product_attribute_image", Column("id_product_attribute", ID), Column("id_image", ID)),
        _t("lang", Column("id_lang", ID), Column("iso_code", TEXT)),
    ]
}

# Language ids of a shop without a language table, fixed by its installation: English,
# Spanish, French and Catalan.  Variant names in the feed are in Spanish.
LANGUAGE_IDS: dict[str, int] = {"en": 1, "es": 2, "fr": 3, "ca": 4}
FEED_LANGUAGE = "es"
