"""Discounts and supplier prices, the two lists only the extended feed carries.

Discounts are listed under their product exactly as stored: none is applied
to a price or filtered by date, shop, cart or customer.  Rows whose product id
is 0 ("all products") belong to no single product and are not listed; leaving
them out before the join also keeps that one hot key out of the shuffle.

Supplier prices are found by variant id only.  Product-level rows
(``id_product_attribute`` 0) belong to no variant and appear nowhere; they are
removed before grouping, for the same reason.  The supplier dimension is
small and broadcast behind a size check, so the supplier that holds a large
share of the rows never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.plans.dimensions import dimension
from feedsmith.operators.nest import attach, nest
from feedsmith.plans.products import exported_product_slugs
from feedsmith.sources.catalog import Catalog

# The 17 discount fields of the feed, in element order.
DISCOUNT_COLUMNS = (
    "id_specific_price",
    "id_specific_price_rule",
    "id_cart",
    "id_shop",
    "id_shop_group",
    "id_currency",
    "id_country",
    "id_group",
    "id_customer",
    "id_product_attribute",
    "price",
    "from_quantity",
    "reduction",
    "reduction_tax",
    "reduction_type",
    "from",
    "to",
)

# The supplier price fields of a variant, in element order.
SUPPLIER_PRICE_COLUMNS = ("product_supplier_price_te", "product_supplier_reference", "name", "id_supplier")
SUPPLIER_PRICE_ORDER = (("id_supplier", True), ("product_supplier_price_te", True), ("product_supplier_reference", True))


def product_discounts(cat: Catalog) -> DataFrame:
    """Discount rows that name one product (``id_product`` not 0)."""
    return cat.specific_price.where(F.col("id_product") != 0)


def discount_rows(cat: Catalog, product_id: int | None = None) -> DataFrame:
    """The raw discount rows of every exported product: ``product_id`` and the 17 stored fields."""
    d = product_discounts(cat)
    if product_id is not None:
        d = d.where(F.col("id_product") == F.lit(product_id).cast("bigint"))
    exported = exported_product_slugs(cat, product_id).select("id_product")
    return d.join(exported, "id_product", "left_semi").select(
        F.col("id_product").alias("product_id"), *[F.col(f"`{c}`") for c in DISCOUNT_COLUMNS]
    )


def discount_element():
    return F.struct(*[F.col(f"`{c}`").alias(c) for c in DISCOUNT_COLUMNS])


def nested_discounts(cat: Catalog, product_id: int | None = None) -> DataFrame:
    """``id_product``, ``discounts``: each product's discounts by variant id, then discount id."""
    d = product_discounts(cat)
    if product_id is not None:
        d = d.where(F.col("id_product") == F.lit(product_id).cast("bigint"))
    return nest(
        d,
        "id_product",
        discount_element(),
        [("id_product_attribute", True), ("id_specific_price", True)],
        "discounts",
    )


def supplier_dimension(cat: Catalog) -> DataFrame:
    """Supplier names, broadcast when their size check passed."""
    return dimension(cat, "supplier")


def variant_supplier_prices(cat: Catalog) -> DataFrame:
    """Supplier price rows of known suppliers, with the supplier's name; product-level rows included."""
    suppliers = supplier_dimension(cat)
    return cat.product_supplier.join(suppliers, "id_supplier").select(
        "id_product_supplier",
        "id_product_attribute",
        "product_supplier_price_te",
        "product_supplier_reference",
        "name",
        "id_supplier",
    )


def supplier_price_rows(cat: Catalog, variant_ids: DataFrame | None = None) -> DataFrame:
    """``id_product_attribute`` and the supplier price fields, one row per price that a known supplier asks for a variant."""
    rows = cat.product_supplier.where(F.col("id_product_attribute") != 0)
    if variant_ids is not None:
        rows = rows.join(variant_ids, "id_product_attribute", "left_semi")
    return rows.join(supplier_dimension(cat), "id_supplier").select("id_product_attribute", *SUPPLIER_PRICE_COLUMNS)


def supplier_price_lists(cat: Catalog, variant_ids: DataFrame | None = None) -> DataFrame:
    """``id_product_attribute``, ``supplier_prices`` for variants that have supplier prices.

    Lists are ordered by supplier id, then price, then reference, ascending with
    NULLs last; repeated rows are kept.
    """
    element = F.struct(*[F.col(c) for c in SUPPLIER_PRICE_COLUMNS])
    rows = supplier_price_rows(cat, variant_ids)
    return nest(rows, "id_product_attribute", element, SUPPLIER_PRICE_ORDER, "supplier_prices")


def nest_supplier_prices(cat: Catalog) -> DataFrame:
    """One row per variant with its ``supplier_prices`` list (empty, never NULL, when it has none)."""
    variants = cat.product_attribute.select("id_product_attribute")
    return attach(variants, supplier_price_lists(cat), "id_product_attribute", "supplier_prices")
