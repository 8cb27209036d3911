"""What an item sells for and what it earns: discounts applied, and the cheapest supplier.

The feeds list a product's discounts as the shop stores them.  Here they are
applied to each item (see :mod:`feedsmith.plans.items`) for one moment, shop,
currency, country and customer group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.plans.dimensions import dimension
from feedsmith.plans.items import NO_VARIANT, item_prices
from feedsmith.plans.pricing import product_discounts
from feedsmith.sources.catalog import Catalog

ZERO_DATE = "0000-00-00 00:00:00"
_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


@dataclass(frozen=True)
class Sale:
    """When, where and to whom an item is sold; ``at`` is a datetime in the shop's own time."""

    at: str = "2026-06-01 00:00:00"
    id_shop: int = 1
    id_shop_group: int = 1
    id_currency: int = 1
    id_country: int = 1
    id_group: int = 1


def _moment(text: Column) -> Column:
    """A stored datetime without a time zone; NULL if the text is none."""
    return F.when(text.rlike(_DATETIME), text).try_cast("timestamp_ntz")


def applicable_discounts(cat: Catalog, sale: Sale) -> DataFrame:
    """The products' discounts that anyone gets on a single item in this sale, whatever the cart."""
    rows = product_discounts(cat)
    for name in ("id_shop", "id_shop_group", "id_currency", "id_country", "id_group"):
        rows = rows.where(F.col(name).isin(0, getattr(sale, name)))
    at = F.lit(sale.at).cast("timestamp_ntz")
    begun = (F.col("from") == ZERO_DATE) | (_moment(F.col("from")) <= at)
    lasts = (F.col("to") == ZERO_DATE) | (_moment(F.col("to")) >= at)
    return rows.where((F.col("id_cart") == 0) & (F.col("id_customer") == 0) & (F.col("from_quantity") <= 1) & begun & lasts)


def _discounted(price: Column, fixed: Column, reduction: Column, kind: Column) -> Column:
    """The price after one discount, at least 0: from its fixed price, if it sets one, less its reduction."""
    start = F.when(fixed < 0, price).otherwise(fixed).cast("decimal(21,6)")
    # A fraction with 16 digits keeps the product exact within Spark's 38; all of 1 and above give 0.
    left = (1 - F.least(reduction, F.lit(1).cast("decimal(20,6)"))).try_cast("decimal(16,6)")
    after = F.when(kind == "percentage", start * left).when(kind == "amount", start - reduction).otherwise(start)
    return F.round(F.when(after < 0, 0).otherwise(after), 6).cast("decimal(21,6)")


def item_sale_prices(cat: Catalog, sale: Sale = Sale()) -> DataFrame:
    """Every item's ``price`` and, if a discount lowers it, its ``sale_price`` and the discount's id.

    Discounts do not add up: the one with the lowest result counts, of equal ones
    that with the lowest id.  Taxes are left out.
    """
    discounts = applicable_discounts(cat, sale).select(
        F.col("id_product").alias("product_id"),
        F.col("id_product_attribute").alias("only_variant"),
        F.col("price").alias("fixed"),
        "reduction",
        "reduction_type",
        "id_specific_price",
    )
    items = item_prices(cat)
    meant = (F.col("only_variant") == 0) | (F.col("only_variant") == F.col("id_product_attribute"))
    joined = items.join(discounts, (items.product_id == discounts.product_id) & meant, "left").drop(discounts.product_id)
    result = _discounted(F.col("price"), F.col("fixed"), F.col("reduction"), F.col("reduction_type"))
    best = joined.groupBy("product_id", "id_product_attribute", "price").agg(
        F.min(F.when(result < F.col("price"), F.struct(result.alias("sale_price"), "id_specific_price"))).alias("best")
    )
    return best.select("product_id", "id_product_attribute", "price", "best.sale_price", "best.id_specific_price")


def cheapest_suppliers(cat: Catalog, id_currency: int) -> DataFrame:
    """The lowest price above 0 of a known supplier, for each variant and for each product without one.

    ``owner`` is the product of a product-level price, and 0 for a variant's, which is found by the variant alone.
    """
    prices = cat.product_supplier.where((F.col("id_currency") == id_currency) & (F.col("product_supplier_price_te") > 0))
    known = prices.join(dimension(cat, "supplier").select("id_supplier"), "id_supplier", "left_semi")
    owner = F.when(F.col("id_product_attribute") == NO_VARIANT, F.col("id_product")).otherwise(F.lit(0))
    cheapest = F.min(F.struct(F.col("product_supplier_price_te").alias("cost"), "id_supplier")).alias("cheapest")
    return known.groupBy(owner.alias("owner"), "id_product_attribute").agg(cheapest)


def item_margins(cat: Catalog, sale: Sale = Sale()) -> DataFrame:
    """What each item sells at and costs from its cheapest supplier, and the difference, negative for a loss.

    A product's own supplier price never stands in for a variant's.  Nothing is
    converted between currencies; without a price in the sale's currency, cost
    and margin are NULL.
    """
    sold_at = F.coalesce("sale_price", "price").alias("sold_at")
    owner = F.when(F.col("id_product_attribute") == NO_VARIANT, F.col("product_id")).otherwise(F.lit(0)).alias("owner")
    sold = item_sale_prices(cat, sale).select("product_id", "id_product_attribute", sold_at, owner)
    priced = sold.join(cheapest_suppliers(cat, sale.id_currency), ["owner", "id_product_attribute"], "left")
    return priced.select(
        "product_id",
        "id_product_attribute",
        "sold_at",
        "cheapest.cost",
        "cheapest.id_supplier",
        (F.col("sold_at") - F.col("cheapest.cost")).cast("decimal(22,6)").alias("margin"),
    )
