"""Reference SQL (DuckDB) of the nested feeds and the figures taken from them.

Written as a per-row export would ask for it: for each exported product a
correlated subquery lists its discounts and its variants, and for each
variant further subqueries give its name, images and supplier prices.
"""

from feedsmith.plans.pricing_sql import SUPPLIER_PRICES_OF_VARIANT
from feedsmith.plans.products_sql import PRODUCT_ROWS_SQL
from feedsmith.plans.variants_sql import _NAME_OF_VARIANT

_DISCOUNTS_OF_PRODUCT = """coalesce((
  SELECT list(struct_pack(
      id_specific_price := sp.id_specific_price, id_specific_price_rule := sp.id_specific_price_rule,
      id_cart := sp.id_cart, id_shop := sp.id_shop, id_shop_group := sp.id_shop_group,
      id_currency := sp.id_currency, id_country := sp.id_country, id_group := sp.id_group,
      id_customer := sp.id_customer, id_product_attribute := sp.id_product_attribute, price := sp.price,
      from_quantity := sp.from_quantity, reduction := sp.reduction, reduction_tax := sp.reduction_tax,
      reduction_type := sp.reduction_type, "from" := sp."from", "to" := sp."to")
    ORDER BY sp.id_product_attribute, sp.id_specific_price)
  FROM shop_specific_price sp WHERE sp.id_product = pr.product_id AND sp.id_product <> 0
), [])"""

_IMAGES_OF_VARIANT = """list_transform(
  list_sort(list_filter(coalesce(v.image_ids, []), lambda x: x IS NOT NULL)),
  lambda x: struct_pack(
      id_image := x,
      imagelink := '/' || CAST(x AS VARCHAR) || '-large_default/' || coalesce(pr.productlangrewrite, '') || '.jpg',
      imagelegacylink := '/img/p/' || CAST(x AS VARCHAR) || '/' || CAST(x AS VARCHAR) || '-large_default.jpg'))"""


def _variants_of_product(supplier_prices: bool) -> str:
    supplier = f"supplier_prices := {SUPPLIER_PRICES_OF_VARIANT}," if supplier_prices else ""
    return f"""coalesce((
  SELECT list(struct_pack(
      name := {_NAME_OF_VARIANT.format(lang=2)},
      images := {_IMAGES_OF_VARIANT},
      {supplier}
      id_product_attribute := v.id_product_attribute, reference := v.reference, price := v.price,
      unit_price_impact := v.unit_price_impact, weight := v.weight)
    ORDER BY v.id_product_attribute)
  FROM shop_product_attribute v WHERE v.id_product = pr.product_id
), [])"""


FEED_EXTENDED_SQL = f"""
SELECT pr.product_id, pr.ean13, pr.price, pr.product_reference, pr.available_stock, pr.brand, pr.active,
       pr.description, pr.wholesale_price, pr.title, pr.productlangrewrite, pr.deeplink, pr.imagelink,
       {_DISCOUNTS_OF_PRODUCT} AS discounts,
       {_variants_of_product(True)} AS variants
FROM ({PRODUCT_ROWS_SQL}) pr
"""

FEED_BASIC_SQL = f"""
SELECT pr.product_id, pr.ean13, pr.price, pr.product_reference, pr.available_stock, pr.brand, pr.active,
       pr.description, pr.title, pr.productlangrewrite, pr.deeplink, pr.imagelink,
       {_variants_of_product(False)} AS variants
FROM ({PRODUCT_ROWS_SQL}) pr
"""

PRODUCT_CHILD_COUNTS_SQL = f"""
SELECT product_id,
       CAST(len(discounts) AS INTEGER) AS n_discounts,
       CAST(len(variants) AS INTEGER) AS n_variants,
       CAST(coalesce(list_sum(list_transform(variants, lambda v: len(v.images))), 0) AS INTEGER) AS n_variant_images,
       CAST(coalesce(list_sum(list_transform(variants, lambda v: len(v.supplier_prices))), 0) AS INTEGER) AS n_supplier_prices
FROM ({FEED_EXTENDED_SQL}) f
"""

FEED_COUNTS_SQL = f"""
WITH f AS ({FEED_EXTENDED_SQL}),
vv AS (SELECT unnest(variants) AS v FROM f)
SELECT (SELECT count(*) FROM f) AS products,
       (SELECT count(*) FROM f WHERE len(variants) = 0) AS products_without_variants,
       (SELECT count(*) FROM f WHERE len(discounts) = 0) AS products_without_discounts,
       (SELECT coalesce(sum(len(discounts)), 0) FROM f)::BIGINT AS discounts,
       (SELECT count(*) FROM vv) AS variants,
       (SELECT count(*) FROM vv WHERE v.name IS NULL) AS variants_without_name,
       (SELECT count(*) FROM vv WHERE len(v.images) = 0) AS variants_without_images,
       (SELECT count(*) FROM vv WHERE len(v.supplier_prices) = 0) AS variants_without_supplier_prices,
       (SELECT coalesce(sum(len(v.images)), 0) FROM vv)::BIGINT AS variant_images,
       (SELECT coalesce(sum(len(v.supplier_prices)), 0) FROM vv)::BIGINT AS supplier_prices
"""

NEST_DISCOUNTS_SQL = f"SELECT product_id, discounts FROM ({FEED_EXTENDED_SQL}) f"

NEST_VARIANTS_SQL = f"SELECT product_id, variants FROM ({FEED_EXTENDED_SQL}) f"

# The example request of the one-product download asks for product 1.
FEED_ONE_PRODUCT_SQL = f"SELECT * FROM ({FEED_EXTENDED_SQL}) f WHERE product_id = 1"

FEED_ONE_PRODUCT_BASIC_SQL = f"SELECT * FROM ({FEED_BASIC_SQL}) f WHERE product_id = 1"
