"""Reference SQL (DuckDB) of the discount and supplier price queries."""

from feedsmith.plans.products_sql import PRODUCT_ROWS_SQL

DISCOUNT_ROWS_SQL = f"""
SELECT sp.id_product AS product_id, sp.id_specific_price, sp.id_specific_price_rule, sp.id_cart, sp.id_shop,
       sp.id_shop_group, sp.id_currency, sp.id_country, sp.id_group, sp.id_customer, sp.id_product_attribute,
       sp.price, sp.from_quantity, sp.reduction, sp.reduction_tax, sp.reduction_type, sp."from", sp."to"
FROM shop_specific_price sp
WHERE sp.id_product <> 0 AND sp.id_product IN (SELECT product_id FROM ({PRODUCT_ROWS_SQL}) pr)
"""

VARIANT_SUPPLIER_PRICES_SQL = """
SELECT ps.id_product_supplier, ps.id_product_attribute, ps.product_supplier_price_te,
       ps.product_supplier_reference, s.name, s.id_supplier
FROM shop_product_supplier ps JOIN shop_supplier s ON s.id_supplier = ps.id_supplier
"""

# Supplier prices of one variant ``v``, as the feed lists them.
SUPPLIER_PRICES_OF_VARIANT = """coalesce((
  SELECT list(struct_pack(product_supplier_price_te := ps.product_supplier_price_te,
                          product_supplier_reference := ps.product_supplier_reference,
                          name := s.name, id_supplier := s.id_supplier)
              ORDER BY s.id_supplier ASC NULLS LAST, ps.product_supplier_price_te ASC NULLS LAST,
                       ps.product_supplier_reference ASC NULLS LAST)
  FROM shop_product_supplier ps JOIN shop_supplier s ON s.id_supplier = ps.id_supplier
  WHERE ps.id_product_attribute = v.id_product_attribute AND ps.id_product_attribute <> 0
), [])"""

NEST_SUPPLIER_PRICES_SQL = f"""
SELECT v.id_product_attribute, {SUPPLIER_PRICES_OF_VARIANT} AS supplier_prices
FROM shop_product_attribute v
"""
