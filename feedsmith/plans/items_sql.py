"""Reference SQL (DuckDB) of the item feed, its checks, sale prices and margins."""

from feedsmith.plans.products_sql import PRODUCT_ROWS_SQL
from feedsmith.plans.variants_sql import VARIANT_IMAGES_SQL, VARIANT_NAMES_SQL, VARIANT_ROWS_SQL

VARIANT_STOCK_PICK_SQL = """
SELECT v.id_product_attribute,
       (SELECT max(s.quantity) FROM shop_stock_available s
        WHERE s.id_product_attribute = v.id_product_attribute AND s.id_product_attribute <> 0) AS available_stock
FROM shop_product_attribute v
"""

ITEM_FEED_SQL = f"""
WITH pr AS ({PRODUCT_ROWS_SQL}), vr AS ({VARIANT_ROWS_SQL}),
vn AS ({VARIANT_NAMES_SQL}), vs AS ({VARIANT_STOCK_PICK_SQL}),
vi AS (SELECT * FROM ({VARIANT_IMAGES_SQL}) WHERE position = 1)
SELECT pr.product_id, vr.id_product_attribute, pr.ean13, pr.product_reference, vr.reference AS variant_reference,
       pr.brand, pr.active, pr.title, vn.name AS variant_name, pr.description, pr.price + vr.price AS price,
       vs.available_stock, pr.deeplink, coalesce(vi.imagelink, pr.imagelink) AS imagelink
FROM vr JOIN pr ON pr.product_id = vr.product_id
LEFT JOIN vn ON vn.id_product_attribute = vr.id_product_attribute
LEFT JOIN vs ON vs.id_product_attribute = vr.id_product_attribute
LEFT JOIN vi ON vi.id_product_attribute = vr.id_product_attribute
UNION ALL
SELECT product_id, 0, ean13, product_reference, NULL, brand, active, title, NULL, description, price,
       available_stock, deeplink, imagelink
FROM pr WHERE product_id NOT IN (SELECT product_id FROM vr)
"""

# Each check of the item feed as a condition on one item ``i``.
_PROBLEMS = {
    "no_barcode": "i.ean13 IS NULL OR i.ean13 IN ('', '0')",
    "bad_barcode": "i.ean13 NOT IN ('', '0') AND NOT i.good",
    "shared_barcode": "i.good AND EXISTS (SELECT 1 FROM items o WHERE o.ean13 = i.ean13 AND o.product_id <> i.product_id)",
    "no_title": "i.title IS NULL OR trim(i.title, ' ' || chr(9) || chr(10) || chr(13)) = ''",
    "no_price": "i.price <= 0",
    "no_link": "i.deeplink IS NULL",
    "no_image": "i.imagelink IS NULL",
    "same_name": """i.id_product_attribute <> 0 AND EXISTS (
        SELECT 1 FROM items o WHERE o.product_id = i.product_id AND o.id_product_attribute <> i.id_product_attribute
        AND o.variant_name IS NOT DISTINCT FROM i.variant_name)""",
}

_CHECK_SUM = "list_sum([CAST(substr(ean13, CAST(k AS INTEGER), 1) AS INTEGER) * (CASE WHEN k % 2 = 0 THEN 3 ELSE 1 END) FOR k IN range(1, 14)])"

ITEM_FEED_PROBLEMS_SQL = f"""
WITH items AS MATERIALIZED (
  SELECT *, CASE WHEN regexp_full_match(ean13, '[0-9]{{13}}') THEN {_CHECK_SUM} % 10 = 0 ELSE false END AS good
  FROM ({ITEM_FEED_SQL}) f
)
{" UNION ALL ".join(f"SELECT product_id, id_product_attribute, '{name}' AS problem FROM items i WHERE {wrong}" for name, wrong in _PROBLEMS.items())}
"""

# Discounts applied on 1 June 2026 in shop, shop group, currency, country and customer group 1.
ITEM_SALE_PRICES_SQL = f"""
WITH items AS (SELECT product_id, id_product_attribute, price FROM ({ITEM_FEED_SQL}) f),
results AS (
  SELECT i.product_id, i.id_product_attribute, d.id_specific_price, i.price,
         round(greatest(0, CASE d.reduction_type
             WHEN 'percentage' THEN CAST(CASE WHEN d.price < 0 THEN i.price ELSE d.price END AS DECIMAL(19,6)) * CAST(1 - d.reduction AS DECIMAL(19,6))
             WHEN 'amount' THEN (CASE WHEN d.price < 0 THEN i.price ELSE d.price END) - d.reduction
             ELSE CASE WHEN d.price < 0 THEN i.price ELSE d.price END END), 6) AS result
  FROM items i JOIN shop_specific_price d ON d.id_product = i.product_id AND d.id_product <> 0
  WHERE d.id_product_attribute IN (0, i.id_product_attribute)
    AND d.id_shop IN (0, 1) AND d.id_shop_group IN (0, 1) AND d.id_currency IN (0, 1) AND d.id_country IN (0, 1)
    AND d.id_group IN (0, 1) AND d.id_cart = 0 AND d.id_customer = 0 AND d.from_quantity <= 1
    AND (d."from" = '0000-00-00 00:00:00' OR try_cast(d."from" AS TIMESTAMP) <= TIMESTAMP '2026-06-01 00:00:00')
    AND (d."to" = '0000-00-00 00:00:00' OR try_cast(d."to" AS TIMESTAMP) >= TIMESTAMP '2026-06-01 00:00:00')
),
best AS (
  SELECT product_id, id_product_attribute, first(result ORDER BY result, id_specific_price) AS sale_price,
         first(id_specific_price ORDER BY result, id_specific_price) AS id_specific_price
  FROM results WHERE result < price GROUP BY ALL
)
SELECT i.product_id, i.id_product_attribute, i.price, CAST(b.sale_price AS DECIMAL(21,6)) AS sale_price, b.id_specific_price
FROM items i LEFT JOIN best b ON b.product_id = i.product_id AND b.id_product_attribute = i.id_product_attribute
"""

# Suppliers' prices in currency 1.
ITEM_MARGINS_SQL = f"""
WITH sold AS (SELECT product_id, id_product_attribute, coalesce(sale_price, price) AS sold_at FROM ({ITEM_SALE_PRICES_SQL}) s),
priced AS (
  SELECT i.*, (SELECT first(struct_pack(c := ps.product_supplier_price_te, s := ps.id_supplier)
                            ORDER BY ps.product_supplier_price_te, ps.id_supplier)
               FROM shop_product_supplier ps
               WHERE ps.id_currency = 1 AND ps.product_supplier_price_te > 0
                 AND ps.id_supplier IN (SELECT id_supplier FROM shop_supplier)
                 AND ps.id_product_attribute = i.id_product_attribute
                 AND (i.id_product_attribute <> 0 OR ps.id_product = i.product_id)) AS best
  FROM sold i
)
SELECT product_id, id_product_attribute, sold_at, best.c AS cost, best.s AS id_supplier, sold_at - best.c AS margin FROM priced
"""
