"""Reference SQL (DuckDB) of the product queries, used to test the Spark plans.

The SQL follows the straightforward shape: the unreduced join of the six
product tables, then one pick per product with ordered aggregates, so it
checks the reduce-before-join plans rather than repeating them.  Tables are
views named ``shop_<base name>``.
"""

# The six-table inner join of a product with its stock, brand, texts,
# default-category texts and images, before any row is picked.
PRODUCT_JOIN_SQL = """
SELECT p.id_product, p.ean13, p.price, p.reference, p.active, p.wholesale_price,
       s.id_product_attribute AS s_attr, s.quantity AS s_qty,
       m.name AS m_name,
       pl.id_lang AS pl_lang, pl.name AS pl_name, pl.link_rewrite AS pl_slug, pl.description AS pl_desc,
       cl.id_lang AS cl_lang, cl.link_rewrite AS cl_slug,
       i.id_image AS i_id
FROM shop_product p
JOIN shop_stock_available s ON s.id_product = p.id_product
JOIN shop_manufacturer m ON m.id_manufacturer = p.id_manufacturer
JOIN shop_product_lang pl ON pl.id_product = p.id_product
JOIN shop_category_lang cl ON cl.id_category = p.id_category_default
JOIN shop_image i ON i.id_product = p.id_product
"""

# Exported products: one row each, fields picked from the joined rows.
PRODUCT_ROWS_SQL = f"""
WITH j AS ({PRODUCT_JOIN_SQL}),
g AS (
  SELECT id_product,
         first(ean13) AS ean13, first(price) AS price, first(reference) AS reference,
         first(active) AS active, first(wholesale_price) AS wholesale_price, first(m_name) AS brand,
         first(s_qty ORDER BY s_attr ASC NULLS LAST, s_qty DESC NULLS LAST) AS available_stock,
         first(struct_pack(n := pl_name, s := pl_slug, d := pl_desc)
               ORDER BY pl_lang ASC NULLS LAST, pl_slug ASC NULLS LAST, pl_name ASC NULLS LAST, pl_desc ASC NULLS LAST) AS txt,
         first(cl_slug ORDER BY cl_lang ASC NULLS LAST, cl_slug ASC NULLS LAST) AS category_slug,
         min(i_id) AS id_image
  FROM j GROUP BY id_product
)
SELECT id_product AS product_id, ean13, price, reference AS product_reference,
       available_stock, brand, active, txt.d AS description, wholesale_price,
       txt.n AS title, txt.s AS productlangrewrite,
       '/' || category_slug || '/' || txt.s AS deeplink,
       '/' || CAST(id_image AS VARCHAR) || '-large_default/' || txt.s || '.jpg' AS imagelink
FROM g
"""

PRODUCT_LINKS_SQL = f"""
SELECT product_id, deeplink, imagelink FROM ({PRODUCT_ROWS_SQL}) pr
"""

PRODUCT_STOCK_PICK_SQL = """
SELECT id_product AS product_id,
       first(quantity ORDER BY id_product_attribute ASC NULLS LAST, quantity DESC NULLS LAST) AS available_stock
FROM shop_stock_available GROUP BY id_product
"""

PRODUCT_TEXT_PICK_SQL = """
SELECT product_id, t.l AS id_lang, t.n AS title, t.s AS productlangrewrite, t.d AS description
FROM (
  SELECT id_product AS product_id,
         first(struct_pack(l := id_lang, n := name, s := link_rewrite, d := description)
               ORDER BY id_lang ASC NULLS LAST, link_rewrite ASC NULLS LAST, name ASC NULLS LAST,
                        description ASC NULLS LAST) AS t
  FROM shop_product_lang GROUP BY id_product
)
"""

PRODUCT_BRAND_SQL = """
SELECT p.id_product AS product_id, m.name AS brand
FROM shop_product p JOIN shop_manufacturer m ON m.id_manufacturer = p.id_manufacturer
"""

PRODUCT_CATEGORY_SLUG_SQL = """
SELECT p.id_product AS product_id,
       first(c.link_rewrite ORDER BY c.id_lang ASC NULLS LAST, c.link_rewrite ASC NULLS LAST) AS category_slug
FROM shop_product p JOIN shop_category_lang c ON c.id_category = p.id_category_default
GROUP BY p.id_product
"""

PRODUCT_COVER_IMAGE_SQL = """
SELECT id_product AS product_id, min(id_image) AS id_image FROM shop_image GROUP BY id_product
"""

PRODUCT_JOIN_DISTINCT_SQL = f"""
SELECT DISTINCT id_product AS product_id, ean13, price, reference AS product_reference,
       s_qty AS available_stock, m_name AS brand, active, pl_desc AS description, wholesale_price,
       pl_name AS title, pl_slug AS productlangrewrite,
       '/' || cl_slug || '/' || pl_slug AS deeplink,
       '/' || CAST(i_id AS VARCHAR) || '-large_default/' || pl_slug || '.jpg' AS imagelink
FROM ({PRODUCT_JOIN_SQL}) j
"""

PRODUCT_ROWS_BY_LANGUAGE_SQL = f"""
WITH j AS ({PRODUCT_JOIN_SQL}),
g AS (
  SELECT id_product, pl_lang AS id_lang,
         first(ean13) AS ean13, first(price) AS price, first(reference) AS reference,
         first(active) AS active, first(wholesale_price) AS wholesale_price, first(m_name) AS brand,
         first(s_qty ORDER BY s_attr ASC NULLS LAST, s_qty DESC NULLS LAST) AS available_stock,
         first(struct_pack(n := pl_name, s := pl_slug, d := pl_desc)
               ORDER BY pl_slug ASC NULLS LAST, pl_name ASC NULLS LAST, pl_desc ASC NULLS LAST) AS txt,
         first(cl_slug ORDER BY cl_slug ASC NULLS LAST) AS category_slug,
         min(i_id) AS id_image
  FROM j WHERE cl_lang = pl_lang GROUP BY id_product, pl_lang
)
SELECT id_product AS product_id, ean13, price, reference AS product_reference,
       available_stock, brand, active, txt.d AS description, wholesale_price,
       txt.n AS title, txt.s AS productlangrewrite,
       '/' || category_slug || '/' || txt.s AS deeplink,
       '/' || CAST(id_image AS VARCHAR) || '-large_default/' || txt.s || '.jpg' AS imagelink,
       id_lang
FROM g
"""

DROPPED_PRODUCTS_REPORT_SQL = """
SELECT * FROM (
  SELECT p.id_product AS product_id, p.active,
         NOT EXISTS (SELECT 1 FROM shop_stock_available s WHERE s.id_product = p.id_product) AS no_stock,
         NOT EXISTS (SELECT 1 FROM shop_manufacturer m WHERE m.id_manufacturer = p.id_manufacturer) AS no_brand,
         NOT EXISTS (SELECT 1 FROM shop_product_lang pl WHERE pl.id_product = p.id_product) AS no_text,
         NOT EXISTS (SELECT 1 FROM shop_category_lang c WHERE c.id_category = p.id_category_default) AS no_category_text,
         NOT EXISTS (SELECT 1 FROM shop_image i WHERE i.id_product = p.id_product) AS no_image
  FROM shop_product p
) WHERE no_stock OR no_brand OR no_text OR no_category_text OR no_image
"""
