"""Reference SQL (DuckDB) of the variant queries, used to test the Spark plans.

Variant names are written as the per-variant correlated subquery over the
attribute texts.  DuckDB's ICU sort key does not take a strength, so the
case- and accent-insensitive order is the root collation of the lower-cased,
accent-stripped name, with ties broken by the name itself (code point order).
"""

from feedsmith.plans.products_sql import PRODUCT_ROWS_SQL

# Name of one variant ``v`` in language ``{lang}``.
_NAME_OF_VARIANT = """(
  SELECT string_agg(al.name, ' - ' ORDER BY icu_sort_key(lower(strip_accents(al.name)), 'und'), al.name)
  FROM shop_attribute_lang al
  WHERE al.id_lang = {lang}
    AND al.id_attribute IN (SELECT c.id_attribute FROM shop_product_attribute_combination c
                            WHERE c.id_product_attribute = v.id_product_attribute)
)"""

VARIANT_NAMES_SQL = f"""
SELECT v.id_product_attribute, {_NAME_OF_VARIANT.format(lang=2)} AS name
FROM shop_product_attribute v
"""

VARIANT_NAMES_BY_LANGUAGE_SQL = f"""
SELECT v.id_product_attribute, l.id_lang, {_NAME_OF_VARIANT.format(lang='l.id_lang')} AS name
FROM shop_product_attribute v
CROSS JOIN (SELECT CAST(i AS BIGINT) AS id_lang FROM (VALUES (1), (2), (3), (4)) t(i)) l
"""

STREAM_VARIANT_NAMES_SQL = f"""
SELECT v.id_product_attribute, {_NAME_OF_VARIANT.format(lang=2)} AS name
FROM (SELECT DISTINCT id_product_attribute FROM shop_product_attribute_combination) v
"""

VARIANT_ATTRIBUTE_PAIRS_SQL = """
SELECT c.id_product_attribute, c.id_attribute,
       (SELECT al.name FROM shop_attribute_lang al WHERE al.id_attribute = c.id_attribute AND al.id_lang = 2) AS name
FROM (SELECT DISTINCT id_product_attribute, id_attribute FROM shop_product_attribute_combination) c
"""

VARIANT_ROWS_SQL = f"""
SELECT v.id_product AS product_id, v.id_product_attribute, v.reference, v.price, v.unit_price_impact, v.weight
FROM shop_product_attribute v
WHERE v.id_product IN (SELECT product_id FROM ({PRODUCT_ROWS_SQL}) pr)
"""

# Variants of exported products with their parent's slug and sorted image ids.
_EXPORTED_VARIANT_IMAGES = f"""
SELECT v.id_product_attribute, pr.productlangrewrite AS slug,
       list_sort(list_filter(coalesce(v.image_ids, []), lambda x: x IS NOT NULL)) AS ids
FROM shop_product_attribute v JOIN ({PRODUCT_ROWS_SQL}) pr ON pr.product_id = v.id_product
"""

VARIANT_IMAGES_SQL = f"""
SELECT id_product_attribute, CAST(pos AS INTEGER) AS position, ids[pos] AS id_image,
       '/' || CAST(ids[pos] AS VARCHAR) || '-large_default/' || coalesce(slug, '') || '.jpg' AS imagelink,
       '/img/p/' || CAST(ids[pos] AS VARCHAR) || '/' || CAST(ids[pos] AS VARCHAR) || '-large_default.jpg' AS imagelegacylink
FROM (SELECT *, unnest(generate_series(1, len(ids))) AS pos FROM ({_EXPORTED_VARIANT_IMAGES}) e)
"""

NEST_VARIANT_IMAGES_SQL = f"""
SELECT id_product_attribute,
       list_transform(ids, lambda x: struct_pack(
           id_image := x,
           imagelink := '/' || CAST(x AS VARCHAR) || '-large_default/' || coalesce(slug, '') || '.jpg',
           imagelegacylink := '/img/p/' || CAST(x AS VARCHAR) || '/' || CAST(x AS VARCHAR) || '-large_default.jpg'
       )) AS images
FROM ({_EXPORTED_VARIANT_IMAGES}) e
"""

VARIANT_IMAGES_OUTSIDE_PRODUCT_SQL = """
SELECT id_product_attribute, CAST(pos AS INTEGER) AS list_position, image_ids[pos] AS id_image,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shop_image i WHERE i.id_image = v.image_ids[pos])
            THEN 'unknown_image' ELSE 'other_product' END AS reason
FROM (SELECT id_product_attribute, id_product, image_ids,
             unnest(generate_series(1, len(image_ids))) AS pos
      FROM shop_product_attribute WHERE image_ids IS NOT NULL) v
WHERE image_ids[pos] IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_image i WHERE i.id_image = v.image_ids[pos] AND i.id_product = v.id_product)
"""
