"""Reference SQL (DuckDB) of the extract checks."""

# RE2 form of the characters XML 1.0 forbids.
XML_FORBIDDEN_RE2 = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

_ORPHAN_CHECKS = [
    ("product_unknown_manufacturer", "shop_product t",
     "t.id_manufacturer IS NOT NULL AND t.id_manufacturer <> 0 AND NOT EXISTS "
     "(SELECT 1 FROM shop_manufacturer m WHERE m.id_manufacturer = t.id_manufacturer)"),
    ("product_unknown_category", "shop_product t",
     "NOT EXISTS (SELECT 1 FROM shop_category_lang c WHERE c.id_category = t.id_category_default)"),
    ("product_lang_unknown_product", "shop_product_lang t",
     "NOT EXISTS (SELECT 1 FROM shop_product p WHERE p.id_product = t.id_product)"),
    ("stock_unknown_product", "shop_stock_available t",
     "NOT EXISTS (SELECT 1 FROM shop_product p WHERE p.id_product = t.id_product)"),
    ("stock_unknown_variant", "shop_stock_available t",
     "(t.id_product_attribute IS NULL OR t.id_product_attribute <> 0) AND NOT EXISTS "
     "(SELECT 1 FROM shop_product_attribute v WHERE v.id_product_attribute = t.id_product_attribute)"),
    ("image_unknown_product", "shop_image t",
     "NOT EXISTS (SELECT 1 FROM shop_product p WHERE p.id_product = t.id_product)"),
    ("variant_unknown_product", "shop_product_attribute t",
     "NOT EXISTS (SELECT 1 FROM shop_product p WHERE p.id_product = t.id_product)"),
    ("combination_unknown_variant", "shop_product_attribute_combination t",
     "NOT EXISTS (SELECT 1 FROM shop_product_attribute v WHERE v.id_product_attribute = t.id_product_attribute)"),
    ("combination_unknown_attribute", "shop_product_attribute_combination t",
     "NOT EXISTS (SELECT 1 FROM shop_attribute_lang a WHERE a.id_attribute = t.id_attribute)"),
    ("variant_image_unknown_image", "(SELECT unnest(image_ids) AS id_image FROM shop_product_attribute) t",
     "NOT EXISTS (SELECT 1 FROM shop_image i WHERE i.id_image = t.id_image)"),
    ("discount_unknown_product", "shop_specific_price t",
     "(t.id_product IS NULL OR t.id_product <> 0) AND NOT EXISTS "
     "(SELECT 1 FROM shop_product p WHERE p.id_product = t.id_product)"),
    ("discount_unknown_variant", "shop_specific_price t",
     "(t.id_product_attribute IS NULL OR t.id_product_attribute <> 0) AND NOT EXISTS "
     "(SELECT 1 FROM shop_product_attribute v WHERE v.id_product_attribute = t.id_product_attribute)"),
    ("supplier_price_unknown_supplier", "shop_product_supplier t",
     "NOT EXISTS (SELECT 1 FROM shop_supplier s WHERE s.id_supplier = t.id_supplier)"),
    ("supplier_price_unknown_variant", "shop_product_supplier t",
     "(t.id_product_attribute IS NULL OR t.id_product_attribute <> 0) AND NOT EXISTS "
     "(SELECT 1 FROM shop_product_attribute v WHERE v.id_product_attribute = t.id_product_attribute)"),
]

ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", count(*) AS rows FROM {source} WHERE {cond}"
    for name, source, cond in _ORPHAN_CHECKS
)

REPEATED_BRIDGE_PAIRS_SQL = """
SELECT id_product_attribute, id_attribute, count(*) AS copies
FROM shop_product_attribute_combination
GROUP BY id_product_attribute, id_attribute HAVING count(*) > 1
"""

_CHECKED_COLUMNS = [
    ("shop_product", "ean13"), ("shop_product", "reference"),
    ("shop_product_lang", "name"), ("shop_product_lang", "link_rewrite"), ("shop_product_lang", "description"),
    ("shop_category_lang", "link_rewrite"), ("shop_manufacturer", "name"), ("shop_product_attribute", "reference"),
    ("shop_attribute_lang", "name"), ("shop_specific_price", "reduction_type"), ("shop_specific_price", "from"),
    ("shop_specific_price", "to"), ("shop_product_supplier", "product_supplier_reference"), ("shop_supplier", "name"),
]

XML_FORBIDDEN_CHARACTERS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE regexp_matches(\"{c}\", '{XML_FORBIDDEN_RE2}')) AS rows FROM {t}"
    for t, c in _CHECKED_COLUMNS
) + "\n) WHERE rows > 0"

XML_CLEAN_PRODUCT_TEXT_SQL = f"""
SELECT id_product, id_lang,
       regexp_replace(name, '{XML_FORBIDDEN_RE2}', '', 'g') AS name,
       regexp_replace(link_rewrite, '{XML_FORBIDDEN_RE2}', '', 'g') AS link_rewrite,
       regexp_replace(description, '{XML_FORBIDDEN_RE2}', '', 'g') AS description
FROM shop_product_lang
"""
