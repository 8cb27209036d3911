"""feedsmith: a nested product feed from an online shop's catalog tables, on Spark.

The catalog (products, texts, stock, brands, categories, images, variants,
attribute texts, discounts and supplier prices) is read as DataFrames,
reduced to one repeatable row per product, and nested into one row per
product with its discounts and variants, each variant with its name, images
and supplier prices.  The feed is returned as a DataFrame or written as XML.
"""
from feedsmith.sources.catalog import Catalog, CatalogError, load_catalog

__all__ = [
    "Catalog",
    "CatalogError",
    "load_catalog",
]
