"""Sources: catalog tables from files, session tables or a relational database."""

from feedsmith.sources.catalog import (
    DEFAULT_PREFIX,
    Catalog,
    CatalogError,
    conform,
    load_catalog,
    table_names,
    table_row_counts,
)
from feedsmith.sources.schema import FEED_LANGUAGE, LANGUAGE_IDS, TABLES

__all__ = [
    "DEFAULT_PREFIX",
    "FEED_LANGUAGE",
    "LANGUAGE_IDS",
    "TABLES",
    "Catalog",
    "CatalogError",
    "conform",
    "load_catalog",
    "table_names",
    "table_row_counts",
]
