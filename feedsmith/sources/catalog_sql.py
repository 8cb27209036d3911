"""Reference SQL (DuckDB) of the catalog scan: the row count of each table."""

from feedsmith.sources.schema import BASE_NAMES

CATALOG_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM shop_{name}" for name in BASE_NAMES
)
