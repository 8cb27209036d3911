"""Reading the catalog from the shop's relational database, and copying it to files.

The shop keeps its catalog in a relational database.  Jobs should not run
against the live database: :func:`extract_catalog` copies the tables once, in
parallel partitioned JDBC reads, to one Parquet dataset per table, and the
feed jobs read those files with :func:`feedsmith.sources.load_catalog`.

Two details of shop databases are handled here:

* ``from`` and ``to`` of the discount table are DATETIME columns that hold
  ``0000-00-00 00:00:00`` for "unbounded".  JDBC drivers refuse or rewrite such
  values, so they are cast to text inside the database and copied as text.
* Large tables are read in ``num_partitions`` ranges of a numeric key whose
  bounds are asked from the database first, so no single task reads a whole
  table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.sources.catalog import (
    DEFAULT_PREFIX,
    Catalog,
    load_tables,
    table_names,
)
from feedsmith.sources.schema import DATABASE_TABLES

# The numeric column each table is split on for parallel reads.
PARTITION_COLUMNS: dict[str, str] = {
    "product": "id_product",
    "product_lang": "id_product",
    "stock_available": "id_product",
    "manufacturer": "id_manufacturer",
    "category_lang": "id_category",
    "image": "id_image",
    "product_attribute": "id_product_attribute",
    "product_attribute_combination": "id_product_attribute",
    "attribute_lang": "id_attribute",
    "specific_price": "id_specific_price",
    "product_supplier": "id_product_supplier",
    "supplier": "id_supplier",
    "product_attribute_image": "id_product_attribute",
    "lang": "id_lang",
}

# Columns copied as text because the database may hold values (zero dates)
# that a JDBC driver cannot turn into timestamps.
TEXT_COLUMNS: dict[str, tuple[str, ...]] = {"specific_price": ("from", "to")}


def database_table_names(extended: bool = True) -> list[str]:
    """Base names of the tables to read from a shop's database: the catalog tables, image links and languages."""
    return [*table_names(extended), *DATABASE_TABLES]


_AS_TEXT = "_as_text"
DEFAULT_PARTITIONS = 32


def _table_query(base: str, qualified: str, quote: str, text_type: str) -> str:
    """All columns, and next to those of ``TEXT_COLUMNS`` their values as text."""
    columns = (f"CAST({quote}{c}{quote} AS {text_type}) AS {quote}{c}{_AS_TEXT}{quote}" for c in TEXT_COLUMNS.get(base, ()))
    return f"SELECT {', '.join(['src.*', *columns])} FROM {qualified} src"


def _with_text_columns(df: DataFrame, base: str) -> DataFrame:
    """The texts in the place of their columns, which the database is then not asked for."""
    texts = TEXT_COLUMNS.get(base, ())
    columns = [F.col(f"{c}{_AS_TEXT}").alias(c) if c in texts else F.col(c) for c in df.columns if not c.endswith(_AS_TEXT)]
    return df.select(*columns) if texts else df


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    base: str,
    prefix: str = DEFAULT_PREFIX,
    options: Mapping[str, str] | None = None,
    num_partitions: int = DEFAULT_PARTITIONS,
    quote: str = "`",
    text_type: str = "CHAR",
) -> DataFrame:
    """Read one catalog table ``prefix || base`` over JDBC, as stored.

    With ``num_partitions > 1`` the table is read in that many key ranges of its
    partition column; the bounds come from one ``min``/``max`` query.
    """
    opts = dict(options or {})
    qualified = f"{prefix}{base}"
    query = _table_query(base, qualified, quote, text_type)
    column = PARTITION_COLUMNS.get(base)

    def read(**more: str) -> DataFrame:
        return spark.read.format("jdbc").options(url=url, **opts, **more).load()

    if num_partitions > 1 and column:
        key = f"{quote}{column}{quote}"
        lo, hi = read(query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {qualified}").first()
        if lo is not None and hi > lo:
            ranges = {
                "partitionColumn": column,
                "lowerBound": str(int(lo)),
                "upperBound": str(int(hi) + 1),
                "numPartitions": str(num_partitions),
            }
            return _with_text_columns(read(dbtable=f"({query}) src", **ranges), base)
    return _with_text_columns(read(dbtable=f"({query}) src"), base)


def load_catalog_jdbc(
    spark: SparkSession,
    url: str,
    prefix: str = DEFAULT_PREFIX,
    options: Mapping[str, str] | None = None,
    extended: bool = True,
    num_partitions: int = DEFAULT_PARTITIONS,
    quote: str = "`",
    text_type: str = "CHAR",
) -> Catalog:
    """Read the catalog tables straight from the database, typed as in the file case."""

    def read(name: str) -> DataFrame:
        return read_table_jdbc(spark, url, name, prefix, options, num_partitions, quote, text_type)

    return load_tables(read, database_table_names(extended), extended, lambda n: f"{prefix}{n}")


def copy_tables(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    out_dir: str,
    prefix: str = DEFAULT_PREFIX,
    names: Iterable[str] | None = None,
) -> DataFrame:
    """Copy the named tables (by default the twelve of the feeds), as ``read(base name)`` returns them, to ``out_dir``.

    Each table becomes the Parquet dataset ``out_dir/prefix||base.parquet``,
    written with Spark's commit protocol into a folder that must not exist yet,
    so a copy is either complete or absent.  Every column is copied unchanged.
    Returns one row per table: ``table_name`` (base name) and ``rows``, the
    number of rows in the written copy.
    """
    base_dir = out_dir.rstrip("/")
    counts = []
    for base in names or table_names(True):
        target = f"{base_dir}/{prefix}{base}.parquet"
        read(base).write.mode("errorifexists").parquet(target)
        counts.append(
            spark.read.parquet(target)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(base).alias("table_name"), F.col("rows").cast("bigint"))
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def extract_catalog(
    spark: SparkSession,
    url: str,
    out_dir: str,
    prefix: str = DEFAULT_PREFIX,
    options: Mapping[str, str] | None = None,
    num_partitions: int = DEFAULT_PARTITIONS,
    quote: str = "`",
    text_type: str = "CHAR",
) -> DataFrame:
    """Copy the catalog tables, image links and languages from the shop's database to Parquet, as they are.

    Tables are read in ``num_partitions`` key ranges each; decimals keep their
    scale, text its bytes, and zero dates are copied as text.  See
    :func:`copy_tables` for the output.
    """

    def read(base: str) -> DataFrame:
        return read_table_jdbc(spark, url, base, prefix, options, num_partitions, quote, text_type)

    return copy_tables(spark, read, out_dir, prefix, database_table_names())
