"""Loading the catalog tables into typed DataFrames.

``load_catalog`` reads every table the feeds need, checks that the columns
they read are present, drops columns the feeds never look at and casts the
rest to the declared types of :mod:`feedsmith.sources.schema`.  Nothing is
read eagerly apart from file footers: each table stays a lazy scan, so later
filters and projections reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedsmith.sources.schema import BASE_NAMES, DATABASE_TABLES, TABLES, Table

DEFAULT_PREFIX = "shop_"


class CatalogError(ValueError):
    """A catalog table or a column that the feeds read is missing."""


class Catalog:
    """The catalog tables of one shop, by base name (``product``, ``image``, ...).

    Tables given by a ``loader`` are read on first use, so a job reads only the
    tables it needs.  ``memo`` keeps values derived from the tables once per
    loaded catalog (such as the size checks of dimension tables), so one plan
    does not repeat them.
    """

    def __init__(
        self,
        tables: dict[str, DataFrame] | None = None,
        extended: bool = True,
        loader: Callable[[str], DataFrame] | None = None,
        names: Iterable[str] = (),
    ):
        self.tables = dict(tables or {})
        self.extended = extended
        self._loader = loader
        self._names = [n for n in names if n not in self.tables]
        self._memo: dict[str, object] = {}

    def memo(self, key: str, make: Callable[[], object]):
        """The value stored under ``key``, made by ``make()`` the first time."""
        if key not in self._memo:
            self._memo[key] = make()
        return self._memo[key]

    def names(self) -> list[str]:
        """Base names of all tables of this catalog, loaded or not."""
        return list(self.tables) + [n for n in self._names if n not in self.tables]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("tables", "extended"):
            raise AttributeError(name)
        if name in self:
            return self[name]
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self._loader is None or name not in self._names:
                raise CatalogError(f"catalog table {name!r} is not loaded")
            self.tables[name] = self._loader(name)
        return self.tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self.tables or (self._loader is not None and name in self._names)

    def load_all(self) -> Catalog:
        """Read every table now, so that a missing table or column fails here."""
        for name in self.names():
            self[name]
        return self

    def replace(self, **tables: DataFrame) -> Catalog:
        """A copy of this catalog with some tables swapped for other DataFrames."""
        merged = dict(self.tables)
        merged.update(tables)
        return Catalog(merged, self.extended, self._loader, self._names)


def conform(
    df: DataFrame, table: Table, extended: bool = True, source: str = "", not_needed: Collection[str] = ()
) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` with their declared types.

    Extra columns are ignored.  A missing required column raises
    :class:`CatalogError`; a missing optional one, or one in ``not_needed``,
    becomes a typed NULL.
    """
    present = {c.lower(): c for c in df.columns}
    required = set(table.required_columns(extended)) - set(not_needed)
    missing = [c.name for c in table.columns if c.name in required and c.name.lower() not in present]
    if missing:
        where = f" in {source}" if source else ""
        raise CatalogError(f"table {table.name!r}{where} lacks column(s) {', '.join(missing)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(present.get(c.name.lower()) == c.name and types[c.name] == c.dtype for c in table.columns):
        return df.select(*[f"`{c.name}`" for c in table.columns])
    cols = []
    for c in table.columns:
        if c.name.lower() in present:
            source = present[c.name.lower()]
            col = F.col(f"`{source}`")
            cols.append((col if types[source] == c.dtype else col.cast(c.dtype)).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def table_names(extended: bool = True) -> list[str]:
    """Base names of the tables a feed reads: all twelve, or nine for the basic feed."""
    return [n for n in BASE_NAMES if extended or not TABLES[n].extended_only]


def _declared(name: str) -> Table:
    return TABLES[name] if name in TABLES else DATABASE_TABLES[name]


def load_tables(
    read: Callable[[str], DataFrame],
    names: Iterable[str],
    extended: bool = True,
    describe: Callable[[str], str] = str,
) -> Catalog:
    """A :class:`Catalog` whose tables come from a reader mapping a base name to a raw DataFrame.

    Tables are read and checked on first use.  Variants need no ``image_ids`` when
    ``names`` has the table that links them to their images.
    """
    names = list(names)
    not_needed = {"product_attribute": ("image_ids",)} if "product_attribute_image" in names else {}

    def load(name: str) -> DataFrame:
        try:
            raw = read(name)
        except AnalysisException as err:
            raise CatalogError(f"catalog table {describe(name)} cannot be read: {err}") from err
        return conform(raw, _declared(name), extended, describe(name), not_needed.get(name, ()))

    return Catalog({}, extended, load, names)


def load_catalog(
    spark: SparkSession,
    location: str | None,
    prefix: str = DEFAULT_PREFIX,
    fmt: str = "parquet",
    extended: bool = True,
    suffix: str | None = None,
) -> Catalog:
    """The catalog tables ``prefix || base name`` with their declared types, read on first use.

    ``fmt`` is a file format Spark reads (``parquet``, ``orc``, ...), in which case
    ``location`` is the folder holding one dataset per table named
    ``prefix || base name || suffix`` (``suffix`` defaults to ``.parquet`` for
    Parquet), or ``"table"`` for tables of the session catalog, with
    ``location`` as an optional database name.  For a relational database use
    :func:`feedsmith.sources.jdbc.load_catalog_jdbc`.

    The table that links variants to images and the language table are used when
    they are there, as in a copy of the shop's database.  The basic feed (``extended=False``) needs neither ``wholesale_price`` nor the
    discount and supplier tables, so those are not read.  Call
    :meth:`Catalog.load_all` to check every table at once.
    """
    return _reader(spark, location, prefix, fmt, suffix, extended, table_names(extended))


def _reader(spark, location, prefix, fmt, suffix, extended, names) -> Catalog:
    if fmt == "table":
        def read(name: str) -> DataFrame:
            qualified = f"{location}.{prefix}{name}" if location else f"{prefix}{name}"
            return spark.table(qualified)

        def describe(name: str) -> str:
            return f"{location}.{prefix}{name}" if location else f"{prefix}{name}"

        def there(name: str) -> bool:
            return spark.catalog.tableExists(describe(name))
    else:
        ext = suffix if suffix is not None else (".parquet" if fmt == "parquet" else "")
        base = (location or ".").rstrip("/")

        def describe(name: str) -> str:
            return f"{base}/{prefix}{name}{ext}"

        def there(name: str) -> bool:
            return _modification_time(spark, describe(name)) is not None

        def read(name: str) -> DataFrame:
            path = describe(name)
            schema = _file_schema(spark, fmt, path)
            wanted = {c.name.lower() for c in _declared(name).columns}
            fields = [f for f in schema.fields if f.name.lower() in wanted]
            if not fields:
                return spark.read.format(fmt).schema(schema).load(path)
            return spark.read.format(fmt).schema(T.StructType(fields)).load(path)

    return load_tables(read, [*names, *(n for n in DATABASE_TABLES if n not in names and there(n))], extended, describe)


# Schemas of the files read in this process, by (format, path, modification
# time): the footers of an unchanged dataset are read once per session.
_SCHEMAS: dict[tuple[str, str, int], T.StructType] = {}


def _modification_time(spark: SparkSession, path: str) -> int | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    return int(fs.getFileStatus(p).getModificationTime())


def _file_schema(spark: SparkSession, fmt: str, path: str) -> T.StructType:
    modified = _modification_time(spark, path)
    if modified is None:
        raise CatalogError(f"catalog table {path} does not exist")
    key = (fmt, path, modified)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.format(fmt).load(path).schema
    return _SCHEMAS[key]


def table_row_counts(catalog: Catalog) -> DataFrame:
    """One row per loaded table: ``table_name`` (base name) and ``rows``, its row count.

    Each count is a global aggregate over a scan with no columns, which Parquet
    answers from its footers; the twelve counts run as one job.
    """
    parts = [
        catalog[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows")
        )
        for name in catalog.names()
    ]
    return reduce(DataFrame.unionByName, parts)
