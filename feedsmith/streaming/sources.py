"""Catalog tables read as streams of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsmith.sources.catalog import conform
from feedsmith.sources.schema import TABLES


def read_table_stream(
    spark: SparkSession,
    folder: str,
    base: str,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A catalog table as a stream of the files arriving in ``folder``, typed as in batch.

    ``file_glob`` picks the table when the folder holds several; each match may
    be a file or a folder of part files.
    """
    reader = spark.readStream.format(fmt).schema(TABLES[base].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.load(f"{folder}/{file_glob}" if file_glob else folder), TABLES[base], source=folder)
