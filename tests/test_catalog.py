"""Loading the catalog: declared types, the table prefix and clear errors for what is missing."""

from __future__ import annotations

import os
import shutil

import pytest

from feedsmith import jobs
from feedsmith.sources.catalog import load_catalog, table_names
from feedsmith.sources.schema import TABLES

from tests.helpers import data_dir


def test_declared_types_and_counts(spark):
    cat = load_catalog(spark, data_dir("sf0.001"))
    for name in table_names(True):
        assert [f.name for f in cat[name].schema.fields] == [c.name for c in TABLES[name].columns]
        assert [f.dataType for f in cat[name].schema.fields] == [c.dtype for c in TABLES[name].columns]
    counts = {r.table_name: r.rows for r in jobs.catalog_scan(spark, data_dir("sf0.001")).collect()}
    assert set(counts) == set(table_names(True)) and all(v > 0 for v in counts.values())


def _copy_tables(src: str, dst: str, prefix: str, names, drop_column=None):
    import pyarrow.parquet as pq

    os.makedirs(dst, exist_ok=True)
    for name in names:
        source = os.path.join(src, f"shop_{name}.parquet")
        target = os.path.join(dst, f"{prefix}{name}.parquet")
        if drop_column and drop_column[0] == name:
            table = pq.read_table(source)
            pq.write_table(table.drop([drop_column[1]]), target)
        else:
            shutil.copyfile(source, target)


def test_other_prefix_gives_the_same_counts(spark, scratch):
    _copy_tables(data_dir("sf0.001"), scratch, "tienda_", table_names(True))
    a = {r.table_name: r.rows for r in jobs.catalog_scan(spark, data_dir("sf0.001")).collect()}
    b = {r.table_name: r.rows for r in jobs.catalog_scan(spark, scratch, prefix="tienda_").collect()}
    assert a == b
