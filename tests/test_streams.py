"""The streaming jobs equal their batch forms and resume after a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from feedsmith import jobs
from feedsmith.plans import products, variants
from feedsmith.sources.catalog import load_catalog

from tests.helpers import data_dir


def _split(src: str, dst: str, name: str) -> tuple[str, str]:
    table = pq.read_table(os.path.join(src, f"shop_{name}.parquet"))
    half = table.num_rows // 2
    first, second = os.path.join(dst, f"shop_{name}.part1.parquet"), os.path.join(dst, f"shop_{name}.part2.parquet")
    pq.write_table(table.slice(0, half), first)
    # The second file repeats the first rows, as a source that delivers a row twice would.
    pq.write_table(table.slice(half - 10 if half >= 10 else 0), second)
    return first, second


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_stock_stream_resumes_and_equals_batch(spark, scratch):
    src = data_dir("odd")
    incoming = os.path.join(scratch, "in")
    os.makedirs(incoming)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    first, second = _split(src, staged, "stock_available")
    work = os.path.join(scratch, "work")
    os.rename(first, os.path.join(incoming, os.path.basename(first)))
    jobs.stream_stock_pick(spark, incoming, work_dir=work)
    os.rename(second, os.path.join(incoming, os.path.basename(second)))
    resumed = jobs.stream_stock_pick(spark, incoming, work_dir=work)
    batch = products.product_stock_pick(load_catalog(spark, src))
    assert _rows(resumed, 0) == _rows(batch, 0)


def test_name_stream_resumes_and_equals_batch(spark, scratch):
    src = data_dir("odd")
    incoming = os.path.join(scratch, "in")
    os.makedirs(incoming)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    first, second = _split(src, staged, "product_attribute_combination")
    for name in ("attribute_lang",):
        pq.write_table(pq.read_table(os.path.join(src, f"shop_{name}.parquet")), os.path.join(incoming, f"shop_{name}.parquet"))
    work = os.path.join(scratch, "work")
    os.rename(first, os.path.join(incoming, os.path.basename(first)))
    jobs.stream_variant_names(spark, incoming, work_dir=work)
    os.rename(second, os.path.join(incoming, os.path.basename(second)))
    resumed = jobs.stream_variant_names(spark, incoming, work_dir=work)
    cat = load_catalog(spark, src)
    seen = cat.product_attribute_combination.select("id_product_attribute").distinct()
    batch = seen.join(variants.names_per_variant(cat), "id_product_attribute", "left")
    assert _rows(resumed, 0) == _rows(batch, 0)
