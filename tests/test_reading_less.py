"""Jobs read only the tables and columns they need, in whichever way the tables are stored."""

import pytest
from pyspark.sql import DataFrameReader

from feedsmith import jobs
from feedsmith.sources.jdbc import read_table_jdbc

NEEDED = {
    "product_brand": "product manufacturer",
    "product_category_slug": "product category_lang",
    "variant_attribute_pairs": "product_attribute_combination attribute_lang",
    "variant_names": "product_attribute product_attribute_combination attribute_lang",
    "discount_rows": "product product_lang stock_available manufacturer category_lang image specific_price",
}


def link_tables(source, target, names):
    import os

    for name in names.split():
        os.symlink(f"{source}/shop_{name}.parquet", f"{target}/shop_{name}.parquet")


@pytest.mark.parametrize("job", NEEDED)
def test_jobs_run_with_only_their_own_tables(spark, test_data_dir, scratch, job):
    link_tables(f"{test_data_dir}/sf0.001", scratch, NEEDED[job])
    assert getattr(jobs, job)(spark, scratch).count() > 0


@pytest.mark.parametrize("job", ["discount_rows", "variant_rows", "variant_images", "nest_discounts", "nest_variants", "product_links", "feed_counts"])
def test_descriptions_are_not_read_for_what_only_needs_links(spark, test_data_dir, job):
    plan = getattr(jobs, job)(spark, f"{test_data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "product_lang" in plan or "link_rewrite" in plan
    reads = [line for line in plan.splitlines() if "Project [" in line and "link_rewrite" in line]
    assert reads and not any("description" in line for line in reads)


def test_streams_read_tables_stored_as_folders(spark, test_data_dir, scratch):
    source = f"{test_data_dir}/sf0.001"
    spark.read.parquet(f"{source}/shop_stock_available.parquet").repartition(3).write.parquet(f"{scratch}/shop_stock_available.parquet")
    got = jobs.stream_stock_pick(spark, scratch)
    want = jobs.product_stock_pick(spark, source)
    assert got.count() == want.count() > 0 and got.exceptAll(want.select(got.columns)).isEmpty()


def test_stream_without_rows_gives_an_empty_table(spark, test_data_dir, scratch):
    source = spark.read.parquet(f"{test_data_dir}/sf0.001/shop_stock_available.parquet")
    source.limit(0).write.parquet(f"{scratch}/shop_stock_available.parquet")
    got = jobs.stream_stock_pick(spark, scratch)
    assert got.columns == ["product_id", "available_stock"] and got.isEmpty()


def test_each_database_read_sends_options_of_its_own(spark, monkeypatch):
    sent = []

    def load(reader):
        sent.append(reader.sent)
        return spark.createDataFrame([(1, 9)], "lo long, hi long")

    monkeypatch.setattr(DataFrameReader, "options", lambda self, **o: (setattr(self, "sent", o), self)[1])
    monkeypatch.setattr(DataFrameReader, "load", load)
    read_table_jdbc(spark, "jdbc:made-up", "product", num_partitions=4)
    bounds, table = sent
    assert "query" in bounds and "dbtable" not in bounds
    assert "query" not in table and table["numPartitions"] == "4" and table["upperBound"] == "10"
