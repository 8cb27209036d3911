"""The command line, changelog compaction, and the SQL the JDBC reader sends."""

from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET

from feedsmith.__main__ import main
from feedsmith.sources.jdbc import _table_query
from feedsmith.streaming import compact_changelog, current_table
from feedsmith.streaming.changelog import BATCH_COLUMN

from tests.helpers import canonical, data_dir


def test_feed_command_writes_documents(spark, scratch, capsys):
    out = os.path.join(scratch, "feed")
    assert main(["feed", "--catalog", data_dir("sf0.001"), "--out", out, "--extended"]) == 0
    run_dir = capsys.readouterr().out.strip().splitlines()[-1]
    files = glob.glob(os.path.join(run_dir, "*.xml"))
    assert files and all(ET.parse(f).getroot().tag == "root" for f in files)


def test_one_product_document_command(spark, scratch, capsys):
    out = os.path.join(scratch, "one")
    assert main(["feed", "--catalog", data_dir("sf0.001"), "--out", out, "--product-id", "1", "--document"]) == 0
    path = capsys.readouterr().out.strip().splitlines()[-1]
    root = ET.parse(path).getroot()
    assert [p.findtext("product_id") for p in root] in (["1"], [])


def test_check_command_writes_the_reports(spark, scratch, capsys):
    assert main(["check", "--catalog", data_dir("sf0.001"), "--out", scratch]) == 0
    run = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.read.parquet(os.path.join(run, "orphan_child_rows")).count() == 14


def test_compaction_keeps_the_current_table(spark, scratch):
    log = os.path.join(scratch, "log")
    rows = [(1, "a", 0), (1, "b", 1), (2, "c", 0), (2, "c", 0), (3, None, 2)]
    spark.createDataFrame(rows, f"k long, v string, {BATCH_COLUMN} long").write.parquet(log)
    before = sorted(tuple(r) for r in current_table(spark, log, ["k"]).collect())
    compacted = compact_changelog(spark, log, ["k"], os.path.join(scratch, "compacted"))
    assert spark.read.parquet(compacted).count() == 3
    assert sorted(tuple(r) for r in current_table(spark, compacted, ["k"]).collect()) == before == [
        (1, "b"), (2, "c"), (3, None)
    ]


def test_jdbc_query_casts_zero_dates_to_text():
    q = _table_query("specific_price", "shop_specific_price", "`", "CHAR")
    assert "src.*" in q and "CAST(`from` AS CHAR) AS `from_as_text`" in q and "CAST(`to` AS CHAR) AS `to_as_text`" in q
    assert q.endswith("FROM shop_specific_price src")
    assert _table_query("product", "shop_product", "`", "CHAR") == "SELECT src.* FROM shop_product src"


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from feedsmith.operators.joins import fit_for_broadcast

    narrow = spark.createDataFrame([(i, "x") for i in range(10)], "id long, name string")
    wide = spark.createDataFrame([(1, "y" * 2000)], "id long, name string")
    empty = spark.createDataFrame([], "id long, name string")
    got = fit_for_broadcast({"narrow": narrow, "wide": wide, "empty": empty}, max_rows=10, max_bytes=1000)
    assert got == {"narrow": True, "wide": False, "empty": True}
    assert fit_for_broadcast({"narrow": narrow}, max_rows=9) == {"narrow": False}


def test_table_copy_keeps_every_row_and_value(spark, scratch):
    from collections import Counter

    from feedsmith.sources.jdbc import copy_tables

    src = data_dir("odd")
    out = os.path.join(scratch, "copy")
    counts = {r.table_name: r.rows for r in copy_tables(
        spark, lambda base: spark.read.parquet(os.path.join(src, f"shop_{base}.parquet")), out, "copy_"
    ).collect()}
    for base, rows in counts.items():
        original = spark.read.parquet(os.path.join(src, f"shop_{base}.parquet"))
        copied = spark.read.parquet(os.path.join(out, f"copy_{base}.parquet"))
        assert rows == original.count()
        assert copied.schema == original.schema
        assert Counter(canonical(tuple(r)) for r in copied.collect()) == Counter(
            canonical(tuple(r)) for r in original.collect()
        ), base
    dates = spark.read.parquet(os.path.join(out, "copy_specific_price.parquet")).where("`from` = '0000-00-00 00:00:00'")
    assert dates.count() == spark.read.parquet(os.path.join(src, "shop_specific_price.parquet")).where(
        "`from` = '0000-00-00 00:00:00'"
    ).count()


def test_saved_snapshots_compare(spark, scratch):
    from feedsmith import jobs

    old = jobs.save_feed_snapshot(spark, data_dir("sf0.001"), os.path.join(scratch, "snap"))
    new = jobs.save_feed_snapshot(spark, data_dir("sf0.001"), os.path.join(scratch, "snap"))
    assert old != new
    assert jobs.feed_diff(spark, old, new).count() == 0
