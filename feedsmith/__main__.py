"""Command line: build the feed from a catalog folder and write it as XML, or run a catalog check.

    spark-submit -m feedsmith feed --catalog /data/shop --out /out/feed [--extended] [--product-id 12] [--document]
    spark-submit -m feedsmith check --catalog /data/shop --out /out/checks

``feed`` writes a folder of XML documents (or one document with ``--document``)
and prints the written path.  ``check`` writes the referential checks, the
dropped-product report and the XML-forbidden character counts as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedsmith.plans import checks, products
from feedsmith.plans.feed import BASIC, EXTENDED, build_feed
from feedsmith.sinks import xml
from feedsmith.sources.catalog import DEFAULT_PREFIX, load_catalog
from feedsmith.storage import new_run_name


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedsmith")
    sub = parser.add_subparsers(dest="command", required=True)
    feed = sub.add_parser("feed", help="write the product feed as XML")
    check = sub.add_parser("check", help="write quality checks of the catalog extract")
    for p in (feed, check):
        p.add_argument("--catalog", required=True, help="folder with one Parquet dataset per table")
        p.add_argument("--prefix", default=DEFAULT_PREFIX, help="table-name prefix (default shop_)")
        p.add_argument("--out", required=True, help="output folder; each run writes a new subfolder")
    feed.add_argument("--extended", action="store_true", help="add wholesale price, discounts and supplier prices")
    feed.add_argument("--product-id", help="only this product (an integer)")
    feed.add_argument("--document", action="store_true", help="write one document instead of a folder")
    feed.add_argument("--max-products-per-file", type=int, default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"feedsmith-{args.command}").getOrCreate()
    if args.command == "feed":
        cat = load_catalog(spark, args.catalog, prefix=args.prefix, extended=args.extended)
        data = build_feed(cat, EXTENDED if args.extended else BASIC, product_id=args.product_id)
        if args.document:
            print(xml.write_feed_document(data, args.out))
        else:
            print(xml.write_feed_xml_folder(data, args.out, args.max_products_per_file))
        return 0
    cat = load_catalog(spark, args.catalog, prefix=args.prefix).load_all()
    run = f"{args.out.rstrip('/')}/{new_run_name()}"
    checks.orphan_child_rows(cat).write.mode("errorifexists").parquet(f"{run}/orphan_child_rows")
    products.dropped_products_report(cat).write.mode("errorifexists").parquet(f"{run}/dropped_products_report")
    checks.xml_forbidden_characters(cat, args.prefix).write.mode("errorifexists").parquet(
        f"{run}/xml_forbidden_characters"
    )
    print(run)
    return 0


if __name__ == "__main__":
    sys.exit(main())
