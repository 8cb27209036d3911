"""The stock figure of each product, maintained from the stock table read as a stream.

The figure is the quantity of the first stock row of the product by variant
id ascending (the product-level row 0 first), then quantity descending, NULLs
last, exactly as the batch feed picks it.  ``min`` over a struct that sorts
that way is the streaming form of that pick: its state is one row per
product, and a row delivered twice cannot change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.operators.pick import sort_key


def stock_pick_updates(stock: DataFrame) -> DataFrame:
    """Streaming aggregate: ``product_id``, ``available_stock`` per product seen so far."""
    key = sort_key(("id_product_attribute", True), ("quantity", False))
    picked = stock.groupBy("id_product").agg(
        F.min(F.struct(key.alias("k"), F.col("quantity").alias("q"))).alias("pick")
    )
    return picked.select(F.col("id_product").alias("product_id"), F.col("pick.q").alias("available_stock"))
