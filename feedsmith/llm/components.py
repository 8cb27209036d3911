"""Connected components of a graph given as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.tables import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links of every vertex's larger neighbours to the smallest vertex among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("m").alias("a"), "b").distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Links of every vertex and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("b").agg(F.min("a").alias("m"))
    moved = links.join(smallest, "b").where("a <> m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.union(smallest.select(F.col("m").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component``, the smallest id reachable, for every id in ``a`` and ``b`` of the links.

    Each turn links vertices to smaller ones until every component is a star
    around its smallest vertex.  Only a count and a checksum reach the driver.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    state = None
    while True:
        links = saved(_smaller_to_smallest(_to_smallest(links)))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    centres = links.select(F.col("a").alias("doc_id"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("doc_id"), F.col("a").alias("component")).union(centres)
