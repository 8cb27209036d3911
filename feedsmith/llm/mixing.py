"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same number of expected copies, the
source's target over its size.  The documents are laid end to end in order of
size, one random offset is added for each source, and a document is taken once
for every whole number that its stretch crosses.  As neighbours are of like
size, the words taken come within about one long document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.llm.tables import read_table, saved, texts

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row for each ``source`` with its ``source_size``.

    The sources, by code point with NULL last, take the weights in turn and share
    the total size by them.  No target exceeds ``most`` times its source's size;
    what is left over goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * most)
    # Sources reach their limits in order of limit over weight as the common level rises.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    upwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    limits_before = F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit")
    full = F.col("limit") * F.sum("weight").over(upwards) <= (total - limits_before) * F.col("weight")
    filled = ranked.withColumn("total", total).withColumn("full", full)
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit").cast("double")).otherwise(left * F.col("weight") / open_weight)
    return filled.select("source", "source_size", target.alias("target"))


def mixture(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_COPIES,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` and ``copies`` of every row.

    The same rows and seed give the same answer in any order.  A NULL or blank
    text has size 0 and takes no words, and NULL is a source like any other.
    """
    sized = texts(docs, doc_id, text, F.col(f"`{source}`").alias("source"))
    sized = saved(sized.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 16)) / (1 << 16)
    targets = targets.withColumn("offset", offset)
    ordered = sized.repartitionByRange("source", "size", "doc_id").sortWithinPartitions("source", "size", "doc_id")
    ordered = saved(ordered.withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.expr("shiftright(row, 33)"))
    runs = ordered.groupBy("part", "source").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.withColumn("before", F.sum("n").over(before) - F.col("n")).drop("n")
    runs = runs.join(targets, runs.source.eqNullSafe(targets.source)).drop(targets.source)
    runs = runs.select("part", "first", "before", "source_size", "target", "offset", F.col("source").alias("its_source"))
    rows = ordered.join(runs, (ordered.part == runs.part) & ordered.source.eqNullSafe(runs.its_source))
    rank = F.col("row") - F.col("first") + F.col("before")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor((rank + 1) * rate + F.col("offset")) - F.floor(rank * rate + F.col("offset"))
    return rows.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Every document as often as the mixture takes it, with its columns as they are.

    Rows that repeat an id are all taken as often as the one taken most.
    """
    doc_id = options.get("doc_id", "doc_id")
    taken = mixture(docs, **options).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    taken = taken.withColumnRenamed("doc_id", "__taken")
    found = docs.join(taken, docs[doc_id].cast("long").eqNullSafe(F.col("__taken")))
    return found.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*(found[c] for c in docs.columns))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    return mixture(read_table(spark, folder, "documents"))
