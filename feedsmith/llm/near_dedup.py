"""Near duplicates by MinHash: sketches that fill fast, banding, and exact verification on whole texts.

A text's set holds its distinct shingles of five words (A-Z lower-cased); a
text of fewer words is one shingle, a text without words has none and matches
nothing.  Two texts are linked when their sets have a Jaccard similarity of at
least ``similarity``; linked texts form components.

1. Texts with equal sets are grouped by a 128-bit digest; one text stands for each group.
2. Each set gets a sketch of ``BANDS * ROWS`` coordinates by rounds of hashed
   placement: in every round each shingle is thrown at one coordinate, where
   the smallest of the earliest round stays.  After as many rounds as there are
   coordinates, later rounds go through the coordinates in turn, so that each
   one fills.  Texts that agree on all rows of a band share a bucket; a pair at
   0.75 shares none with a probability of 1 in 10,000, at 0.8 of 1 in 3 million.
3. In each bucket, every member is compared with the one that shares the most
   buckets, usually the text that the others are copies of.
4. In buckets that still hold several components, pairs in different ones are
   compared if they share a rare shingle, or if the frequent shingles of both are
   enough for them to be similar.  This rules out texts that only share a passage
   and copies that have each changed too much, however many there are.

So no pairs are made among copies that are already connected, and none are skipped elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.components import connected_components
from feedsmith.llm.tables import read_table, saved, texts
from feedsmith.llm.textbytes import mix, multipliers, parts, windows, words

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
BANDS, ROWS = 64, 7
RARE = 8


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    w = words(column, lower=True)
    values = w.hashes()
    shingles, at = windows(values, w.first, SHINGLE_WORDS)
    bounds = np.searchsorted(at, w.first)
    many = np.diff(w.first)
    out = []
    for i, n in enumerate(many):
        if n >= SHINGLE_WORDS:
            out.append(np.unique(shingles[bounds[i] : bounds[i + 1]]))
        elif n:
            short, _ = windows(values[w.first[i] : w.first[i + 1]], np.array([0, n]), int(n), seed=10 + int(n))
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sketches(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set; equal coordinates are as likely as the sets are similar."""
    out = np.full(len(sets) * size, np.uint64(2**64 - 1))
    empty = np.ones(len(out), bool)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    seeds = multipliers(2 * size, 4)
    for turn in range(2 * size):
        if not len(items):
            break
        value = mix(items ^ seeds[turn])
        slot = (value >> np.uint64(40)).astype(np.int64) % size if turn < size else turn - size
        place = owner * size + slot
        free = empty[place]
        place = place[free]
        np.minimum.at(out, place, value[free])
        empty[place] = False
        if turn < 16 or turn % 16 == 0:
            open_sets = empty.reshape(len(sets), size).any(axis=1)[owner]
            items, owner = items[open_sets], owner[open_sets]
    return out.reshape(len(sets), size)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_seeds, row_seeds = multipliers(BANDS, 5), multipliers(ROWS, 6)
    for batch in batches:
        for part in parts(batch, "text"):
            sets = shingle_sets(part["text"])
            n = np.array([len(s) for s in sets])
            digest = np.zeros((2, len(sets)), np.uint64)
            for i, s in enumerate(sets):
                digest[0, i], digest[1, i] = mix(s ^ band_seeds[0]).sum(), mix(s ^ band_seeds[1]).sum()
            keys = mix((sketches(sets).reshape(-1, BANDS, ROWS) * row_seeds).sum(axis=2) ^ band_seeds)
            lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n), *(pa.array(d.view(np.int64)) for d in digest), lists],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "buckets"],
            )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole sets are similar enough."""
    for batch in batches:
        for part in parts(batch, "text_a"):
            keep = []
            lefts, rights = (column.dictionary_encode() for column in (part["text_a"], part["text_b"]))
            sets_a, sets_b = shingle_sets(lefts.dictionary), shingle_sets(rights.dictionary)
            for a, b in zip(lefts.indices.to_numpy(), rights.indices.to_numpy(), strict=True):
                left, right = sets_a[a], sets_b[b]
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= SIMILARITY * (len(left) + len(right) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch, "text"):
            sets = shingle_sets(part["text"])
            n = [len(s) for s in sets]
            owner = np.repeat(part["doc_id"].to_numpy(), n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner), pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "shingle"]
            )


def _verified(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    text_a = candidates.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    text_b = candidates.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(text_a, "a").join(text_b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")


def _pairs_with_centres(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the member that shares the most buckets; ties go to the smallest id."""
    centrality = members.groupBy("doc_id").agg(F.sum("members").alias("shared"))
    ranked = members.join(centrality, "doc_id")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("shared", (-F.col("doc_id")).alias("less"))).alias("centre"))
    pairs = members.join(centres.select("bucket", (-F.col("centre.less")).alias("b")), "bucket")
    return pairs.where("doc_id <> b").select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()


def _with_components(members: DataFrame, component: DataFrame) -> DataFrame:
    return members.join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _enough(common: Column, n_a: Column, n_b: Column) -> Column:
    """Whether sets of these sizes with ``common`` shingles in both are similar enough."""
    return common * 100 >= (n_a + n_b - common) * SIMILARITY


def _sides(table: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The table twice, its columns but ``key`` named for the first and the second text of a pair."""
    return tuple(table.select(key, *(F.col(c).alias(f"{c}_{n}") for c in table.columns if c != key)) for n in "ab")


def _links_across(members: DataFrame, component: DataFrame, candidates: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links between texts that share a bucket but not yet a component.

    Shingles in at most ``RARE`` of these texts lead straight to the few pairs that
    share one.  Any other pair shares frequent shingles only, so both texts' numbers
    of these bound how similar they can be, which leaves few pairs to compare.
    """
    members = _with_components(members, component)
    mixed = members.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    members = saved(members.join(mixed.select("bucket"), "bucket", "left_semi").select("bucket", "doc_id", "component"))
    open_ids = members.select("doc_id", "component").distinct()
    shingles = saved(candidates.join(open_ids, "doc_id", "left_semi").mapInArrow(_shingles, "doc_id long, shingle long"))
    rare = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= RARE)
    rare = saved(shingles.join(rare, "shingle"))
    counts = rare.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rare"))
    sized = open_ids.join(sizes, "doc_id").join(counts, "doc_id", "left")
    sized = saved(sized.withColumn("frequent", F.col("n_shingles") - F.coalesce("rare", F.lit(0))).drop("rare"))
    frequent = F.least("frequent_a", "frequent_b")
    apart = (F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("component_a") != F.col("component_b"))

    a, b = _sides(rare.where("n > 1").join(sized, "doc_id").drop("n"), "shingle")
    columns = [c for x in (a, b) for c in x.columns if c != "shingle"]
    near = a.join(b, "shingle").where(apart).groupBy(*columns).agg(F.count(F.lit(1)).alias("shared"))
    near = near.where(_enough(F.col("shared") + frequent, F.col("n_shingles_a"), F.col("n_shingles_b")))

    a, b = _sides(members.drop("component").join(sized.where(F.col("frequent") * 100 >= F.col("n_shingles") * SIMILARITY), "doc_id"), "bucket")
    far = a.join(b, "bucket").where(apart & _enough(frequent, F.col("n_shingles_a"), F.col("n_shingles_b")))
    pairs = near.select("doc_id_a", "doc_id_b").union(far.select("doc_id_a", "doc_id_b")).distinct().toDF("a", "b")
    return saved(_verified(pairs, candidates))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the component) and ``kept`` for every row.

    NULL and blank texts have no shingles and are components of their own.
    Rows that repeat an id get the same answer, from the smallest component if
    their texts differ.  Rows without an id join nothing and are kept, with a NULL component.
    """
    docs = texts(docs, doc_id, text)
    sets = saved(docs.mapInArrow(_describe, "doc_id long, n_shingles long, digest_a long, digest_b long, buckets array<long>"))
    digest = ["digest_a", "digest_b"]
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    groups = filled.groupBy(*digest).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("buckets").alias("buckets")
    )
    groups = saved(groups)
    in_bucket = groups.select(F.col("first").alias("doc_id"), F.explode("buckets").alias("bucket"))
    shared = in_bucket.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = saved(in_bucket.join(shared, "bucket"))
    candidates = saved(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    links = saved(_verified(_pairs_with_centres(members), candidates))
    component = connected_components(links)
    sizes = groups.select(F.col("first").alias("doc_id"), "n_shingles")
    more = _links_across(members, component, candidates, sizes)
    copies = filled.join(groups.where("first < last").select(*digest, "first"), digest).where("doc_id <> first")
    repeated = copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    if more.isEmpty():
        component = component.withColumnRenamed("component", "component_id")
    else:
        component = connected_components(links.union(more)).withColumnRenamed("component", "component_id")
    of_copies = repeated.join(component.withColumnRenamed("doc_id", "a"), "a", "left").select(
        F.col("b").alias("doc_id"), F.coalesce("component_id", "a").alias("component_id")
    )
    found = component.unionByName(of_copies).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return sets.join(found, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that have a near duplicate of a smaller id; columns stay as they are."""
    gone = near_duplicates(docs, doc_id, text).where("not kept").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs[doc_id].cast("long") == F.col("__gone"), "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_table(spark, folder, "documents"))
