"""Passages that several documents share, from equal stretches of text at places that the text itself selects.

Of all places in a text only minimisers are looked at: those where the hash of the
next ``ANCHOR_WORDS`` words is the smallest of all places around.  Every passage of
``least_words`` words has such a place, and the same one wherever it occurs, so
places with equal hashes are grouped.  (A sorted suffix array would compare
neighbours only, and a neighbour need not share the longest match to the left.)
Where a group has different documents the match is
extended to both sides for as long as ``least_words`` words in a row also occur
in another document.  Mostly all words that a passage at this place can reach
are the same in another document, and the match extends over them at once.  Only
where some document has other words around such a place is it extended word by
word, in that document and in two for each of the other surroundings.

A passage in very many documents is counted before it is shuffled, and never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.llm.tables import read_table, texts, written
from feedsmith.llm.textbytes import Words, mix, multipliers, parts, utf8, windows, words

LEAST_WORDS = 51
ANCHOR_WORDS = 20


def anchors(w: Words, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and first words of the anchors: the smallest hash of every run of neighbouring places."""
    values, at = windows(w.hashes(), w.first, ANCHOR_WORDS)
    around = least_words - ANCHOR_WORDS + 1
    many = len(values) - around + 1
    if many <= 0:
        return values[:0], at[:0]
    best = np.arange(len(values))
    reach = 1
    while reach < around:  # the leftmost smallest of 2, 4, ... places
        step = min(reach, around - reach)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    owner = w.text[at]
    chosen = np.unique(best[:many][owner[:many] == owner[around - 1 :]])
    return values[chosen], at[chosen]


def _code_points(w: Words, text: pa.Array, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
    """Where the first word starts and the last word ends, in code points of their text."""
    chars = np.concatenate(([0], np.cumsum((w.data & 0xC0) != 0x80)))
    text_start = chars[utf8(text)[1]][w.text[first]]
    return {"start": (chars[w.start[first]] - text_start).astype(np.int32), "end": (chars[w.end[last]] - text_start).astype(np.int32)}


def _suffixes(least_words: int):
    """Every anchor with a hash of all words that passages around it can reach: those from ``word`` to ``last + least_words``."""
    seeds = multipliers(4, 12)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                w = words(part["text"])
                value, at = anchors(w, least_words)
                owner = w.text[at]
                begin = w.first[owner]
                word = np.maximum(at - least_words + ANCHOR_WORDS, begin)
                last = np.minimum(at, w.first[owner + 1] - least_words)
                stretch, places = windows(w.hashes(), w.first, least_words, seed=9)
                ends = [stretch[np.searchsorted(places, x)] for x in (word, last)]  # together they hold all these words
                around = mix(sum(x.astype(np.uint64) * seed for x, seed in zip((*ends, at - word, last - word), seeds, strict=True)))
                columns = {
                    "anchor": value.view(np.int64),
                    "around": around.view(np.int64),
                    "doc_id": part["doc_id"].to_numpy()[owner],
                    "place": (at - begin).astype(np.int32),
                    "word": (word - begin).astype(np.int32),
                    "last": (last - begin).astype(np.int32),
                    **_code_points(w, part["text"], word, last + least_words - 1),
                }
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    return find


def _stretches(least_words: int):
    """Every run of ``least_words`` words that holds one of the text's ``places``, with its first word and its code points."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                w = words(part["text"])
                value, at = windows(w.hashes(), w.first, least_words, seed=9)
                chosen = np.zeros(len(w.start) + 1, np.int64)
                places = part["places"]
                found = np.repeat(w.first[:-1], np.diff(places.offsets.to_numpy())) + places.flatten().to_numpy()
                chosen[found + 1] = 1
                before = np.cumsum(chosen)
                at_anchor = before[at + least_words - ANCHOR_WORDS + 1] > before[at]
                value, at = value[at_anchor], at[at_anchor]
                owner = w.text[at]
                columns = {
                    "stretch": value.view(np.int64),
                    "doc_id": part["doc_id"].to_numpy()[owner],
                    "word": (at - w.first[owner]).astype(np.int32),
                    **_code_points(w, part["text"], at, at + least_words - 1),
                }
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    return find


def _shared_anchors(suffixes: DataFrame) -> DataFrame:
    """Anchors that several documents hold: ``whole`` if another has the same words around, ``tested`` if to be extended by words."""
    ids = F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")
    surroundings = suffixes.groupBy("anchor", "around").agg(*ids)
    shared = surroundings.groupBy("anchor").agg(F.min("lo").alias("least"), F.max("hi").alias("most"), F.bool_or(F.col("lo") == F.col("hi")).alias("differ"))
    shared = surroundings.join(shared.where("least < most").select("anchor", "differ"), "anchor")
    return suffixes.join(shared, ["anchor", "around"]).select(
        "doc_id", "place", "word", "last", "start", "end", F.expr("lo < hi").alias("whole"), F.expr("differ and doc_id in (lo, hi)").alias("tested")
    )


def _in_several_documents(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in more than one document."""
    shared = rows.groupBy(key).agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select(key)
    return rows.join(shared, key, "left_semi")


def shared_passages(docs: DataFrame, least_words: int = LEAST_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each stretch of a document that others share: ``doc_id``, ``start``, ``end``, ``n_words``.

    ``start`` and ``end`` are code points, the end exclusive.  Stretches that
    touch are one row.  Repeats within one document don't count, nor do rows that
    repeat an id; rows without an id, NULL and short texts have no passages.
    """
    if least_words <= ANCHOR_WORDS:
        raise ValueError(f"least_words must be over {ANCHOR_WORDS}")
    docs = texts(docs, doc_id, text).where("doc_id is not null")
    schema = "anchor long, around long, doc_id long, place int, word int, last int, start int, end int"
    suffixes = written(docs.mapInArrow(_suffixes(least_words), schema))
    shared = written(_shared_anchors(suffixes))
    places = shared.where("tested").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    stretches = docs.join(places, "doc_id").mapInArrow(_stretches(least_words), "stretch long, doc_id long, word int, start int, end int")
    by_word = _in_several_documents(written(stretches), "stretch").withColumn("last", F.col("word"))
    found = shared.where("whole").select("doc_id", "word", "last", "start", "end").unionByName(by_word.drop("stretch"))
    order = Window.partitionBy("doc_id").orderBy("word")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("word") > reached + least_words, F.lit(True)).cast("int")
    runs = found.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("doc_id", "run").agg(
        F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
        (F.max("last") - F.min("word") + least_words).cast("long").alias("n_words"),
    ).drop("run")


def documents_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    return shared_passages(read_table(spark, folder, "documents"))
