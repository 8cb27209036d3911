"""Exact duplicates by recipes of content-defined chunks.

Each text, with A-Z lower-cased, is cut where its own bytes say so.  Equal chunks,
wherever they occur, become one row of a chunk table with a number of its own;
their SHA-256 verifies that their bytes are equal.  The ordered list of a text's
chunk numbers is its recipe, and texts are equal when their recipes are.  Texts
never leave the task that reads them: a chunk of 8 KB moves as a digest of 32
bytes, and its number takes 8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.tables import join_counted, read_table, saved, texts
from feedsmith.llm.textbytes import multipliers, parts, utf8

LEAST_CHUNK = 2048
CUT_BITS = 13  # a cut every 8 KB on average
MOST_CHUNK = 1 << 16
_BYTE_VALUE = (multipliers(256, 7) >> np.uint64(32)).astype(np.uint32)
_BLOCK = 1 << 20


def cuts(text: np.ndarray) -> list[int]:
    """Where the chunks of a text end; a place depends on the 32 bytes before it and on the chunk's start."""
    if len(text) <= LEAST_CHUNK:
        return [len(text)]
    places = []
    for start in range(0, len(text), _BLOCK):
        lead = min(start, 32)
        rolling = _BYTE_VALUE[text[start - lead : start + _BLOCK]]
        for step in (1, 2, 4, 8, 16):  # sums of 2, 4, ... 32 bytes, each byte shifted by its age
            rolling[step:] += rolling[:-step] << np.uint32(step)
        places.append(np.flatnonzero(rolling[lead:] >> np.uint32(32 - CUT_BITS) == 0) + start + 1)
    candidates = np.concatenate(places)
    ends, last = [], 0
    while len(text) - last > LEAST_CHUNK:
        i = int(np.searchsorted(candidates, last + LEAST_CHUNK))
        end = int(candidates[i]) if i < len(candidates) else len(text)
        last = min(end, last + MOST_CHUNK, len(text))
        ends.append(last)
    return ends if last == len(text) else [*ends, len(text)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch, "text"):
            data, bounds = utf8(part["text"])
            chunks, whole = [], []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                text = data[start:end].tobytes().lower()
                whole.append(hashlib.sha256(text).hexdigest())
                ends = cuts(np.frombuffer(text, np.uint8))
                if len(ends) == 1:
                    chunks.append([bytes.fromhex(whole[-1])])
                else:
                    chunks.append([hashlib.sha256(text[a:b]).digest() for a, b in zip([0, *ends], ends, strict=False)])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(chunks, pa.list_(pa.binary())), pa.array(whole)], ["doc_id", "chunks", "text_sha256"]
            )


def _total(counted: DataFrame) -> int:
    return int(counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])


def recipes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The recipe of every row, and the table of distinct chunks.

    The first has ``row`` (any number), ``doc_id``, ``text_sha256`` and ``recipe``, the
    numbers of the text's chunks in order.  The second has ``chunk``, its number,
    ``digest``, its SHA-256, and ``n``, how often it occurs.  NULL counts as the
    empty text, whose one chunk is empty.
    """
    cut = texts(docs, doc_id, text).mapInArrow(_chunks, "doc_id long, chunks array<binary>, text_sha256 string")
    cut = saved(cut.withColumn("row", F.monotonically_increasing_id()))
    places = cut.select("row", "doc_id", "text_sha256", F.size("chunks").alias("many"), F.posexplode("chunks").alias("place", "digest"))
    chunks = saved(
        places.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).withColumn("chunk", F.monotonically_increasing_id())
    )
    numbered = join_counted(places, chunks, "digest", "n", _total(chunks))
    alone = numbered.where("many = 1").select("row", "doc_id", "text_sha256", F.array("chunk").alias("recipe"))
    in_order = F.sort_array(F.collect_list(F.struct("place", "chunk")))["chunk"]
    several = numbered.where("many > 1").groupBy("row", "doc_id", "text_sha256").agg(in_order.alias("recipe"))
    return alone.unionByName(several), chunks


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Of rows with equal texts the one with the largest id stays; NULL counts as
    the empty text.  Rows that repeat that id as well all stay.  Rows without an
    id stay only if no row of their group has one.
    """
    rows = saved(recipes(docs, doc_id, text)[0])
    groups = saved(rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    return join_counted(rows, groups, "recipe", "n", _total(groups)).select(
        "doc_id",
        "keep_id",
        F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those whose text a document of a larger id repeats; columns stay as they are.

    A row goes by its id and its text, so another text under the same id stays.
    Rows without an id all stay.
    """
    dropped = exact_duplicates(docs, doc_id, text).where("not kept")
    gone = dropped.select(F.col("doc_id").alias("__gone"), F.col("text_sha256").alias("__text")).distinct()
    lower = F.translate(F.coalesce(docs[text], F.lit("")), ascii_uppercase, ascii_lowercase)
    same = (docs[doc_id].cast("long") == F.col("__gone")) & (F.sha2(lower, 256) == F.col("__text"))
    return docs.join(gone, same, "left_anti")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicates(read_table(spark, folder, "documents"))
