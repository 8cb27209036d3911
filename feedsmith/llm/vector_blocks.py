"""Searches of a set of query vectors in all vectors, block against block.

Vectors are packed into blocks of a bounded size, and every block of queries
meets every block of rows in a task, where numpy compares them.  Each meeting
returns a bounded number of rows for each query, which are then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.tables import saved
from feedsmith.operators.joins import BROADCAST_MAX_BYTES

BLOCK_BYTES = 1 << 21
_PACKED = "ids binary, vectors binary, labels binary"


@dataclass
class Block:
    """Some vectors as doubles, one a row, with their ids and labels."""

    ids: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a column and their places in it: those of ``width`` finite numbers."""
    offsets = column.offsets.to_numpy()
    whole = np.asarray(column.is_valid()) & (np.diff(offsets) == width)
    places = np.flatnonzero(whole)
    numbers = column.values.to_numpy(zero_copy_only=False).astype(np.float64)  # NULL becomes NaN
    found = numbers[offsets[places][:, None] + np.arange(width)]
    finite = np.isfinite(found).all(axis=1)
    return found[finite], places[finite]


def _pack(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    most = max(1, BLOCK_BYTES // (8 * width))

    def packed(ids, vectors, labels):
        columns = [pa.array([x.tobytes()], pa.binary()) for x in (ids, vectors, labels)]
        return pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "labels"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros(0, np.int64), np.zeros((0, width)), np.zeros(0, np.int64)]
        for batch in batches:
            vectors, places = matrix(batch["vector"], width)
            ids, labels = (batch[c].to_numpy(zero_copy_only=False)[places] for c in ("id", "label"))
            waiting = [np.concatenate(x) for x in zip(waiting, (ids, vectors, labels), strict=True)]
            while len(waiting[0]) >= most:
                yield packed(*(x[:most] for x in waiting))
                waiting = [x[most:] for x in waiting]
        if len(waiting[0]):
            yield packed(*waiting)

    return pack


def vectors_of(table: DataFrame, vec_id: str, embedding: str, label: Column | None = None) -> DataFrame:
    """``id``, ``vector`` and ``label`` (0 by default) of the rows that have all three."""
    label = F.lit(0) if label is None else label
    columns = F.col(f"`{vec_id}`").alias("id"), F.col(f"`{embedding}`").alias("vector"), label.alias("label")
    typed = table.select(*columns).select(F.col("id").cast("long"), F.col("vector").cast("array<double>"), F.col("label").cast("long"))
    return typed.dropna()


def one_for_each_id(queries: DataFrame) -> DataFrame:
    """Queries that repeat an id become one, with the smallest label and vector."""
    chosen = queries.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return chosen.select("id", "row.vector", "row.label")


def width_and_count(vectors: DataFrame, queries: Column) -> tuple[int, int]:
    """The length of the longest vector, and the number of queries."""
    found = vectors.agg(F.max(F.size("vector")), F.count(F.when(queries, 1))).first()
    return found[0] or 0, found[1]


def meetings(
    rows: DataFrame, queries: DataFrame, width: int, many: int, find: Callable[[Block, Block], dict[str, np.ndarray]], schema: str
) -> DataFrame:
    """What ``find(query block, row block)`` returns for every pair of blocks, as rows of ``schema``.

    ``many`` is the number of queries.  Their blocks are broadcast if they are known to
    fit; otherwise every partition of row blocks meets every partition of query blocks.
    """
    row_blocks = rows.select("id", "vector", "label").mapInArrow(_pack(width), _PACKED)
    in_a_block = max(1, BLOCK_BYTES // (8 * width))
    spread = queries.select("id", "vector", "label").repartition(-(-many // in_a_block) or 1)
    query_blocks = spread.mapInArrow(_pack(width), _PACKED).toDF("query_ids", "query_vectors", "query_labels")
    if many * width * 8 <= BROADCAST_MAX_BYTES:
        query_blocks = F.broadcast(query_blocks)
    else:
        row_blocks, query_blocks = saved(row_blocks), saved(query_blocks)

    def block(batch: pa.RecordBatch, i: int, prefix: str = "") -> Block:
        ids, vectors, labels = (np.frombuffer(batch[prefix + c][i].as_buffer(), t) for c, t in (("ids", "i8"), ("vectors", "f8"), ("labels", "i8")))
        return Block(ids, vectors.reshape(-1, width), labels)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = find(block(batch, i, "query_"), block(batch, i))
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in found.items()})

    return row_blocks.crossJoin(query_blocks).mapInArrow(meet, schema)


def first_of_each(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of every owner, by owner; of equal scores the smaller id goes first."""
    order = np.lexsort((ids, -score, owner))
    owner = owner[order]
    begins = np.searchsorted(owner, owner)
    return order[np.arange(len(order)) - begins < k]
