"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Rotations learned on a bounded sample turn the axes of the vectors so that the
signs of their coordinates lose as little as possible; these signs are a row's
code.  Every code is cut into bytes, and each byte has an index of its own.  If
two codes differ in at most ``r`` bits, some byte differs in at most ``r`` divided
by the number of bytes, so probing the values that near in each index retrieves
every code within the radius.  The rows found are ranked by their vectors.

A query's radius follows from the sample: its neighbours are at least as near as
the nearest there, and the share of bits in which two codes differ grows with the
angle between the vectors.  So recall does not depend on the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.llm.tables import read_table
from feedsmith.llm.vector_blocks import Block, first_of_each, matrix, meetings, one_for_each_id, vectors_of, width_and_count

BITS = 256
SAMPLE_ROWS = 4096  # at most; rotations and radii are learned on these
SURENESS = 2.5  # standard deviations of the differing bits that a radius allows for
NEAREST = 5
_BYTES = BITS // 8
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
_TOGETHER = 64  # queries compared at once


def learned_rotations(units: np.ndarray, turns: int = 30) -> np.ndarray:
    """Rotations side by side, for ``BITS`` bits; each is turned until the signs are close to the coordinates."""
    r = np.random.default_rng(1)
    width = units.shape[1]
    found = []
    for _ in range(-(-BITS // width)):
        rotation = np.linalg.qr(r.normal(size=(width, width)))[0]
        for _ in range(turns if len(units) else 0):
            left, _, right = np.linalg.svd(np.sign(units @ rotation).T @ units)
            rotation = (left @ right).T
        found.append(rotation)
    return np.concatenate(found, axis=1)[:, :BITS]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CodeIndex:
    """The codes of a block, with an index for each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes

    @cached_property
    def order(self) -> np.ndarray:
        """For each byte, the rows by its value."""
        return np.argsort(self.codes, axis=0, kind="stable").T

    @cached_property
    def starts(self) -> np.ndarray:
        """For each byte, where the rows of each value begin in ``order``."""
        counts = np.stack([np.bincount(column, minlength=256) for column in self.codes.T])
        return np.concatenate((np.zeros((_BYTES, 1), np.int64), np.cumsum(counts, axis=1)), axis=1)

    def visits(self, codes: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """How many rows probing would visit for each code, with up to ``reach`` bits of difference in a byte."""
        counts = np.diff(self.starts, axis=1)
        within = np.stack([(_APART <= d) @ counts.T for d in range(9)])
        return within[np.minimum(reach, 8)[:, None], codes, np.arange(_BYTES)].sum(axis=1)

    def probe(self, code: np.ndarray, reach: int) -> np.ndarray:
        """Rows with a byte that differs from the code's in at most ``reach`` bits."""
        found = [self.order[i][self.starts[i, v] : self.starts[i, v + 1]] for i, byte in enumerate(code) for v in np.flatnonzero(_APART[byte] <= reach)]
        return np.unique(np.concatenate(found))

    def within(self, codes: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query's place and a row whose codes differ in at most the query's radius.

        Where probing would visit more rows than there are, the codes are compared directly.
        """
        probed = self.visits(codes, radii // _BYTES) < len(self.codes)
        wide = np.flatnonzero(~probed)
        a, b = codes[wide].view(np.uint64), self.codes.view(np.uint64)
        apart = sum(np.bitwise_count(a[:, None, i] ^ b[None, :, i]).astype(np.int16) for i in range(a.shape[1]))
        query, row = np.nonzero(apart <= radii[wide, None])
        queries, rows = [wide[query]], [row]
        for i in np.flatnonzero(probed):
            near = self.probe(codes[i], radii[i] // _BYTES)
            near = near[np.bitwise_count(self.codes[near] ^ codes[i]).sum(axis=1) <= radii[i]]
            queries.append(np.full(len(near), i))
            rows.append(near)
        return np.concatenate(queries), np.concatenate(rows)


@dataclass
class Hashing:
    """Codes and radii, as learned from a sample of rows."""

    rotations: np.ndarray
    ids: np.ndarray
    units: np.ndarray

    def codes(self, units: np.ndarray) -> np.ndarray:
        return np.packbits(units @ self.rotations > 0, axis=1)

    def radii(self, ids: np.ndarray, units: np.ndarray, k: int) -> np.ndarray:
        """In how many bits the codes of each query's ``k`` nearest rows may differ from its own."""
        if len(self.ids) <= k:
            return np.full(len(ids), BITS)
        cosines = np.where(ids[:, None] == self.ids, -1.0, units @ self.units.T)
        bound = np.partition(cosines, -k, axis=1)[:, -k]
        share = np.arccos(np.clip(bound, -1, 1)) / np.pi
        # Two bits more, since coordinates next to 0 may be rounded to either side.
        return np.minimum(BITS, (BITS * share + SURENESS * np.sqrt(BITS * share * (1 - share))).astype(np.int64) + 2)

    def nearest(self, k: int):
        """Finds the ``k`` nearest rows of a block for each query, by cosine."""

        def find(queries: Block, rows: Block) -> dict[str, np.ndarray]:
            query_length, row_length = (np.linalg.norm(x.vectors, axis=1) for x in (queries, rows))
            asked, there = np.flatnonzero(query_length), np.flatnonzero(row_length)
            index = CodeIndex(self.codes(_unit(rows.vectors[there])))
            kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for some in np.split(asked, range(_TOGETHER, len(asked), _TOGETHER)):
                units = _unit(queries.vectors[some])
                query, row = index.within(self.codes(units), self.radii(queries.ids[some], units, k))
                query, row = some[query], there[row]
                other = queries.ids[query] != rows.ids[row]
                query, row = query[other], row[other]
                score = np.empty(len(query))
                for i in range(0, len(query), 1 << 15):
                    q, r = query[i : i + (1 << 15)], row[i : i + (1 << 15)]
                    # Summed row by row, so that equal vectors get equal scores.
                    score[i : i + (1 << 15)] = (queries.vectors[q] * rows.vectors[r]).sum(axis=1) / (query_length[q] * row_length[r])
                best = first_of_each(query, score, rows.ids[row], k)
                kept.append((queries.ids[query[best]], rows.ids[row[best]], score[best]))
            return dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*kept, strict=True)), strict=True))

        return find


def learned_hashing(vectors: DataFrame, width: int, most_rows: int = SAMPLE_ROWS) -> Hashing:
    """Learn from at most ``most_rows`` rows, chosen by a hash of their ids."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(most_rows).select("id", "vector").toArrow().combine_chunks()
    if not sample.num_rows:
        return Hashing(learned_rotations(np.zeros((0, width))), np.zeros(0, np.int64), np.zeros((0, width)))
    found, places = matrix(sample["vector"].combine_chunks(), width)
    ids, filled = sample["id"].to_numpy()[places], np.flatnonzero(found.any(axis=1))
    units = _unit(found[filled])
    return Hashing(learned_rotations(units), ids[filled], units)


def nearest_neighbours(
    table: DataFrame, queries: Column, k: int = NEAREST, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (cosine) of the ``k`` nearest rows of each query.

    ``queries`` is a condition on ``id`` that chooses them among the rows.  Equal
    scores go by the smaller id.  Rows with a query's id are not its neighbours, and
    queries that repeat an id count once.  Rows without an id, and vectors that are
    NULL, zero, shorter than the others, or not finite everywhere take no part.
    """
    vectors = vectors_of(table, vec_id, embedding)
    width, many = width_and_count(vectors, queries)
    schema = "query_id long, vec_id long, score double"
    if not width:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashing = learned_hashing(vectors, width)
    found = meetings(vectors, one_for_each_id(vectors.where(queries)), width, many, hashing.nearest(k), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbours of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("id") % 50 == 0)
