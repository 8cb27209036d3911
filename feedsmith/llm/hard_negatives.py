"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Rows are compared by the inner product of their vectors in whole numbers.  Each
block of rows is cut into buckets by length, and a bucket keeps a sorted list of
every coordinate.  A score that a row has to reach, divided by both lengths, is an
angle to the anchor, which leaves a range of values for each coordinate.  The rows
in the ranges of the anchor's largest coordinates are the candidates; only their
scores are computed.

The first search finds every anchor's positives, the second the negatives within
a share of each positive's score.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.llm.tables import read_table, saved
from feedsmith.llm.vector_blocks import Block, first_of_each, meetings, one_for_each_id, vectors_of, width_and_count

POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT = 80
SCALE = 256.0
FOCUS = 3
BUCKET_ROWS = 1024
_EXACT = 2.0**53
_NONE = np.iinfo(np.int64).min


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    largest = max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1)
    if a.shape[-1] * largest < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Bucket:
    """Rows of similar length, with the sorted list of each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.lengths, self.ids, self.labels = vectors, lengths, ids, labels

    @cached_property
    def lists(self) -> tuple[np.ndarray, np.ndarray]:
        """For each coordinate, the rows by its value, and the values."""
        directions = self.vectors / np.maximum(self.lengths, 1)[:, None]
        order = np.argsort(directions, axis=0).T
        return order, np.take_along_axis(directions.T, order, axis=1)

    def scores(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Each anchor's score of every row that may reach the anchor's ``least``; others may be left out."""
        many = len(self.ids)
        out = np.full((len(anchors), many), _NONE)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where((least > 0) & (lengths > 0), least / (lengths * self.lengths.max()), -1.0)
        focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
        towards = np.take_along_axis(anchors, focus, axis=1) / np.maximum(lengths, 1)[:, None]
        angle, around = np.arccos(np.clip(towards, -1, 1)), np.arccos(np.clip(cosine, -1, 1))[:, None]
        lowest = np.cos(np.minimum(angle + around, np.pi)) - 1e-9
        highest = np.cos(np.maximum(angle - around, 0)) + 1e-9
        order, values = self.lists
        begin, end = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            here = focus == f
            begin[here] = np.searchsorted(values[f], lowest[here], "left")
            end[here] = np.searchsorted(values[f], highest[here], "right")
        reached = cosine <= 1 + 1e-9
        whole = reached & ((end - begin).min(axis=1) == many)
        out[whole] = inner_products(anchors[whole], self.vectors)
        for i in np.flatnonzero(reached & ~whole):
            within = np.bincount(np.concatenate([order[f][b:e] for f, b, e in zip(focus[i], begin[i], end[i], strict=True)]), minlength=many)
            rows = np.flatnonzero(within == focus.shape[1])
            out[i, rows] = inner_products(anchors[i], self.vectors[rows])
        return out


def buckets(rows: Block) -> list[Bucket]:
    """The block's rows from the longest to the shortest, in buckets."""
    lengths = np.linalg.norm(rows.vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    return [
        Bucket(rows.vectors[x], lengths[x], rows.ids[x], rows.labels[x])
        for x in np.split(order, range(BUCKET_ROWS, len(order), BUCKET_ROWS))
    ]


def _highest(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and row of each anchor's ``k`` highest scores, ties by id."""
    bound = np.partition(scores, -k, axis=1)[:, -k] if k < scores.shape[1] else np.full(len(scores), _NONE)
    anchor, row = np.nonzero((scores >= bound[:, None]) & (scores > _NONE))
    best = first_of_each(anchor, scores[anchor, row], ids[row], k)
    return anchor[best], row[best]


def _positives(k: int):
    def find(anchors: Block, rows: Block) -> dict[str, np.ndarray]:
        lengths = np.linalg.norm(anchors.vectors, axis=1)
        best = [np.zeros(0, np.int64)] * 3  # anchor's place, row's id, score
        least = np.full(len(lengths), _NONE)
        for bucket in buckets(rows):
            scores = bucket.scores(anchors.vectors, lengths, least)
            scores[(anchors.labels[:, None] != bucket.labels) | (anchors.ids[:, None] == bucket.ids)] = _NONE
            anchor, row = _highest(scores, bucket.ids, k)
            best = [np.concatenate(x) for x in zip(best, (anchor, bucket.ids[row], scores[anchor, row]), strict=True)]
            first = first_of_each(best[0], best[2], best[1], k)
            best = [x[first] for x in best]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
            least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]  # owners are in order
        return {"anchor_id": anchors.ids[best[0]], "positive_id": best[1], "positive_score": best[2]}

    return find


def _negatives(k: int, percent: int, positives: int):
    """Anchors' vectors end with the scores of their positives, of which missing ones are negative."""

    def find(anchors: Block, rows: Block) -> dict[str, np.ndarray]:
        vectors, goals = anchors.vectors[:, :-positives], anchors.vectors[:, -positives:].astype(np.int64)
        rows = Block(rows.ids, rows.vectors[:, :-positives], rows.labels)
        lengths = np.linalg.norm(vectors, axis=1)
        lowest = np.where(goals >= 0, goals, np.iinfo(np.int64).max // 100).min(axis=1) * percent // 100
        found = [[np.zeros(0, np.int64)] * 4]
        for bucket in buckets(rows):
            scores = bucket.scores(vectors, lengths, lowest)
            scores[anchors.labels[:, None] == bucket.labels] = _NONE
            for i in range(positives):
                goal = goals[:, i, None]
                fitting = np.where((scores <= goal) & (scores >= -(-percent * goal // 100)) & (goal >= 0), scores, _NONE)
                anchor, row = _highest(fitting, bucket.ids, k)
                found.append([anchors.ids[anchor], np.full(len(anchor), i), bucket.ids[row], fitting[anchor, row]])
        names = ("anchor_id", "place", "negative_id", "negative_score")
        return dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True))

    return find


def _ranked(found: DataFrame, k: int, keys: list[str], score: str, other: str, rank: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= k)


def hard_negatives(
    table: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: int = LEAST_PERCENT,
    scale: float = SCALE,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: Column | str = "label",
) -> DataFrame:
    """The first ``negatives`` of each of an anchor's first ``positives``: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``anchors`` is a condition on ``id`` that chooses them among the rows.  Components
    count as ``floor(scale * x)``, and a row's score is its inner product with the
    anchor, which must fit in 64 bits.  Positives have the anchor's label, negatives
    another and a score from ``percent`` percent of the positive's up to all of it.  Higher
    scores go first, equal ones by the smaller id.  Rows with the anchor's id are not
    its positives, and anchors that repeat an id count once.  Rows without id or label,
    and vectors that are NULL, shorter than the others, or not finite everywhere take
    no part.
    """
    given = vectors_of(table, vec_id, embedding, F.col(label) if isinstance(label, str) else label)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = given.where(finite).withColumn("vector", whole)
    width, many = width_and_count(vectors, anchors)
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not width:
        return table.sparkSession.createDataFrame([], columns)
    asked = one_for_each_id(vectors.where(anchors))
    found = meetings(vectors, asked, width, many, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    first = saved(_ranked(found, positives, ["anchor_id"], "positive_score", "positive_id", "place"))

    goal = [F.coalesce(F.max(F.when(F.col("place") == i + 1, F.col("positive_score"))), F.lit(-1)).cast("double") for i in range(positives)]
    goals = first.groupBy("anchor_id").agg(F.array(*goal).alias("goals")).withColumnRenamed("anchor_id", "id")
    aimed = asked.join(goals, "id").withColumn("vector", F.concat("vector", "goals"))
    padded = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), positives)))
    schema = "anchor_id long, place long, negative_id long, negative_score long"
    near = meetings(padded, aimed, width + positives, many, _negatives(negatives, percent, positives), schema)
    near = near.withColumn("place", F.col("place") + 1)
    ranked = _ranked(near, negatives, ["anchor_id", "place"], "negative_score", "negative_id", "rank")
    joined = ranked.join(first, ["anchor_id", "place"])
    return joined.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, where every seventh row has been relabelled."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, folder, "embeddings"), F.col("id") % 100 == 0, label=label)
