"""Toxicity scores from a linear classifier of character n-grams scaled by naive Bayes log-count ratios.

A text's features are which character n-grams it has (A-Z lower-cased, hashed).
Each is scaled by the log ratio of its frequencies in toxic and other labelled
texts, and a logistic regression is fitted on the scaled features.  The fit
takes at most ``MOST_TRAINING`` labelled texts, those with the smallest hash of
their id; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.tables import read_table, remainder, saved, texts
from feedsmith.llm.textbytes import mix, multipliers, parts, utf8

SIZES = (4, 5, 6)
BITS = 18
MOST_TRAINING = 6_000
HOLD_OUT = 5
USED = 4096
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[65:91] += 32
_LETTER[[9, 10, 11, 12, 13]] = 32
_FACTORS = (multipliers(len(SIZES) * max(SIZES), 8) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each size, the hashed n-gram that starts at each byte."""
    letters = _LETTER[data]
    for i, n in enumerate(SIZES):
        many = max(0, len(data) - n + 1)
        value = np.zeros(many, np.uint32)
        for k in range(n):
            value += letters[k : k + many] * _FACTORS[i * max(SIZES) + k]
            value ^= value >> np.uint32(15)
        value *= np.uint32(0x9E3779B1)
        yield value >> np.uint32(32 - BITS)


def features(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct features of every text."""
    data, bounds = utf8(column)
    spans = zip(bounds[:-1], bounds[1:], strict=True)
    return [np.unique(np.concatenate(list(_grams(data[a:b])))) for a, b in spans]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts have each feature; feature -1 stands for the texts themselves."""
    for batch in batches:
        for part in parts(batch, "text"):
            toxic = part["label"].to_numpy() == 1
            counts = np.zeros((2, 1 << BITS), np.int64)
            for is_toxic, found in zip(toxic, features(part["text"]), strict=True):
                counts[int(is_toxic), found] += 1
            seen = np.flatnonzero(counts.any(axis=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(seen, -1)), *(pa.array(np.append(counts[i, seen], (toxic == i).sum())) for i in (1, 0))],
                ["feature", "toxic", "other"],
            )


def select_features(counts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ``USED`` features whose log-count ratio stands out most from chance, in order, and these ratios."""
    many = counts[counts["feature"] == -1].sum()
    counts = counts[counts["feature"] >= 0].sort_values("feature")
    yes, no = counts["toxic"].to_numpy() + 1.0, counts["other"].to_numpy() + 1.0
    ratio = np.log(yes / (many["toxic"] + 2)) - np.log(no / (many["other"] + 2))
    best = np.sort(np.argsort(-np.abs(ratio) / np.sqrt(1 / yes + 1 / no), kind="stable")[:USED])
    return counts["feature"].to_numpy()[best], ratio[best]


def _projector(used: np.ndarray):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                places = [np.flatnonzero(np.isin(used, f, assume_unique=True)).astype("<u2").tobytes() for f in features(part["text"])]
                yield pa.RecordBatch.from_arrays([part["label"], pa.array(places, pa.binary())], ["label", "places"])

    return project


def fit(rows: list[np.ndarray], toxic: np.ndarray, scale: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A weight for each selected feature and the intercept; ``rows`` holds the places of each text's features.

    Without texts of both kinds there is nothing to learn, and every weight is 0.
    """
    w, b = np.zeros(len(scale)), 0.0
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return w, float(np.log(share / (1 - share)))
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows).astype(np.int64)
    value = scale[column]
    balance = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (~toxic).mean()) / len(rows)
    first, second = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(owner, value * w[column], len(rows)) + b
        error = balance * (1 / (1 + np.exp(-z)) - toxic)
        slope = np.append(np.bincount(column, value * error[owner], len(scale)) + penalty * w, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w * scale, float(b)


def train(training: DataFrame) -> tuple[np.ndarray, float]:
    """The weight of every hashed feature and the intercept, from ``label`` and ``text``."""
    counts = training.mapInArrow(_count, "feature long, toxic long, other long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toPandas()
    weights = np.zeros(1 << BITS, np.float32)
    used, scale = select_features(counts)
    rows = training.mapInArrow(_projector(used), "label int, places binary").toPandas()
    if not len(rows):
        return weights, 0.0
    weights[used], intercept = fit([np.frombuffer(x, "<u2") for x in rows["places"]], rows["label"].to_numpy() == 1, scale)
    return weights, intercept


def _scorer(weights: np.ndarray, intercept: float):
    used = weights != 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                data, bounds = utf8(part["text"])
                total = np.full(len(part), intercept)
                keys = []
                for size, grams in zip(SIZES, _grams(data), strict=True):
                    at = np.flatnonzero(used[grams])
                    owner = np.searchsorted(bounds, at, side="right") - 1
                    inside = at + size <= bounds[owner + 1]
                    keys.append(owner[inside] << BITS | grams[at[inside]])
                found = np.unique(np.concatenate(keys))
                total += np.bincount(found >> BITS, weights[found & (1 << BITS) - 1], len(part))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "held_out", "score"]
                )

    return score


def toxicity(
    docs: DataFrame, labels: DataFrame, most_training: int = MOST_TRAINING, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row.

    One document in ``HOLD_OUT`` is held out: its label is never used.  NULL
    counts as the empty text, which gets the score of a text without features.
    """
    docs = texts(docs, doc_id, text).withColumn("held_out", remainder("doc_id", HOLD_OUT) == 0)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    sample = known.where(remainder("doc_id", HOLD_OUT) != 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_training)
    training = saved(docs.join(F.broadcast(sample), "doc_id").select("label", "text"))
    weights, intercept = train(training)
    scored = docs.mapInArrow(_scorer(weights, intercept), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
