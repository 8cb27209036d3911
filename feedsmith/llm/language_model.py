"""Scoring texts with a hashed maximum-entropy language model and with smoothed word frequencies.

Tokens are words (A-Z lower-cased) and an end for each text.  Every word belongs
to one of ``CLASSES`` by its hash.  The model gives the class of the next word,
and then the word in its class:

* Classes: the mean of two probabilities.  One is a softmax over features that are
  the hashed word before, the one two before, and both together.  Its weights are
  learned by gradient steps: every task updates its own copy, and the changes are
  averaged by how often each feature occurred.  Each training document is used once,
  in one of ``ROUNDS`` rounds.  The other is the share of the class among all words
  counted after the word before, smoothed; it is the same for any number of tasks.
* Words of a class: smoothed frequency, raised by a weight for each frequent pair
  of words.  Pairs are counted over all training documents.  A word's weight after
  another makes its probability the pair's share, less ``DISCOUNT``, plus its part
  of what the pairs leave over, so each class adds up to one, with an unseen word in it.

Word counts of the whole corpus stay in a table that grows with it.  What every task
holds is bounded by ``FREQUENT_WORDS``, ``pairs`` and ``2 ** FEATURE_BITS``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.tables import read_table, remainder, saved, texts
from feedsmith.llm.textbytes import mix, multipliers, parts, words

FOLDS, HELD_OUT = 7, 2
CLASSES = 32
FEATURE_BITS = 16
ROUNDS, BATCH, RATE = 2, 4096, 0.5
MOST = 60  # scores are kept within this, so that their exponentials are finite
WORD_BITS = 17
FREQUENT_WORDS = (1 << WORD_BITS) - 1  # the words, at most, that are looked up in every task
PAIRS = 1 << 19
DISCOUNT = 0.7
BLOCK = 4096  # features whose changes travel in one row
MERGED_KEYS = 1 << 21
TASK_TOKENS = 1 << 22  # tasks learn from about so many tokens each, as every one sends its changes to the whole model
END = np.uint64(0x5EED)
_FACTORS = multipliers(4, 11)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of all texts, and where each text starts and ends in them."""
    w = words(column, lower=True)
    return np.insert(w.hashes(), w.first[1:], END), w.first + np.arange(len(w.first))


def _before(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The token before each; before a text's first it is an end."""
    one = np.concatenate(([END], token[:-1]))[: len(token)]
    one[first[:-1]] = END
    return one


def classes(token: np.ndarray) -> np.ndarray:
    return (token & np.uint64(CLASSES - 1)).astype(np.int64)


def _contexts(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The rows of three hashed features for each token; the tokens before a text's first count as ends."""
    one = _before(token, first)
    two = np.concatenate(([END, END], token[:-2]))[: len(token)]
    two[first[:-1]] = END
    second = first[:-1] + 1
    two[second[second < first[1:]]] = END
    features = [one * _FACTORS[0], two * _FACTORS[1], one * _FACTORS[2] + two * _FACTORS[3]]
    return np.stack([(mix(f) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) for f in features])


@dataclass
class ClassModel:
    """A softmax over classes: ``bias`` of each, and ``weights`` of each hashed feature."""

    bias: np.ndarray
    weights: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        z = self.weights.take(rows[0], axis=0)
        z += self.weights.take(rows[1], axis=0)
        z += self.weights.take(rows[2], axis=0)
        z += self.bias
        np.exp(np.clip(z, -MOST, MOST, out=z), out=z)
        z /= (z @ np.ones(CLASSES, np.float32))[:, None]
        return z

    def update(self, rows: np.ndarray, right: np.ndarray, seen: np.ndarray) -> None:
        """One gradient step on the log-likelihood of a batch; steps shrink as a feature is ``seen`` more often."""
        step = -self.probabilities(rows)
        step[np.arange(len(right)), right] += 1
        now = np.bincount(rows.ravel(), minlength=len(seen))
        seen += now
        rate = (RATE / np.sqrt((seen + 1.0) * np.maximum(now, 1))).astype(np.float32)
        pair = np.arange(CLASSES // 2)
        pairs = self.weights.reshape(-1).view(np.complex64)  # two weights are added at a time
        for feature in rows:
            own = step * rate.take(feature)[:, None]
            np.add.at(pairs, (feature[:, None] * (CLASSES // 2) + pair).ravel(), own.reshape(-1).view(np.complex64))


@dataclass
class Model:
    """What every task needs to score texts; keys are sorted, and logarithms are to base 10.

    ``words`` and ``counts``: hashes of frequent words and one more than their counts in
    training.  ``class_size``: what these add up to in each class, over all words and an
    unseen one.  ``groups``: a word with the class after it.  ``left_over`` is the log of the
    share there that no pair takes, and ``group_share`` the part of all that follows the word;
    their last values stand for other groups.  ``unshared``: what no group takes after each
    frequent word, from 1; 0 is any other word.  ``pairs`` and ``pair_weight``: pairs of words and their weights.
    """

    words: np.ndarray
    counts: np.ndarray
    class_size: np.ndarray
    by_class: ClassModel
    groups: np.ndarray
    left_over: np.ndarray
    group_share: np.ndarray
    unshared: np.ndarray
    pairs: np.ndarray
    pair_weight: np.ndarray

    def log10(self, token: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of each token after those before it, but for the count of a word that is not frequent."""
        rows, group = _contexts(token, first), classes(token)
        by_class = [
            self.by_class.probabilities(rows[:, i : i + BATCH])[np.arange(len(group[i : i + BATCH])), group[i : i + BATCH]]
            for i in range(0, len(token), BATCH)
        ]
        after, pair = _pair_keys(self.words, token, first)
        at = _looked_up(after, self.groups, np.arange(len(self.groups)), len(self.groups))
        before = np.maximum(after // (CLASSES << WORD_BITS), 0)
        by_count = self.group_share[at] + self.unshared[before] * np.exp(self.by_class.bias)[group]
        return (
            np.log10((np.concatenate(by_class) + by_count) / 2)
            - np.log10(self.class_size)[group]
            + self.left_over[at]
            + _looked_up(pair, self.pairs, self.pair_weight, 0.0)
            + np.log10(_looked_up(token, self.words, self.counts, 1.0))
        )


def _looked_up(token: np.ndarray, keys: np.ndarray, values: np.ndarray, other) -> np.ndarray:
    """The value of each token's key, or ``other``; the keys are sorted."""
    if not len(keys):
        return np.full(len(token), other)
    at = np.minimum(np.searchsorted(keys, token), len(keys) - 1)
    return np.where(keys[at] == token, values[at], other)


def _pair_keys(frequent: np.ndarray, token: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two keys for each token: the word before with the token's class, and with the token; -1 without a frequent word.

    A key is the word before, the class, and the token's place among frequent words from 1, or 0.
    """
    place = _looked_up(token, frequent, np.arange(1, len(frequent) + 1), 0)
    end = int(_looked_up(np.array([END]), frequent, np.arange(1, len(frequent) + 1), 0)[0])
    before = np.concatenate(([end], place[:-1]))[: len(token)]
    before[first[:-1]] = end
    after = (before * CLASSES + classes(token)) << WORD_BITS
    return np.where(before > 0, after, -1), np.where((before > 0) & (place > 0), after + place, -1)


def _counter(keys: Callable[[pa.Array], np.ndarray]):
    """Counts the distinct ``keys`` of texts, merged over several parts at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            key, place = np.unique(np.concatenate([k for k, _ in waiting]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n for _, n in waiting])).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["token", "n"])

        for batch in batches:
            for part in parts(batch, "text"):
                waiting.append(np.unique(keys(part["text"]), return_counts=True))
                if sum(len(k) for k, _ in waiting) > MERGED_KEYS:
                    yield merged()
                    waiting = []
        if waiting:
            yield merged()

    return count


def _counts(training: DataFrame, keys: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    counted = training.select("text").mapInArrow(_counter(keys), "token long, n long")
    return saved(counted.groupBy("token").agg(F.sum("n").alias("n")))


def _most_frequent(counted: DataFrame, most: int) -> Column:
    """Whether ``n`` is among the highest, for at most ``most`` rows; counts that differ by less than a tenth go together."""
    step = F.floor(F.log2("n") * 8)
    least, rows = float("inf"), 0
    for r in counted.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("n")).orderBy(F.desc("step")).collect():
        rows += r.rows
        if rows > most:
            break
        least = r.n
    return F.col("n") >= least


def _trainer(model: ClassModel):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ClassModel(model.bias, model.weights.copy())
        seen = np.zeros(len(model.weights), np.int64)
        for batch in batches:
            for part in parts(batch, "text"):
                token, first = tokens(part["text"])
                rows, right = _contexts(token, first), classes(token)
                for i in range(0, len(token), BATCH):
                    own.update(rows[:, i : i + BATCH], right[i : i + BATCH], seen)
        change = (own.weights - model.weights).astype("<f2")
        blocks = [i for i in range(0, len(change), BLOCK) if seen[i : i + BLOCK].any()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(blocks, pa.int32()),
                pa.array([seen[i : i + BLOCK].astype("<f4").tobytes() for i in blocks], pa.binary()),
                pa.array([change[i : i + BLOCK].tobytes() for i in blocks], pa.binary()),
            ],
            ["block", "seen", "change"],
        )

    return train


def _average(rows: pa.Table) -> pa.Table:
    """One row for a block: each feature's changes, averaged by how often it was seen."""
    seen, total = np.zeros(BLOCK), np.zeros((BLOCK, CLASSES))
    for n, change in zip(rows["seen"], rows["change"], strict=True):
        n = np.frombuffer(n.as_py(), "<f4").astype(float)
        seen += n
        total += n[:, None] * np.frombuffer(change.as_py(), "<f2").reshape(BLOCK, CLASSES)
    change = (total / np.maximum(seen, 1)[:, None]).astype("<f2").tobytes()
    seen = seen.astype("<f4").tobytes()
    return pa.table({"block": rows["block"][:1], "seen": pa.array([seen], pa.binary()), "change": pa.array([change], pa.binary())})


def train_classes(training: DataFrame, class_counts: np.ndarray) -> ClassModel:
    """The softmax over classes learned from ``text``; only averaged weights reach the driver."""
    bias = np.log((class_counts + 1) / (class_counts + 1).sum()).astype(np.float32)
    model = ClassModel(bias, np.zeros((1 << FEATURE_BITS, CLASSES), np.float32))
    schema = "block int, seen binary, change binary"
    for turn in range(ROUNDS):
        own = training.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        changes = own.mapInArrow(_trainer(model), schema).withColumn("heap", F.spark_partition_id() % 64)
        changes = changes.groupBy("heap", "block").applyInArrow(_average, schema).groupBy("block").applyInArrow(_average, schema)
        for r in changes.collect():  # as many rows as the model has blocks
            model.weights[r.block : r.block + BLOCK] += np.frombuffer(r.change, "<f2").reshape(BLOCK, CLASSES)
    return model


def _pair_weights(training: DataFrame, words: np.ndarray, count: np.ndarray, share: np.ndarray, most: int):
    """The fields of a model from ``groups`` on; ``count`` is each frequent word's, and ``share`` its part of its class.

    Groups are those of the pairs, and at most ``most`` others.
    """

    def keys(column: pa.Array) -> np.ndarray:
        found = np.concatenate(_pair_keys(words, *tokens(column)))
        return found[found >= 0]

    counted = _counts(training, keys)
    group = F.shiftright("token", WORD_BITS).alias("group")
    is_pair = F.col("token").bitwiseAND(F.lit((1 << WORD_BITS) - 1)) > 0
    pairs = counted.where(is_pair)
    pairs = pairs.where(_most_frequent(pairs, most))
    taken = pairs.groupBy(group).agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
    groups = counted.where(~is_pair)
    groups = groups.select(group, F.col("n").alias("total"), _most_frequent(groups, most).alias("often")).join(taken, "group", "left")
    groups = groups.where("often or taken is not null").select("group", "total", F.coalesce("taken", F.lit(0.0)).alias("taken"))
    groups, pairs = groups.orderBy("group").toArrow(), pairs.orderBy("token").toArrow()
    key, total = groups["group"].to_numpy(), groups["total"].to_numpy()
    left_over = 1 - groups["taken"].to_numpy() / total
    before = key // CLASSES
    group_share = (total - DISCOUNT) / count[before - 1]
    unshared = 1 - np.bincount(before, group_share, len(words) + 1)
    pair = pairs["token"].to_numpy()
    at = np.searchsorted(key, pair >> WORD_BITS)
    own = (pairs["n"].to_numpy() - DISCOUNT) / total[at]
    usual = left_over[at] * share[(pair & (1 << WORD_BITS) - 1) - 1]
    return key << WORD_BITS, np.append(np.log10(left_over), 0), np.append(group_share, 0), unshared, pair, np.log10(1 + own / usual)


def train(training: DataFrame, vocabulary: DataFrame, is_frequent: Column, pairs: int = PAIRS) -> Model:
    """The model learned from ``text``; ``vocabulary`` has each ``token`` of it and its count ``n``."""
    counts, sizes = np.zeros(CLASSES), np.ones(CLASSES)
    for r in vocabulary.groupBy(F.col("token").bitwiseAND(F.lit(CLASSES - 1)).alias("c")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        counts[r.c] = r.n
        sizes[r.c] += r.n + r.v
    frequent = vocabulary.where(is_frequent).toArrow()
    words = frequent["token"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, count = words[order], frequent["n"].to_numpy()[order] + 1.0
    weights = _pair_weights(training, words, count - 1, count / sizes[classes(words)], pairs)
    return Model(words, count, sizes, train_classes(training, counts), *weights)


def _scorer(model: Model):
    """Scores of each text as far as frequent words go, and its other words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                token, first = tokens(part["text"])
                count = _looked_up(token, model.words, model.counts, 0.0)
                sums = [np.add.reduceat(x, first[:-1]) for x in (model.log10(token, first), np.log10(np.maximum(count, 1)), (count > 0).astype(np.int64))]
                rare = np.flatnonzero(count == 0)
                lists = np.searchsorted(rare, first).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part["doc_id"],
                        "held_out": part["held_out"],
                        "n_tokens": pa.array(np.diff(first)),
                        "model_log": pa.array(sums[0]),
                        "log_count": pa.array(sums[1]),
                        "n_known": pa.array(sums[2]),
                        "rare": pa.ListArray.from_arrays(lists, pa.array(token[rare].view(np.int64))),
                    }
                )

    return score


def language_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", pairs: int = PAIRS) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    One document in ``FOLDS`` is held out and not learned from.  Scores are
    log10 probabilities: ``base_score`` by word frequencies with one added to
    each count, ``score`` by the model, with at most ``pairs`` pairs of words.  NULL
    counts as the empty text, which is one end.  A repeated row is learned from, and scored, each time.
    """
    docs = texts(docs, doc_id, text).withColumn("held_out", remainder("doc_id", FOLDS) == HELD_OUT)
    training = docs.where("not held_out")
    vocabulary = _counts(training, lambda column: tokens(column)[0])
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    is_frequent = _most_frequent(vocabulary, FREQUENT_WORDS)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, int(total) // TASK_TOKENS)
    model = train(training.coalesce(tasks), vocabulary, is_frequent, pairs)
    schema = "doc_id long, held_out boolean, n_tokens long, model_log double, log_count double, n_known long, rare array<long>"
    scored = saved(docs.mapInArrow(_scorer(model), schema).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("token")).join(vocabulary.where(~is_frequent), "token")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count(F.lit(1)).alias("rare_known"))
    rare_log, rare_known = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    base = float(np.log10(total + distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + rare_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_count") + rare_log - F.col("n_tokens") * base).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"),
    )


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    return language_scores(read_table(spark, folder, "documents"))
