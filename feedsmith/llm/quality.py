"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are estimated from how they agree.

Each rule looks at one figure of a text and votes good, votes bad, or abstains.
Only the counts of the different vote patterns over all documents are gathered,
at most 3 ** 7 rows.  Expectation-maximisation on these counts estimates how
often each rule gives each vote on good and on bad texts, and how many texts are
good, without labels.  The posterior probability of a good text given its votes
is then looked up for every document, so a single bad vote of a rule that often
errs does not drop a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.tables import read_table, texts
from feedsmith.llm.textbytes import mix, parts, utf8, windows, words

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated windows
KEEP_FROM = 0.5
BELIEF = 0.05
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines", "n_marked")
#: A figure, up to which value it votes good, from which it votes bad, and how often its votes are believed right at first.
RULES = {
    "repeated words": (lambda f: f["n_repeat_words"] / f["n_words"], 0.02, 0.1, 0.8),
    "repeated lines": (lambda f: f["n_dup_lines"] / f["n_lines"], 0.0, 0.1, 0.7),
    "symbols": (lambda f: f["n_symbols"] / f["n_words"], 0.02, 0.2, 0.95),
    "words with symbols": (lambda f: f["n_marked"] / f["n_words"], 0.02, 0.2, 0.95),
    "capitals": (lambda f: f["n_upper"] / f["word_chars"], 0.1, 0.3, 0.8),
    "word length": (lambda f: abs(f["word_chars"] / f["n_words"] - 5.5), 1.5, 2.0, 0.7),
    "length": (lambda f: -f["n_words"], -80.0, -49.0, 0.6),
}
_SYMBOL, _UPPER = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def figures(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``FIGURES`` for every text."""
    data, bounds = utf8(column)
    w = words(column)
    n = np.diff(w.first)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))
    in_words = np.concatenate(([0], np.cumsum(chars[w.end] - chars[w.start])))
    triples, at = windows(w.hashes(), w.first, 3)
    owner = w.text
    triples = triples ^ mix(owner[at] + 1)
    order = np.argsort(triples)
    same = triples[order][1:] == triples[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(owner), bool)
    for k in range(3):
        covered[at[again] + k] = True
    lines = np.zeros((2, len(n)), np.int64)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        filled = [line for line in data[a:b].tobytes().split(b"\n") if line and not line.isspace()]
        lines[:, i] = len(filled) - len(set(filled)), len(filled)
    return {
        "n_words": n,
        "word_chars": np.diff(in_words[w.first]),
        "n_symbols": _per_text(_SYMBOL[data], bounds),
        "n_dup_lines": lines[0],
        "n_repeat_words": _per_text(covered, w.first),
        "n_upper": _per_text(_UPPER[data], bounds),
        "n_lines": lines[1],
        "n_marked": _per_text(symbols[w.end] > symbols[w.start], w.first),
    }


def votes(found: dict[str, np.ndarray]) -> np.ndarray:
    """One number for each text: its votes as digits to the base 3, in the order of ``RULES``; 0 abstains, 1 bad, 2 good."""
    safe = {k: np.maximum(v, 1e-9) if k in ("n_words", "word_chars", "n_lines") else v.astype(float) for k, v in found.items()}
    code = np.zeros(len(found["n_words"]), np.int64)
    for share, good, bad, _ in RULES.values():
        value = np.where(found["n_words"] > 0, share(safe), np.inf)
        code = code * 3 + np.where(value >= bad, 1, np.where(value <= good, 2, 0))
    return code


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch, "text"):
            found = figures(part["text"])
            others = [part[c] for c in part.schema.names]
            yield pa.RecordBatch.from_arrays(
                [*others, *(pa.array(found[k]) for k in FIGURES), pa.array(votes(found))], [*part.schema.names, *FIGURES, "votes"]
            )


def good_probability(patterns: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """The posterior probability of a good text for each vote pattern, by expectation-maximisation.

    Each turn judges the patterns by how often the rules give each vote on good and
    on bad texts, and then counts that anew by the judgement.  The first belief goes
    on to count like one text and a share of ``BELIEF`` of all, so that few texts
    are judged by it.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(RULES))[::-1] % 3
    votes = (digits[:, :, None] == np.arange(3)).astype(float)  # pattern, rule, and abstains, bad or good
    believed = np.array([rule[3] for rule in RULES.values()])
    abstains = np.tensordot(counts, votes, 1)[:, 0] / counts.sum()
    first = [np.stack([abstains, (1 - abstains) * (1 - right), (1 - abstains) * right], axis=1) for right in (believed, 1 - believed)]
    rates, good = first, 0.5
    for _ in range(turns):
        on_good, on_bad = (np.tensordot(votes, np.log(np.maximum(r, 1e-12)), 2) for r in rates)
        p_good = 1 / (1 + np.exp(np.clip(on_bad - on_good + np.log(1 / good - 1), -700, 700)))
        weights = counts * p_good, counts * (1 - p_good)
        known = [1 + BELIEF * w.sum() for w in weights]
        rates = [(np.tensordot(w, votes, 1) + k * f) / (w.sum() + k) for w, k, f in zip(weights, known, first, strict=True)]
        good = (weights[0].sum() + 1) / (counts.sum() + 2)
    return p_good


def _measured(docs: DataFrame, *ids: str) -> DataFrame:
    types = {k: v for k, v in docs.dtypes}
    schema = ", ".join([*(f"{c} {types[c]}" for c in ids), "text string", *(f"{k} long" for k in FIGURES), "votes long"])
    return docs.select(*ids, "text").mapInArrow(_measure, schema)


def quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``p_good`` of every row.

    Texts under ``LEAST_WORDS`` words, NULL ones among them, and texts with over
    ``MOST_REPEATED`` percent of words in repeated windows fail whatever the votes say.
    Rows that repeat an id each get their own answer.
    """
    measured = _measured(texts(docs, doc_id, text), "doc_id").drop("text")
    return _judged(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def _judged(measured: DataFrame) -> DataFrame:
    patterns = measured.groupBy("votes").count().toPandas().sort_values("votes")  # at most 3 ** len(RULES) rows
    p_good = good_probability(patterns["votes"].to_numpy(), patterns["count"].to_numpy()) if len(patterns) else []
    table = measured.sparkSession.createDataFrame(
        [(int(v), float(p)) for v, p in zip(patterns["votes"], p_good, strict=True)], "pattern long, p_good double"
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    judged = measured.join(F.broadcast(table), F.col("votes") == F.col("pattern"), "left").drop("pattern")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= KEEP_FROM))


def drop_low_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that ``quality`` keeps, columns as they are; rows are judged where they are, without a join on ids."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rest = whole.withColumn("row", F.col("row").dropFields(text)) if len(docs.columns) > 1 else whole
    types = dict(rest.dtypes)
    schema = ", ".join([f"row {types['row']}", "text string", *(f"{k} long" for k in FIGURES), "votes long"])
    kept = _judged(rest.mapInArrow(_measure, schema)).where("kept")
    return kept.select(*(F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality(read_table(spark, folder, "documents"))
