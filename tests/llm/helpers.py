"""Small tables of documents for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="web"):
    """One row for each text, with ids from 0; all texts are made up for the test."""
    rows = [(i, t, "en", source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def made_up_words(n, seed, letters="abcdefghij"):
    r = random.Random(seed)
    return ["".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n)]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}
