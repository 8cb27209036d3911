"""The quality posterior against a plain estimation text by text, and against labels that it never sees."""

from __future__ import annotations

import math
import random

import numpy as np

from feedsmith.llm.quality import BELIEF, RULES, good_probability, quality
from feedsmith.llm.tables import read_table

BELIEVED = [rule[3] for rule in RULES.values()]


def plain_estimation(texts, turns=100):
    """``texts`` are tuples of votes: 0 abstains, 1 bad, 2 good."""
    rules, n = range(len(BELIEVED)), len(texts)
    abstains = [sum(t[r] == 0 for t in texts) / n for r in rules]

    def believed(r, vote, good):
        right = BELIEVED[r] if good else 1 - BELIEVED[r]
        return [abstains[r], (1 - abstains[r]) * (1 - right), (1 - abstains[r]) * right][vote]

    rates = {(r, v, g): believed(r, v, g) for r in rules for v in range(3) for g in (True, False)}
    share = 0.5
    for _ in range(turns):
        p = []
        for t in texts:
            good, bad = (math.prod(rates[r, t[r], g] for r in rules) * s for g, s in ((True, share), (False, 1 - share)))
            p.append(good / (good + bad))
        for g in (True, False):
            weight = [x if g else 1 - x for x in p]
            known = 1 + BELIEF * sum(weight)
            for r in rules:
                for v in range(3):
                    seen = sum(w for w, t in zip(weight, texts, strict=True) if t[r] == v)
                    rates[r, v, g] = (seen + known * believed(r, v, g)) / (sum(weight) + known)
        share = (sum(p) + 1) / (n + 2)
    return p


def test_posterior_equals_a_plain_estimation():
    r = random.Random(8)
    texts = []
    for _ in range(300):
        good = r.random() < 0.8
        texts.append(tuple(0 if r.random() < 0.1 else 2 if (r.random() < right) == good else 1 for right in BELIEVED))
    patterns = sorted(set(texts))
    codes = np.array([sum(v * 3**i for i, v in enumerate(reversed(t))) for t in patterns])
    got = dict(zip(patterns, good_probability(codes, np.array([texts.count(t) for t in patterns])), strict=True))
    assert np.allclose([got[t] for t in texts], plain_estimation(texts), atol=1e-9)


def test_verdicts_agree_with_labels_and_forgive_single_bad_votes(spark, test_data_dir):
    docs, labels = (read_table(spark, f"{test_data_dir}/sf0.1", name) for name in ("documents", "labels"))
    rows = quality(docs).where("not base_failed").join(labels.drop("toxic"), "doc_id", "left").toPandas()
    judged = rows[rows.quality.notna()]
    assert (judged.kept == (judged.quality == 1)).mean() > 0.99
    repeats = rows[(rows.n_repeat_words > 0.1 * rows.n_words) & (rows.n_symbols == 0)]
    assert repeats.kept.sum() > 50
