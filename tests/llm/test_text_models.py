import math
import re
import zlib

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from feedsmith.llm.language_model import CLASSES, classes, language_scores, tokens, train
from feedsmith.llm.passages import shared_passages
from feedsmith.llm.quality import drop_low_quality, quality
from feedsmith.llm.secret_scan import find_secrets, secrets
from feedsmith.llm.tables import read_table
from feedsmith.llm.toxicity import toxicity

from .helpers import DOCUMENTS, by_id, documents, made_up_words

ODD = [None, "", " \n ", "a", "A a\ta", "É é", "x" * 100_000, "one two three " * 2000]


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_word_frequencies_and_model_probabilities(spark):
    words = made_up_words(300, 1)
    pair = np.random.default_rng(2).integers(0, 150, (400, 40)) * 2  # each even word is followed by the odd one after it
    texts = ODD + [" ".join(f"{words[i]} {words[i + 1]}" for i in row) for row in pair]
    got = by_id(language_scores(documents(spark, texts)))
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = {}
    for i, own in enumerate(tokens):
        for t in own if fold(i, 7) != 2 else ():
            counts[t] = counts.get(t, 0) + 1
    n = sum(counts.values())
    for i, own in enumerate(tokens):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (fold(i, 7) == 2, len(own), n)
        assert r.n_known == sum(t in counts for t in own)
        assert math.isclose(r.base_score, sum(math.log10((counts.get(t, 0) + 1) / (n + len(counts) + 1)) for t in own), rel_tol=1e-9)
        assert r.score < 0
    held_out = [r for i, r in got.items() if r.held_out and i >= len(ODD)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_scores(documents(spark, ["a"]).limit(0)).count() == 0


def test_probabilities_of_the_next_word_add_up_to_one(spark):
    words = made_up_words(200, 31)
    lines = np.random.default_rng(5).zipf(1.3, (200, 30)) % 200
    training = documents(spark, [" ".join(words[i] for i in line) for line in lines])
    known = {w for line in lines for w in (words[i] for i in line)}
    counts = {}
    for line in lines:
        for t in tokens(pa.array([" ".join(words[i] for i in line)]))[0]:
            counts[int(t.view(np.int64))] = counts.get(int(t.view(np.int64)), 0) + 1
    vocabulary = spark.createDataFrame(list(counts.items()), "token long, n long")
    unseen = {}
    for i in range(2000):  # one unseen word in each class
        unseen.setdefault(int(classes(tokens(pa.array([f"unseen{i}"]))[0])[0]), f"unseen{i}")
    assert len(unseen) == CLASSES
    for most in (50, 1 << 19):
        model = train(training, vocabulary, F.lit(True), most)
        assert 0 < len(model.pairs) and (most > 50 or len(model.pairs) <= 50)
        for before in (words[1], words[2], "another"):
            texts = [before, *(f"{before} {w}" for w in sorted(known | set(unseen.values())))]
            token, first = tokens(pa.array(texts))
            assert math.isclose(sum(10 ** model.log10(token, first)[first[:-1] + 1]), 1, rel_tol=1e-5)


def test_held_out_texts_are_likelier_than_by_word_frequencies(spark, test_data_dir):
    scores = language_scores(read_table(spark, f"{test_data_dir}/sf0.1", "documents")).where("held_out")
    base, model = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert model > 0.9 * base


def test_shared_passages_are_found_to_the_word(spark):
    passage = made_up_words(70, 5)
    texts = [
        " ".join(made_up_words(90, 11) + passage + made_up_words(20, 12)),
        " ".join(["é"] + made_up_words(30, 13) + passage),
        " ".join(made_up_words(100, 14) + passage[:50]),
        " ".join(passage[19:]),
        " ".join(made_up_words(60, 15) * 2),
        *ODD,
    ]
    found = {r.doc_id: r for r in shared_passages(documents(spark, texts)).collect()}
    assert set(found) == {0, 1, 3}
    for i in (0, 1):
        assert texts[i][found[i].start : found[i].end] == " ".join(passage) and found[i].n_words == 70
    assert (found[3].start, found[3].end) == (0, len(texts[3]))
    assert shared_passages(documents(spark, texts).limit(0)).count() == 0


def shared_stretches(texts, n):
    """Every run of words that lies in ``n`` words in a row which another text has too, by comparing all of them."""
    words = [text.split() for text in texts]
    owners = {}
    for i, own in enumerate(words):
        for k in range(len(own) - n + 1):
            owners.setdefault(tuple(own[k : k + n]), set()).add(i)
    rows = set()
    for i, own in enumerate(words):
        starts = [k for k in range(len(own) - n + 1) if len(owners[tuple(own[k : k + n])]) > 1]
        for k in starts:
            if not any(j in starts for j in range(k - n, k)):
                end = k
                while later := [j for j in starts if end < j <= end + n]:
                    end = later[-1]
                rows.add((i, len(" ".join(["", *own[:k]])) if k else 0, len(" ".join(own[: end + n])), end - k + n))
    return rows


def test_shared_passages_equal_a_comparison_of_all_stretches(spark):
    rng = np.random.default_rng(8)
    words = np.array(made_up_words(400, 21))
    pool = [words[rng.integers(0, 400, 200)] for _ in range(5)]
    texts = []
    for _ in range(60):  # cuts of five texts, some with a word changed
        cuts = []
        for _ in range(rng.integers(1, 4)):
            start, long = rng.integers(0, 150), rng.integers(10, 90)
            cut = pool[rng.integers(0, 5)][start : start + long].copy()
            if rng.random() < 0.5:
                cut[rng.integers(0, len(cut))] = "é"
            cuts.append(cut)
        texts.append(" ".join(np.concatenate(cuts)))
    texts += texts[:5] + [texts[0]] * 3
    for n in (25, 51):
        found = {(r.doc_id, r.start, r.end, r.n_words) for r in shared_passages(documents(spark, texts), n).collect()}
        assert found == shared_stretches(texts, n) and len(found) > 20


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark):
    clean = [" ".join(made_up_words(120, i)) for i in range(40)]
    noisy = [" ".join(w + "###" for w in made_up_words(120, i)) for i in range(5)]
    texts = [*clean, *noisy, "a b c\na b c\n\nd\n a b c", "a a a a", "é #é", None, "", " \n "]
    docs = documents(spark, texts).selectExpr("*", "1 as votes", "2 as kept")
    got = by_id(quality(docs))
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (i < len(clean))
    left = drop_low_quality(docs)
    assert left.columns == docs.columns and {r.doc_id: r.text for r in left.collect()} == dict(enumerate(clean))
    assert quality(docs.limit(0)).count() == 0


def test_secrets_by_pattern_and_by_name(spark):
    # All credentials here are made up for the test.
    value = "q7Zx02LmP9vTs4Kd"
    text = f'é PASSWORD: "abcdefghijkl" AKIA{"B" * 14} {"0af" * 6} key = "{value}"\nclient_secret_value = key\ntoken=short title = "{value[::-1]}"'
    found = find_secrets(text)
    start = text.index(value)
    assert [f[0] for f in found] == ["assign", "access", "hex", "literal"]
    assert found[-1] == ("literal", start, start + len(value))
    got = by_id(secrets(documents(spark, [text, None, "", "the secret token was a word: nothing"])))
    assert (got[0].n_assign, got[0].n_access, got[0].n_hex, got[0].spans) == (1, 1, 1, ",".join(f"{k}:{a}:{b}" for k, a, b in found))
    assert [got[i].spans for i in (1, 2, 3)] == ["", "", ""]


def test_toxicity_of_held_out_documents(spark, test_data_dir):
    docs, labels = (read_table(spark, f"{test_data_dir}/sf0.1", name) for name in ("documents", "labels"))
    rows = toxicity(docs, labels).join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    assert len(rows) > 300 and sum(r.predicted == r.toxic for r in rows) > 0.97 * len(rows)


def test_toxicity_without_labels_or_text(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.doc_id for r in toxicity(docs, labels).where("score between 0 and 1").collect()} == set(range(len(ODD)))
    assert toxicity(spark.createDataFrame([], DOCUMENTS), labels).count() == 0
