import hashlib

import numpy as np
import pytest

from feedsmith.llm.exact_dedup import cuts, drop_exact_duplicates, exact_duplicates, recipes
from feedsmith.llm.mixing import mix_documents, mixture

from .helpers import DOCUMENTS, by_id, documents, made_up_words

LONG = " ".join(made_up_words(60_000, 3))
ODD = [None, "", "a", "A", "a ", "É", "é", LONG, LONG.upper(), LONG + "x", "b" * 300_000, "B" * 300_000, "b" * 299_999]


def test_equal_texts_are_those_that_match_byte_for_byte_in_lower_case(spark):
    got = by_id(exact_duplicates(documents(spark, ODD)))
    lower = [(t or "").encode().lower() for t in ODD]
    for i, text in enumerate(lower):
        same = [j for j, other in enumerate(lower) if other == text]
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == hashlib.sha256(text).hexdigest()


def test_chunks_depend_on_content_and_cover_the_text():
    a, b = (np.frombuffer(t.encode(), np.uint8) for t in (LONG, "something before " + LONG))
    ends_a, ends_b = cuts(a), cuts(b)
    assert ends_a == sorted(set(ends_a)) and ends_a[-1] == len(a)
    chunks_a, chunks_b = ({x[s:e].tobytes() for s, e in zip([0, *ends], ends)} for x, ends in ((a, ends_a), (b, ends_b)))
    assert len(chunks_a & chunks_b) > 0.8 * len(chunks_a)


def test_recipes_name_every_chunk_of_a_text_in_order(spark):
    table = [*ODD, "something before " + LONG] + ["copy"] * 1500
    rows, chunks = recipes(documents(spark, table))
    by_number = {r.chunk: r for r in chunks.collect()}
    rows = rows.collect()
    assert len({bytes(r.digest) for r in by_number.values()}) == len(by_number)
    assert sorted(r.doc_id for r in rows) == list(range(len(table)))
    uses = dict.fromkeys(by_number, 0)
    for r in rows:
        text = (table[r.doc_id] or "").encode().lower()
        ends = cuts(np.frombuffer(text, np.uint8))
        expected = [hashlib.sha256(text[a:b]).digest() for a, b in zip([0, *ends], ends)]
        assert [bytes(by_number[c].digest) for c in r.recipe] == expected
        for c in r.recipe:
            uses[c] += 1
    assert uses == {c: r.n for c, r in by_number.items()}
    long, longer = (set(next(r.recipe for r in rows if r.doc_id == i)) for i in (7, len(ODD)))
    assert len(long & longer) > 0.8 * len(long)


def test_exact_duplicates_leave_with_other_columns_untouched(spark):
    docs = documents(spark, ODD).selectExpr("*", "1 as keep_id", "2 as kept")
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 5, 6, 8, 9, 11, 12]
    assert exact_duplicates(docs.limit(0)).count() == 0


def expected_targets(sizes, weights=(5, 2, 1)):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_names, target = float(sum(sizes.values())), set(names), {}
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_names) for s in open_names}
        full = {s for s in open_names if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            open_names.remove(s)


def mixed_rows():
    rows = []
    for s, (source, n) in enumerate({"a": 30, "b": 400, "c": 900, "d": 5, "É": 60, None: 200, "empty": 3}.items()):
        for k in range(n):
            words = 0 if source == "empty" else 1 + (k * k) % 97
            rows.append((1000 * s + k, "w " * words if words else None, "en", source, 0))
    return rows


def test_sources_come_near_their_targets(spark):
    rows = mixed_rows()
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = by_id(mixture(docs))
    assert got == by_id(mixture(docs.repartition(5)))
    sizes, taken = {}, {}
    for doc_id, text, _, source, _ in rows:
        r = got[doc_id]
        assert r.size == len((text or "").split()) and 0 <= r.taken <= 3 * r.size
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
    for source, target in expected_targets(sizes).items():
        own = next(got[r[0]] for r in rows if r[3] == source)
        assert own.source_size == sizes[source] and own.target == pytest.approx(target)
        assert abs(taken[source] - target) <= 200


def test_documents_are_repeated_as_planned(spark):
    docs = spark.createDataFrame(mixed_rows(), DOCUMENTS).selectExpr("*", "3 as copies", "4 as size")
    plan = by_id(mixture(docs))
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: r.copies for i, r in plan.items() if r.copies}
    assert mixture(docs.limit(0)).count() == 0 and mix_documents(docs.where("text is null")).count() <= 9


def test_a_repeated_id_does_not_drop_its_other_text(spark):
    docs = spark.createDataFrame([(5, "A only here"), (5, "b"), (9, "B"), (None, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in drop_exact_duplicates(docs).collect()) == [(0, "b"), (5, "A only here"), (9, "B")]
