import random
import re

from feedsmith.llm.components import connected_components
from feedsmith.llm.near_dedup import drop_near_duplicates, near_duplicates

from .helpers import by_id, documents, made_up_words

ODD = [None, "", " \t\n", "one", "ONE ", "one two", "two one", "one two", "a b c d", "a b c d e", "a b c d e", "x " * 4000]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def edited_copies(seed):
    r, out = random.Random(seed), []
    passage = made_up_words(40, 99)
    for g in range(8):
        base = made_up_words(120, seed + g)
        for edits in (0, 0, 1, 2, 3, 4, 6, 9):
            w = list(base)
            for at in r.sample(range(len(w)), edits):
                w[at] = f"edit{r.random()}"
            out.append(" ".join(w))
        out.append(" ".join(made_up_words(30, seed + 50 + g) + passage))
    r.shuffle(out)
    return out


def test_components_agree_with_comparing_every_pair(spark):
    texts = ODD + edited_copies(7)
    got = {i: (r.n_shingles, r.component_id) for i, r in by_id(near_duplicates(documents(spark, texts))).items()}
    assert got == brute_force(texts)


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    docs = documents(spark, ["a b c d e f"] * 50 + [None, ""]).selectExpr("*", "'x' as kept", "1 as component_id")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 50, 51]


def test_empty_table_repeated_rows_and_missing_ids(spark):
    docs = documents(spark, ["a b c"])
    assert near_duplicates(docs.limit(0)).count() == 0
    odd = docs.union(docs).union(docs.selectExpr("cast(null as long)", "text", "lang", "source", "n_chars"))
    got = near_duplicates(odd).collect()
    assert sorted((r.doc_id is None, r.component_id, r.kept) for r in got if r.doc_id is not None) == [(False, 0, True)] * 2
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 130)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long"))
    assert {(r.doc_id, r.component) for r in found.collect()} == {(i, 10) for i in range(10, 41)} | {(i, 100) for i in range(100, 130)}
