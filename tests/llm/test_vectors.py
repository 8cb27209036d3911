"""Searches among vectors against brute force; the vectors are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import feedsmith.llm.hard_negatives as mining
from feedsmith.llm.neighbours import BITS, CodeIndex, embedding_neighbours, nearest_neighbours
from tests.helpers import data_dir, duck

ROWS = "vec_id long, embedding array<float>, label int, id string, vector string"


def clustered(n, width=16, seed=1, spread=0.3):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(6, width))
    return (centres[r.integers(0, 6, n)] + spread * r.normal(size=(n, width))).astype(np.float32)


def table(spark, vectors, labels=None):
    """Columns that no search asks for have names that the searches use themselves."""
    labels = labels if labels is not None else [i % 3 for i in range(len(vectors))]
    rows = [(i, v if v is None else [x if x is None else float(x) for x in v], c, "x", None) for i, (v, c) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame(rows, ROWS).repartition(3)


def brute_force(vectors, queries, k=5):
    v = np.asarray(vectors, float)
    length = np.linalg.norm(v, axis=1)
    out = {}
    for q in queries:
        score = (v * v[q]).sum(axis=1) / (length * length[q])
        others = [i for i in np.lexsort((np.arange(len(v)), -score)) if i != q]
        out[q] = [(int(i), score[i]) for i in others[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_codes_within_a_radius_are_all_retrieved_by_probing():
    r = np.random.default_rng(3)
    centres = r.integers(0, 256, (100, BITS // 8), np.uint8)
    codes = centres[r.integers(0, 100, 500)] ^ np.packbits(r.random((500, BITS)) < 0.05, axis=1)
    index, radii = CodeIndex(codes), np.array([0, 5, 31, 40, BITS])
    assert (index.visits(codes[:3], radii[:3] // (BITS // 8)) < 500).any()
    query, row = index.within(codes[:5], radii)
    apart = np.bitwise_count(codes[:5, None] ^ codes).sum(axis=2)
    assert set(zip(query.tolist(), row.tolist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(apart <= radii[:, None])), strict=True))


def test_neighbours_with_copies_and_unusable_vectors(spark):
    vectors = list(clustered(900))
    vectors[100:400] = [vectors[100]] * 300  # equal vectors: ties go by id
    queries = [0, 100, 300, 850]
    want = brute_force(vectors, queries)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    got = found(nearest_neighbours(table(spark, vectors + odd), F.col("id").isin(queries + [900, 902, 903])))
    assert got.keys() == want.keys()
    for q in queries:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], atol=1e-12)


def test_few_or_no_rows(spark):
    few = found(nearest_neighbours(table(spark, clustered(3)), F.col("id") == 1))
    assert len(few[1]) == 2
    assert nearest_neighbours(table(spark, []), F.col("id") == 1).isEmpty()
    assert nearest_neighbours(table(spark, [None]), F.col("id") == 0).isEmpty()
    assert mining.hard_negatives(table(spark, []), F.col("id") == 1).isEmpty()
    assert mining.hard_negatives(table(spark, clustered(1)), F.col("id") == 0).isEmpty()


def test_recall_on_the_embeddings(spark):
    folder = data_dir("sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").toPandas()
    want = brute_force(np.stack(rows.embedding), range(0, len(rows), 50))
    got = found(embedding_neighbours(spark, folder))
    hits = [i in {j for j, _ in got[q]} for q, near in want.items() for i, _ in near]
    assert np.mean(hits) >= 0.95


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hard_negatives_equal_the_reference_sql(spark, scale):
    sql = Path(mining.__file__).with_suffix(".sql").read_text()
    want = duck(data_dir(scale)).sql(sql).fetchall()
    assert sorted(tuple(r) for r in mining.embedding_hard_negatives(spark, data_dir(scale)).collect()) == sorted(want) != []


def test_hard_negatives_among_clusters_of_different_lengths(spark):
    """Here scores are high enough for the ranges of coordinates to leave rows out."""
    vectors = clustered(1500, spread=0.1, seed=5) * np.random.default_rng(6).uniform(0.2, 3, (1500, 1)).astype(np.float32)
    vectors[40:90] = vectors[0]
    rows = [*vectors, None, [None] * 16, [float("nan")] * 16, [0.0] * 16]
    labels = [int(i) for i in np.random.default_rng(7).integers(0, 3, 1500)] + [0, 0, 0, None]
    df = table(spark, rows, labels)
    con = duckdb.connect()
    embeddings = df.select("vec_id", "embedding", "label").toArrow()
    con.register("embeddings", embeddings)
    want = con.sql(Path(mining.__file__).with_suffix(".sql").read_text().replace("CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END", "label")).fetchall()
    got = mining.hard_negatives(df, F.col("id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) != []


def test_ranges_leave_out_only_rows_that_cannot_reach_the_score():
    vectors = np.floor(256 * clustered(800, spread=0.1).astype(float))
    bucket = mining.Bucket(vectors, np.linalg.norm(vectors, axis=1), np.arange(800), np.zeros(800))
    exact = vectors[:50] @ vectors.T
    least = np.sort(exact, axis=1)[:, -20].astype(np.int64)
    scores = bucket.scores(vectors[:50], bucket.lengths[:50], least)
    assert ((scores == exact) | (exact < least[:, None])).all()
    assert (scores == mining._NONE).any()
