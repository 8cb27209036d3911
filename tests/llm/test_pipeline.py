"""The corpus pipeline on made-up documents: each stage's decisions take effect, on whole rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.helpers import DOCUMENTS, made_up_words


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("corpus"))


def test_stages_drop_what_they_should_and_keep_the_rest(spark, folder):
    clean = [" ".join(made_up_words(150, i)) for i in range(60)]
    near = clean[3] + " more"
    noise = [" ".join(w + "$$$" for w in made_up_words(150, 100 + i)) for i in range(6)]
    texts = [*clean, clean[5].upper(), near, *noise, None, "", "short"]
    rows = [(i, t, "en", ("web", "books", None)[i % 3], None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        path = f"{folder}/{len(left)}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        left[name] = {r.doc_id for r in docs.collect()}
    assert left["quality rules"] == set(range(62))
    assert left["exact copies"] == set(range(62)) - {5}
    assert left["near copies"] == set(range(61)) - {5}
    assert left["source mixture"] <= left["near copies"]


def test_whole_run_packs_documents(spark, folder):
    rows = [(i, " ".join(made_up_words(80 + i, i)), "en", "web", None) for i in range(40)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/tables/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{folder}/tables").toPandas()
    assert set(packed.doc_id) <= set(range(40)) and len(packed) >= 35
    for piece in packed.itertuples():
        assert len(piece.token_ids) == piece.length and zlib.crc32(np.array(piece.token_ids, "<u4").tobytes()) == piece.ids_crc32
    for _, pieces in packed.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert (pieces.offset.to_numpy()[1:] == pieces.length.cumsum().to_numpy()[:-1]).all() and pieces.length.sum() <= 4096


def test_pipeline_without_documents(spark, folder):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{folder}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").isEmpty()
