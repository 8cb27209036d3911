"""Token counts of whole texts under a byte-level BPE tokenizer; only the counts leave the workers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.tables import read_table, texts
from feedsmith.llm.textbytes import parts
from feedsmith.llm.tokenizing import PieceEncoder, split_at_spaces, tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024


@lru_cache(1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path, len, prefix=" ")


def _counter(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for part in parts(batch, "text"):
                cut = [split_at_spaces(text) for text in part["text"].to_pylist()]
                starts = [pieces.pop(0) for pieces in cut]
                encoder.learn(set().union(*cut), starts)
                known, first = encoder.known, encoder.first
                n = [first[start] + sum(map(known.__getitem__, rest)) for start, rest in zip(starts, cut, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_bytes"], pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return count


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens than ``limit``) of every row.

    ``tokenizer`` is the path of a byte-level BPE file, there on every executor.
    No tokens are added; NULL counts as the empty text, which has none.
    """
    sized = texts(docs, doc_id, text).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = sized.mapInArrow(_counter(tokenizer), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts(read_table(spark, folder, "documents"), tokenizer_path(TOKENIZER))
