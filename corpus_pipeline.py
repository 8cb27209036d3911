"""A training corpus from raw documents: filter by quality, drop exact and near copies, mix the sources, pack into sequences.

Each stage reads what the one before it wrote.  The last one writes the token ids
of every piece with its sequence and its place there, which is what a trainer
reads.  Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsmith.llm.exact_dedup import drop_exact_duplicates
from feedsmith.llm.mixing import mix_documents
from feedsmith.llm.near_dedup import drop_near_duplicates
from feedsmith.llm.packing import TOKENIZER, packed
from feedsmith.llm.quality import drop_low_quality
from feedsmith.llm.tables import read_table
from feedsmith.llm.tokenizing import tokenizer_path
from feedsmith.storage import job_dir, new_run_name


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_low_quality(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed(docs, tokenizer_path(TOKENIZER), token_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mixture", source_mixture),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences; every stage's documents stay in a new folder under the session's output folder."""
    out = f"{job_dir(spark, 'corpus')}/{new_run_name()}"
    docs = read_table(spark, folder, "documents")
    for i, (name, stage) in enumerate(STAGES, 1):
        written = f"{out}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
