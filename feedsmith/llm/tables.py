"""Reading the columns an operation works on, and keeping intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.storage import checkpoint_root, new_run_name

HOT_KEYS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *more: Column) -> DataFrame:
    """``doc_id`` and ``text`` of every document, a NULL text as the empty one, and ``more`` columns."""
    text_or_empty = F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")
    return docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), text_or_empty, *more)


def saved(df: DataFrame) -> DataFrame:
    """The table as written to the session's checkpoint folder: computed once, and safe when executors are lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``saved``, as compressed Parquet: for tables with many rows of small numbers.

    The files stay in a new folder below the checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{new_run_name()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, keys: DataFrame, key: str, n: str, total: int) -> DataFrame:
    """``rows`` with the columns of the one row of ``keys`` that has their ``key``; ``n`` counts the rows of each key.

    ``total`` is the sum of ``n``.  Keys with at least one in ``HOT_KEYS`` of all rows,
    so at most that many, go to every task, and their rows stay where they are.
    All others are shuffled, and none of them can fill a task.
    """
    hot = F.col(n) * HOT_KEYS >= total
    often = F.broadcast(keys.where(hot))
    seldom = rows.join(F.broadcast(keys.where(hot).select(key)), key, "left_anti").join(keys.where(~hot), key)
    return rows.join(often, key).unionByName(seldom)


def remainder(doc_id: str, n: int) -> Column:
    """CRC-32 of the id as text, modulo ``n``: a fixed split of documents into folds (NULL ids count as an empty text)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % n
