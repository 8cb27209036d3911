"""Keeping a streaming aggregate as a table that survives restarts.

A stateful streaming query keeps its state and progress in its checkpoint
folder, so a restart resumes where it stopped.  Its updates (the new value
of every key that changed in a micro-batch) are appended to a Parquet
changelog, tagged with the micro-batch id.  The current table is the latest
update of each key.  A micro-batch that is run again after a failure writes
the same rows with the same id, so reading stays exact without deleting
anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch_id"


def _append_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_dir)

    return write


def start_changelog(
    updates: DataFrame,
    checkpoint_dir: str,
    table_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``updates`` (a streaming aggregate) in update mode, appending to the changelog.

    The changelog gets an empty file first, so that it can be read as a typed
    table before anything has arrived.  ``available_now`` processes what has arrived and stops; otherwise the query
    keeps running, triggered every ``processing_time``.
    """
    empty = updates.sparkSession.createDataFrame([], updates.schema)
    empty.withColumn(BATCH_COLUMN, F.lit(0).cast("bigint")).write.mode("append").parquet(table_dir)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_append_batch(table_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_table(spark: SparkSession, table_dir: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The latest row of each key in a changelog."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(table_dir)
    window = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    latest = log.withColumn("__rank", F.row_number().over(window)).where(F.col("__rank") == 1)
    return latest.drop("__rank", BATCH_COLUMN)


def compact_changelog(spark: SparkSession, table_dir: str, keys: Sequence[str], out_dir: str) -> str:
    """Write the current table of a changelog as a new changelog folder; return its path.

    The new folder holds one row per key, tagged with the latest micro-batch
    id, so later reads rank only that and the batches appended after it.  The
    old folder is left as it is; point the stream's sink at the new one on its
    next start.
    """
    log = spark.read.parquet(table_dir)
    window = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    latest = log.withColumn("__rank", F.row_number().over(window)).where(F.col("__rank") == 1).drop("__rank")
    latest.write.mode("errorifexists").parquet(out_dir)
    return out_dir
