"""Where jobs keep what they write: a shared folder named by the Spark session.

On a cluster every executor must see the folders a job writes, so jobs place
their output, stream state and lineage checkpoints under the session's
``spark.checkpoint.dir`` (a shared file system path).  Only a local session
without that setting gets a fresh folder of its own, which is also set as its
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.feedsmith.outputDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for a local session that has none."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
    root = tempfile.mkdtemp(prefix="feedsmith-")
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Root folder for job output: ``spark.feedsmith.outputDir``, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/feedsmith"


def new_run_name() -> str:
    """A name that sorts by creation time and never repeats: ``run-<UTC time>-<random>``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder a named job writes under: ``<output root>/<job>``."""
    return f"{output_root(spark)}/{job}"
