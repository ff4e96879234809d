"""Where jobs put shared intermediate and result folders.

On a cluster, ``spark.checkpoint.dir`` names storage that every executor can
reach (HDFS, an object store). Result folders, staged tables and streaming
checkpoints go below it. A local session without the setting gets a fresh
folder of its own, which is what tests and single-machine runs need; a
cluster session without it is an error, because a machine-local folder would
not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder of this session, setting one up for local runs."""
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="fleetstats-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared folder, unique per call."""
    return f"{shared_folder(spark)}/fleetstats/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
