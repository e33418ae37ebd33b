"""Session helpers: scratch locations for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_STATE_KEY = "spark.sql.streaming.stateStore"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the session names for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  A local-mode session without one gets a fresh
    temporary folder, which is then recorded in the session; a cluster
    session without one is an error, because a machine-local folder would
    not be visible to the executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster "
            "before running streaming or checkpointed jobs"
        )
    root = tempfile.mkdtemp(prefix="callstream-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a frame below ``folder`` and read it back, which cuts its lineage.

    The shuffle files of the write are of no use after it.  Spark removes them at
    once, not when it next collects garbage, so those of several steps do not pile up.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP_KEY)
    conf.set(_CLEANUP_KEY, "true")
    try:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
    finally:
        conf.set(_CLEANUP_KEY, before)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep the state of streams that start from now on in RocksDB.

    State then lies on the executors' disks instead of their heap, and each
    batch saves only what it changed.  A provider that the session names is kept.
    """
    if not spark.conf.get(_STATE_KEY + ".providerClass", None):
        spark.conf.set(_STATE_KEY + ".providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        spark.conf.set(_STATE_KEY + ".rocksdb.changelogCheckpointing.enabled", "true")
