"""Text and table outputs, batch and per micro-batch.

Per-micro-batch writers put each batch in its own ``batch_id=<n>`` folder and
overwrite that folder if the batch is run again after a failure, so a batch
is stored exactly once however often it is retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_single_text(lines: DataFrame, path: str, value: str = "value") -> str:
    """Write one UTF-8 text file (inside the folder ``path``), one row per line.

    Gathering into one file is what the single-file export asks for.  Only the
    write is a single task: the rows are made in parallel and then moved.
    """
    lines.select(value).repartition(1).write.mode("overwrite").option("encoding", "UTF-8").text(path)
    return path


def batch_folder_writer(path: str, partition_by: str | None = None
                        ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each micro-batch as Parquet in
    ``path/batch_id=<n>``, replacing that folder when the batch is retried."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All micro-batches stored by :func:`batch_folder_writer`, with ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(changes: DataFrame, key: str, value: str, version: str = "batch_id"
                   ) -> DataFrame:
    """Current contents of an upsert changelog: each key's value from its
    latest version."""
    return changes.groupBy(key).agg(F.max_by(value, version).alias(value))
