"""Streaming jobs: starting, running to completion, exporting state.

Triggers are passed as keyword dictionaries, for example
``{"processingTime": "5 seconds"}`` for a continuous job that checkpoints
every five seconds, or ``{"availableNow": True}`` to consume what is there
and stop.  Every job writes through a checkpoint, so a stopped or crashed
query restarted on the same checkpoint continues where it left off.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callstream.operators.words import tokenize
from callstream.session import use_rocksdb_state

AVAILABLE_NOW = {"availableNow": True}
EVERY_5_SECONDS = {"processingTime": "5 seconds"}


def start(
    df: DataFrame,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    output_mode: str = "append",
    trigger: dict | None = None,
    partition_by: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query into a file sink at ``path`` (exactly once) or
    into ``foreach_batch``.  Its state, if any, is kept in RocksDB."""
    use_rocksdb_state(df.sparkSession)
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    writer = writer.format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, however long it takes;
    re-raise its failure."""
    query.awaitTermination()


def wait_for_input_consumed(query: StreamingQuery, poll_s: float = 0.5) -> None:
    """Wait until a continuously triggered query has read input and then run
    a trigger that found no new input.

    Unlike ``processAllAvailable`` this also returns for queries whose
    timers keep scheduling batches without input.
    """
    def drained() -> bool:
        rows = [p.get("numInputRows", 0) for p in query.recentProgress]
        first = next((i for i, n in enumerate(rows) if n > 0), None)
        return first is not None and 0 in rows[first:]

    _wait(query, drained, poll_s)


def wait_for_batch_begun_after(query: StreamingQuery, moment: datetime, poll_s: float = 0.5
                               ) -> None:
    """Wait until a micro-batch that began after ``moment`` has been committed."""
    def committed() -> bool:
        last = query.lastProgress
        return bool(last) and datetime.fromisoformat(last["timestamp"]) > moment

    _wait(query, committed, poll_s)


def _wait(query: StreamingQuery, done: Callable[[], bool], poll_s: float) -> None:
    while not done():
        if query.exception() is not None:
            raise query.exception()
        if not query.isActive:
            raise RuntimeError(f"streaming query {query.name or query.id} was stopped")
        time.sleep(poll_s)


def word_totals(lines: DataFrame, value: str = "value", drop_empty: bool = True) -> DataFrame:
    """Running totals per word over a line stream: ``word, cnt``.

    A plain streaming aggregation: partial counts are combined before the
    shuffle and the totals live in the state store.  In update mode each
    trigger emits only the words whose totals changed.
    """
    toks = tokenize(lines, value=value, keep=(), drop_empty=drop_empty)
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def seeded_word_totals(seed: DataFrame, lines: DataFrame, value: str = "value") -> DataFrame:
    """Word totals that start from exported totals ``seed`` (``word, cnt``).

    The seed is a stream too (normally a table read once as a file stream),
    so the saved counts enter the same aggregation state as the new tokens.
    """
    toks = tokenize(lines, value=value, keep=(), drop_empty=True)
    adds = toks.select("word", F.lit(1).cast("long").alias("cnt"))
    return (seed.select("word", F.col("cnt").cast("long")).unionByName(adds)
            .groupBy("word").agg(F.sum("cnt").alias("cnt")))


def export_totals_state(spark: SparkSession, checkpoint: str, key: str = "word",
                        out: str = "cnt") -> DataFrame:
    """Read the per-key totals held in a stopped aggregation's state store.

    Reads the last committed batch of the checkpoint without replaying input.
    """
    state = spark.read.format("statestore").load(checkpoint)
    total = state.schema["value"].dataType.fields[0].name
    return state.select(F.col("key")[key].alias(key), F.col("value")[total].alias(out))
