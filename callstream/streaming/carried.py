"""Ordered per-key scans on streams, with each key's carry in Spark's state store.

What a row needs from earlier micro-batches is one number for its key: a total,
the last call time or the first one.  A scan therefore runs as two queries:

1. *Staging* stores the rows of every micro-batch and one summary for each key in
   it.  Summaries are combined map-side, so a frequent key costs no more than others.
2. *Results* streams the summaries through a keyed processor whose RocksDB state
   holds the carry, and joins what each key carries into a batch with the rows of
   that batch.  Those are scanned with the block-parallel operators of
   :mod:`callstream.operators.ordered`, so no task gets a whole frequent key.

Both queries resume from their checkpoints.  A batch that is staged again after a
failure replaces its folder, and the state skips summaries that it has applied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from callstream.operators.ordered import (
    DEFAULT_ROWS_PER_BLOCK,
    block_span,
    running_total,
    since_first,
    since_previous,
)
from callstream.sources.tables import ANY_AGE
from callstream.streaming import jobs

Deliver = Callable[[DataFrame, int], None]

#: Sorts before every row of a batch.
_BEFORE_ALL = -(1 << 63)


def _sum(carried: int | None, value: int | None) -> int | None:
    return value if carried is None else carried + (value or 0)


def _last(carried: int | None, value: int | None) -> int | None:
    return value


def _first(carried: int | None, value: int | None) -> int | None:
    return value if carried is None else carried


class Carry(StatefulProcessor):
    """Keeps one number per key and gives, for every batch of the key, the number
    as it was before that batch."""

    def __init__(self, merge: Callable[[int | None, int | None], int | None]) -> None:
        self.merge = merge

    def init(self, handle: Any) -> None:
        self.state = handle.getValueState("carried", "batch_id INT, value BIGINT")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        done, carried = self.state.get() or (-1, None)
        for row in sorted(rows, key=lambda r: r["batch_id"]):
            if row["batch_id"] > done:
                yield Row(key=key[0], batch_id=row["batch_id"], carried=carried)
                done, carried = row["batch_id"], self.merge(carried, row["value"])
        self.state.update((done, carried))


@dataclass(frozen=True)
class KeyedScan:
    """An ordered scan per key: ``summary`` aggregates a key's rows of a batch,
    ``merge`` adds that to the carry, and ``finish`` makes the results from the
    rows and ``key, batch_id, carried``; of other keys than these, rows may be left out."""

    key: str
    summary: Column
    merge: Callable[[int | None, int | None], int | None]
    finish: Callable[[DataFrame, DataFrame], DataFrame]


def running_totals(key: str, order: Sequence[str], out: str, emit: Sequence[str],
                   value: str | None = None, rows_per_block: int | None = None) -> KeyedScan:
    """Every row's columns ``emit`` with ``out``, its key's total so far (``value``
    summed, or rows counted)."""

    def finish(rows: DataFrame, carried: DataFrame) -> DataFrame:
        local = running_total(rows, [key, "batch_id"], order, value, out="_local",
                              rows_per_block=rows_per_block)
        total = F.col("_local") + F.coalesce("carried", F.lit(0))
        return local.join(carried, [key, "batch_id"]).select(*emit, total.alias(out))

    weight = F.count(F.lit(1)) if value is None else F.sum(F.col(value).cast("long"))
    return KeyedScan(key, weight, _sum, finish)


def intervals(anchor: str = "previous", key: str = "call_out", order: str = "seq",
              time: str = "call_time", out: str = "interval_ms",
              rows_per_block: int | None = None) -> KeyedScan:
    """Time since the key's previous row (``anchor="previous"``, zero gaps dropped) or
    since its first row with a non-zero time (``anchor="first"``): ``order, key, out``."""
    if anchor not in ("previous", "first"):
        raise ValueError("anchor must be 'previous' or 'first'")

    def finish(rows: DataFrame, carried: DataFrame) -> DataFrame:
        # The carried time is one more row, before all others of its key and batch.
        own = F.struct("batch_id", key).alias("_own")
        rows = (rows.join(carried.select(key, "batch_id"), [key, "batch_id"], "left_semi")
                .select(order, own, time))
        earlier = carried.where("carried IS NOT NULL").select(
            F.lit(_BEFORE_ALL).alias(order), own, F.col("carried").alias(time))
        both = earlier.unionByName(rows)
        if anchor == "first":
            found = since_first(both, "_own", order, time, out)
        else:  # blocks are sized without the carried rows, which would stretch them
            _, span = block_span(rows, order, rows_per_block or DEFAULT_ROWS_PER_BLOCK)
            found = since_previous(both, "_own", order, time, out, span=span)
        return (found.where(F.col(order) != _BEFORE_ALL)
                .select(order, F.col("_own")[key].alias(key), out))

    if anchor == "first":
        timed = F.when(F.col(time) != 0, F.col(order))
        return KeyedScan(key, F.min_by(time, timed), _first, finish)
    return KeyedScan(key, F.max_by(time, order), _last, finish)


def _make_folder(spark: SparkSession, path: str) -> None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jvm_path)


def stage_batches(scan: KeyedScan, folder: str) -> Deliver:
    """A ``foreachBatch`` function that stores a micro-batch and its summaries."""

    def stage(batch: DataFrame, batch_id: int) -> None:
        rows = f"{folder}/rows/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(rows)
        summary = (batch.sparkSession.read.schema(batch.schema).parquet(rows)
                   .where(F.col(scan.key).isNotNull())
                   .groupBy(F.col(scan.key).alias("key")).agg(scan.summary.alias("value")))
        summary.write.mode("overwrite").parquet(f"{folder}/summaries/batch_id={batch_id}")

    return stage


def start_results(spark: SparkSession, scan: KeyedScan, folder: str, deliver: Deliver,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start the query from staged batches to results, which ``deliver`` receives
    per micro-batch as a ``foreachBatch`` function would."""
    _make_folder(spark, f"{folder}/summaries")
    summaries = (spark.readStream.schema("key STRING, value BIGINT, batch_id INT")
                 .option("maxFileAge", ANY_AGE).parquet(f"{folder}/summaries"))
    carried = summaries.groupBy("key").transformWithState(
        Carry(scan.merge), "key STRING, batch_id INT, carried BIGINT", "Append", "None")

    def join(found: DataFrame, batch_id: int) -> None:
        found = found.withColumnRenamed("key", scan.key).persist()  # read twice, state applied once
        staged = [r.batch_id for r in found.select("batch_id").distinct().collect()]
        if staged:
            rows = found.sparkSession.read.parquet(f"{folder}/rows").where(F.col("batch_id").isin(staged))
            deliver(scan.finish(rows, found), batch_id)
        found.unpersist()

    return jobs.start(carried, f"{folder}/results-checkpoint", foreach_batch=join, trigger=trigger)


def start_scan(rows: DataFrame, scan: KeyedScan, folder: str, deliver: Deliver,
               trigger: dict | None = None, wrap: Callable[[Deliver], Deliver] = lambda f: f
               ) -> list[StreamingQuery]:
    """Start both queries of ``scan`` over the stream ``rows``.

    ``folder`` keeps their checkpoints and staged rows; started again with the
    same one, the scan goes on where it stopped.  ``wrap`` may put steps around
    the staging of each micro-batch.  With an ``availableNow`` trigger staging is
    finished before the results start, so one run gives all results.
    """
    folder = folder.rstrip("/")
    staging = jobs.start(rows, f"{folder}/staging-checkpoint", trigger=trigger,
                         foreach_batch=wrap(stage_batches(scan, folder)))
    if (trigger or jobs.AVAILABLE_NOW) == jobs.AVAILABLE_NOW:
        jobs.run_to_end(staging)
    return [staging, start_results(rows.sparkSession, scan, folder, deliver, trigger)]
