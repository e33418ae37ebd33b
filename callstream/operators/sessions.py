"""Dial sessions: a caller's consecutive attempts at one callee.

Callers retry a callee seconds apart after a failed, busy or barred call.  A
session of a (caller, callee) pair is a run of its calls in ``(time, order)``
order that ends with a successful call or with a gap longer than
``max_gap_ms``.  Copies of a row (equal ``order``, from a retried append)
count once.

Neighbours and session starts come from the block scans of
:mod:`callstream.operators.ordered`, so an auto-dialer hammering one number is
split by time; the per-session figures are map-side combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.operators.ordered import (
    DEFAULT_ROWS_PER_BLOCK,
    running_latest,
    span_from_stats,
    span_stats,
    with_neighbours,
)


def dial_sessions(
    calls: DataFrame,
    max_gap_ms: int = 60_000,
    order: str = "seq",
    success: str = "success",
    rows_per_block: int | None = None,
) -> DataFrame:
    """One row per session: ``call_out, call_in, started_at, attempts,
    span_ms, succeeded`` (whether its last call succeeded).

    Rows with a null caller or callee are ignored.
    """
    _, span = span_from_stats(calls.agg(*span_stats("call_time")).first(),
                              rows_per_block or DEFAULT_ROWS_PER_BLOCK)
    rows = (calls.where(F.col("call_out").isNotNull() & F.col("call_in").isNotNull())
            .select(F.struct("call_out", "call_in").alias("_pair"), "call_time", order,
                    F.col("call_type").eqNullSafe(success).alias("_ok"),
                    # Breaks ties between copies so both scans order them alike.
                    F.monotonically_increasing_id().alias("_rid")))
    rank = ["call_time", order, "_rid"]
    near = with_neighbours(rows, "_pair", rank, ["call_time", order, "_ok"], span=span,
                           keep_block=True)
    copy = F.col("has_prev") & (F.col("prev_" + order) == F.col(order))
    starts = ~copy & (~F.col("has_prev") | F.col("prev__ok")
                      | (F.col("call_time") - F.col("prev_call_time") > F.lit(max_gap_ms)))
    marked = running_latest(near.withColumn("_copy", copy), "_pair", rank, starts,
                            F.struct(*[F.col(c) for c in rank]), "_session", span=span)
    real = marked.where(~F.col("_copy"))
    sessions = real.groupBy("_pair", "_session").agg(
        F.min("call_time").alias("started_at"),
        F.count(F.lit(1)).alias("attempts"),
        (F.max("call_time") - F.min("call_time")).alias("span_ms"),
        F.max_by("_ok", F.struct(*[F.col(c) for c in rank])).alias("succeeded"))
    return sessions.select(F.col("_pair.call_out").alias("call_out"),
                           F.col("_pair.call_in").alias("call_in"),
                           "started_at", "attempts", "span_ms", "succeeded")
