"""Grouped sums over the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.functions.calls import hour_bucket


def outcome_counts(calls: DataFrame) -> DataFrame:
    """Rows per ``call_type`` exactly as stored (null is its own group)."""
    return calls.groupBy("call_type").agg(F.count(F.lit(1)).alias("calls"))


def talk_time_per_caller(calls: DataFrame) -> DataFrame:
    """Rows and summed ``duration`` per ``call_out`` (null is its own group)."""
    return calls.groupBy("call_out").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration"))


def failures_per_callee(calls: DataFrame, fail: str = "fail") -> DataFrame:
    """Failed rows per non-null ``call_in``; the filter runs before the shuffle."""
    return (calls.where(F.col("call_type").eqNullSafe(fail) & F.col("call_in").isNotNull())
            .groupBy("call_in").agg(F.count(F.lit(1)).alias("failures")))


def hourly_call_counts(calls: DataFrame) -> DataFrame:
    """Rows per UTC hour bucket of ``call_time`` (``yyyy-MM-dd--HH``)."""
    return (calls.groupBy(hour_bucket("call_time").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("calls")))
