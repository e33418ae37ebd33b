"""The unresolved-failure alarm on the wall clock, as a keyed stateful stream.

A failure arms ``now + timeout``; the alarm fires when that passes without another
outcome.  All calls of a micro-batch arrive at one moment, so only a callee's last
failure and its last other outcome matter.  Each Arrow batch is reduced to these
two; a callee's calls are never gathered.

Callees are dealt over a fixed number of parts, whose state holds the deadlines of
those that wait.  So a batch costs a call of the function per part, not per callee.
"""

from __future__ import annotations

import time as _time
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from callstream.operators.alarms import alarm_message

_OUT = StructType([StructField("call_in", StringType()), StructField("fired_at", LongType())])
_STATE = StructType([StructField("callees", ArrayType(StringType())),
                     StructField("deadlines", ArrayType(LongType()))])
#: Parts that callees are dealt over.  A checkpoint is bound to it.
PARTS = 1024


def _latest(calls: pd.DataFrame, order: list[str]) -> pd.DataFrame:
    """The last failure and the last other outcome of each callee, in ``order``.
    Of the two at the same place, the failure comes first."""
    calls = calls.dropna(subset=order).sort_values(
        [*order, "_fail"], ascending=[True] * len(order) + [False])
    return calls.drop_duplicates(["call_in", "_fail"], keep="last")


def failure_alarms_processing_time(
    calls: DataFrame,
    order: Sequence[str] = ("seq",),
    timeout_ms: int = 5000,
    fail: str = "fail",
) -> DataFrame:
    """Alarms 5 s of wall-clock time after a callee's first failure unless
    another outcome arrives first.  ``fired_at`` is the wall-clock deadline
    in epoch milliseconds.  Rows of a micro-batch are applied in ``order``.
    """
    order = list(order)
    rows = (calls.where(F.col("call_in").isNotNull())
            .select("call_in", *order, F.col("call_type").eqNullSafe(fail).alias("_fail"),
                    F.pmod(F.xxhash64("call_in"), F.lit(PARTS)).alias("_part")))

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState):
        callees, deadlines = state.get if state.exists else ([], [])
        pending = pd.Series(deadlines, index=pd.Index(callees, dtype=object), dtype="int64")
        now = int(_time.time() * 1000)
        fired, pending = pending[pending <= now], pending[pending > now]
        if not state.hasTimedOut:
            latest = None
            for frame in frames:
                latest = _latest(frame if latest is None else pd.concat([latest, frame]), order)
            pending = pending.drop(latest.loc[~latest["_fail"], "call_in"], errors="ignore")
            last = latest.drop_duplicates("call_in", keep="last")
            armed = last.loc[last["_fail"] & ~last["call_in"].isin(pending.index), "call_in"]
            pending = pd.concat([pending, pd.Series(now + timeout_ms, index=armed, dtype="int64")])
        if pending.empty:
            state.remove()
        else:
            state.update((pending.index.tolist(), pending.tolist()))
            state.setTimeoutDuration(max(int(pending.min()) - now, 1))
        if len(fired):
            yield pd.DataFrame({"call_in": fired.index, "fired_at": fired.to_numpy()})

    fired = rows.groupBy("_part").applyInPandasWithState(
        step, _OUT, _STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)
    return fired.select("call_in", "fired_at", alarm_message().alias("message"))
