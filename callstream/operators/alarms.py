"""The unresolved-failure alarm, replayed over a call table in time order.

Per callee, rows are taken in ``(time, order)`` order.  A failed call arms an
idle callee with ``deadline = time + timeout``; a failure while armed changes
nothing; any other outcome disarms.  Before a row is applied, a deadline at or
before its time fires (the timer wins a tie).  After the last row, a deadline
fires if it is at or before the horizon.

Any non-failure resets the callee, and so does a failure that comes at least
``timeout`` after the previous failure (the pending deadline has fired by
then).  The rows therefore fall into independent *bursts*: failures of one
callee with gaps under ``timeout`` and no other outcome between them.  Only
inside a burst is the rule sequential: it is folded over the burst's sorted
failure times.  Neighbours and burst starts come from the block scans of
:mod:`callstream.operators.ordered`, so a hot callee is split by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.session import checkpoint_root

from callstream.operators.ordered import (
    DEFAULT_ROWS_PER_BLOCK,
    running_latest,
    running_next,
    span_from_stats,
    span_stats,
    with_neighbours,
)

# Alarm text: "trigger time: <deadline> phone number: <callee>".
ALARM_TIME_LABEL = "触发的时间："
ALARM_PHONE_LABEL = " 手机号："
# Label under which the streaming job prints alarms: "callee failed for 5 seconds".
ALARM_PRINT_LABEL = "被叫连续5秒失败"


def alarm_message(fired_at: str = "fired_at", callee: str = "call_in") -> F.Column:
    return F.concat(F.lit(ALARM_TIME_LABEL), F.col(fired_at).cast("string"),
                    F.lit(ALARM_PHONE_LABEL), F.col(callee))


# Bursts with at most this many failures are folded in one task; longer ones
# are resolved by pointer doubling across tasks.
DEFAULT_MAX_FOLD = 100_000
_MAX_LONG = (1 << 63) - 1


def alarm_events(
    calls: DataFrame,
    key: str = "call_in",
    time: str = "call_time",
    order: str | Sequence[str] = "seq",
    outcome: str = "call_type",
    fail: str = "fail",
    timeout_ms: int = 5000,
    horizon: int | None = None,
    rows_per_block: int | None = None,
    max_fold: int = DEFAULT_MAX_FOLD,
) -> DataFrame:
    """Rows ``key, fired_at, pending``: one per deadline that fired
    (``fired_at``) and one per deadline still armed at the horizon
    (``pending``).

    ``horizon`` defaults to the largest ``time`` in ``calls``.  Rows with a
    null key are ignored.
    """
    orders = [order] if isinstance(order, str) else list(order)
    # One pass gives the horizon and the block size of the time scans.
    stats = calls.agg(F.max(time).alias("_max"), *span_stats(time)).first()
    if horizon is None:
        horizon = stats["_max"] if stats["_max"] is not None else 0
    _, span = span_from_stats(stats, rows_per_block or DEFAULT_ROWS_PER_BLOCK)
    # Copies of a row tie on (time, order); a row id breaks the tie so the
    # neighbour scan and the burst scan below see the copies in one order.
    rows = calls.where(F.col(key).isNotNull()).select(
        key, time, *orders, F.col(outcome).eqNullSafe(fail).alias("_fail"),
        F.monotonically_increasing_id().alias("_rid"))
    # A deadline beyond 64 bits never fires, so its failure changes nothing.
    rows = rows.where(~F.col("_fail") | (F.col(time) <= F.lit(_MAX_LONG - timeout_ms)))
    rank = [time, *orders, "_rid"]
    near = with_neighbours(rows, key, rank, [time, "_fail"], prev_prefix="prev_",
                           next_prefix="next_", span=span, keep_block=True)
    fails = near.where(F.col("_fail"))
    starts = (~F.col("has_prev") | ~F.col("prev__fail")
              | (F.col(time) >= F.try_add(F.col("prev_" + time), F.lit(timeout_ms))))
    fails = running_latest(fails, key, rank, starts, F.struct(*[F.col(c) for c in rank]),
                           "_burst", span=span)
    fails = fails.select(key, "_burst", F.struct(*[F.col(c) for c in rank]).alias("_node"),
                         F.coalesce(F.col("next_" + time), F.lit(horizon)).alias("_close"),
                         (~F.col("has_next")).alias("_open"))
    # The size check and the fold both read the failures; store them rather
    # than run the scans above twice.
    checkpoint_root(calls.sparkSession)
    fails = fails.checkpoint()
    sizes = fails.groupBy(key, "_burst").agg(F.count(F.lit(1)).alias("_size"))
    long_ids = sizes.where(F.col("_size") > max_fold).select(key, "_burst")
    if long_ids.isEmpty():
        return _fold_bursts(fails, key, time, timeout_ms)
    short = fails.join(long_ids, [key, "_burst"], "left_anti")
    long = fails.join(long_ids, [key, "_burst"], "left_semi")
    return (_fold_bursts(short, key, time, timeout_ms)
            .unionByName(_jump_bursts(long, key, time, timeout_ms, span)))


def _fold_bursts(fails: DataFrame, key: str, time: str, timeout_ms: int) -> DataFrame:
    """Fold each burst's sorted failures in one task (bounded bursts)."""
    bursts = fails.groupBy(key, "_burst").agg(
        F.array_sort(F.collect_list(F.struct("_node", "_close", "_open"))).alias("_rows"))
    folded = F.aggregate(
        "_rows",
        F.struct(F.array().cast("array<bigint>").alias("fired"),
                 F.lit(None).cast("bigint").alias("cur"),
                 F.lit(None).cast("bigint").alias("close"),
                 F.lit(None).cast("boolean").alias("open")),
        lambda acc, r: F.when(
            acc["cur"].isNull() | (r["_node"][time] >= acc["cur"]),
            F.struct(
                F.when(acc["cur"].isNull(), acc["fired"])
                .otherwise(F.concat(acc["fired"], F.array(acc["cur"]))).alias("fired"),
                (r["_node"][time] + F.lit(timeout_ms)).alias("cur"),
                r["_close"].alias("close"), r["_open"].alias("open")),
        ).otherwise(F.struct(acc["fired"].alias("fired"), acc["cur"].alias("cur"),
                             r["_close"].alias("close"), r["_open"].alias("open"))),
    )
    last = bursts.select(key, folded.alias("_f"))
    fires_last = F.col("_f.cur") <= F.col("_f.close")
    events = last.select(
        key,
        F.when(fires_last, F.concat(F.col("_f.fired"), F.array(F.col("_f.cur"))))
        .otherwise(F.col("_f.fired")).alias("_fired"),
        F.when(~fires_last & F.col("_f.open"), F.col("_f.cur")).alias("pending"))
    fired = events.select(key, F.explode("_fired").alias("fired_at"),
                          F.lit(None).cast("bigint").alias("pending"))
    pending = events.where(F.col("pending").isNotNull()).select(
        key, F.lit(None).cast("bigint").alias("fired_at"), "pending")
    return fired.unionByName(pending)


def _jump_bursts(fails: DataFrame, key: str, time: str, timeout_ms: int, span: float
                 ) -> DataFrame:
    """Resolve long bursts exactly without gathering them.

    Each failure links to the next failure that re-arms after it: the first
    one at or after its own time plus the timeout.  The armed failures of a
    burst are the chain of links from its first failure.  Pointer doubling
    finds the chain in a logarithmic number of distributed joins: round ``i``
    extends the known prefix (links ``0 .. 2^i - 1`` from the start) by the
    ``2^i``-step jumps of its nodes, and squares the jump table.  Every round
    is checkpointed to the session's checkpoint folder to cut the lineage.
    """
    f = fails.withColumn("_bk", F.struct(key, "_burst"))
    at = F.col("_node")[time]
    targets = f.select("_bk", at.alias("_at"), F.lit(1).alias("_kind"), "_node",
                       F.lit(True).alias("_target"))
    queries = f.select("_bk", (at + F.lit(timeout_ms)).alias("_at"), F.lit(0).alias("_kind"),
                       "_node", F.lit(False).alias("_target"))
    links = (running_next(targets.unionByName(queries), "_bk", ["_at", "_kind", "_node"],
                          F.col("_target"), F.col("_node"), "_to", span=span)
             .where(~F.col("_target") & F.col("_to").isNotNull())
             .select(F.col("_node").alias("_from"), "_to")).checkpoint()
    chain = f.groupBy("_bk").agg(F.min("_node").alias("_node")).checkpoint()
    grown = chain
    while True:
        grown = (grown.join(links, grown["_node"] == links["_from"])
                 .select("_bk", F.col("_to").alias("_node"))).checkpoint()
        if grown.isEmpty():
            break
        chain = chain.unionByName(grown).checkpoint()
        grown = chain
        a, b = links.alias("a"), links.alias("b")
        links = (a.join(b, F.col("a._to") == F.col("b._from"))
                 .select(F.col("a._from").alias("_from"), F.col("b._to").alias("_to"))
                 ).checkpoint()
    ends = f.groupBy("_bk").agg(
        F.max("_node").alias("_last_fail"),
        F.max_by(F.struct("_close", "_open"), "_node").alias("_end"))
    lasts = chain.groupBy("_bk").agg(F.max("_node").alias("_last"))
    deadline = F.col("_node")[time] + F.lit(timeout_ms)
    is_last = F.col("_node") == F.col("_last")
    fires = ~is_last | (deadline <= F.col("_end._close"))
    res = chain.join(lasts, "_bk").join(ends, "_bk")
    return res.select(
        F.col("_bk")[key].alias(key),
        F.when(fires, deadline).alias("fired_at"),
        F.when(is_last & ~fires & F.col("_end._open"), deadline).alias("pending"))


def unresolved_failures(
    calls: DataFrame,
    key: str = "call_in",
    time: str = "call_time",
    order: str | Sequence[str] = "seq",
    outcome: str = "call_type",
    fail: str = "fail",
    timeout_ms: int = 5000,
    horizon: int | None = None,
    rows_per_block: int | None = None,
    max_fold: int = DEFAULT_MAX_FOLD,
) -> DataFrame:
    """Alarms ``call_in, fired_at, message`` for failures left unresolved.

    ``horizon`` defaults to the largest ``time`` in ``calls``.  Rows with a
    null key are ignored.
    """
    events = alarm_events(calls, key, time, order, outcome, fail, timeout_ms, horizon,
                          rows_per_block, max_fold)
    fired = events.where(F.col("fired_at").isNotNull())
    return fired.select(key, "fired_at", alarm_message("fired_at", key).alias("message"))
