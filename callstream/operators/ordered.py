"""Ordered per-key scans that stay parallel when one key is very large.

A window partitioned by key alone sends every row of a key to one task, so a
hot key (a hotline callee, a very common word) would be sorted by a single
task.  These operators cut each key's rows into *blocks* of the order column
instead.  Each block is scanned by its own window, and what a block needs
from the blocks before (or after) it - a running offset, the last value, the
next value - comes from a small per-(key, block) summary that is itself
scanned per key.  A block holds at most about ``rows_per_block`` rows of all
keys together, so no task sees more than that many rows of a key, and the
summary of a key has one row per block.

Rows with a null key are dropped by every operator here.
"""

from __future__ import annotations

import math
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callstream.functions.calls import wrapped_difference

DEFAULT_ROWS_PER_BLOCK = 1 << 20

BLOCK = "_block"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def block_span(df: DataFrame, order: str, rows_per_block: int) -> tuple[float, float]:
    """Choose ``(origin, span)`` so a block of ``order`` holds about
    ``rows_per_block`` rows.

    Uses the 1st and 99th percentiles of ``order`` rather than its extremes, so
    a few outliers (a clock reset to 0, a very late row) do not stretch the
    blocks; the outliers just fall into blocks of their own.
    """
    stats = df.agg(*span_stats(order)).first()
    return span_from_stats(stats, rows_per_block)


def span_stats(order: str) -> list[Column]:
    """Aggregates :func:`span_from_stats` needs; combine them with others to
    size blocks in the same pass."""
    return [F.percentile_approx(F.col(order), [0.01, 0.99], 10000).alias("_q"),
            F.count(F.col(order)).alias("_n")]


def span_from_stats(stats, rows_per_block: int) -> tuple[float, float]:
    n = stats["_n"] or 0
    if n == 0 or stats["_q"] is None:
        return 0.0, 1.0
    lo, hi = float(stats["_q"][0]), float(stats["_q"][1])
    width = max(hi - lo, 1.0)
    span = max(1.0, math.ceil(width * rows_per_block / max(n * 0.98, 1.0)))
    return lo, span


def with_block(df: DataFrame, order: str, rows_per_block: int | None = None,
               span: float | None = None, origin: float = 0.0) -> DataFrame:
    """Add the block number ``floor((order - origin) / span)`` as ``_block``."""
    if span is None:
        origin, span = block_span(df, order, rows_per_block or DEFAULT_ROWS_PER_BLOCK)
    return df.withColumn(
        BLOCK, F.floor((F.col(order) - F.lit(origin)) / F.lit(float(span))).cast("long"))


def _blocked(df: DataFrame, key: str, order: str, rows_per_block: int | None,
             span: float | None) -> DataFrame:
    """Rows with a key, with their block; a block column already present
    (from a previous scan of the same rows) is kept."""
    present = df.where(F.col(key).isNotNull())
    if BLOCK in df.columns:
        return present
    return with_block(present, order, rows_per_block, span)


def running_total(
    df: DataFrame,
    key: str | Sequence[str],
    order: str | Sequence[str],
    value: Column | str | None = None,
    out: str = "total",
    rows_per_block: int | None = None,
    span: float | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows at or before each
    row in ``order``.  With no ``value`` it counts rows.

    Rows that tie on ``order`` are summed one after the other in an unspecified
    order, so ties should be identical rows.
    """
    keys, orders = _names(key), _names(order)
    weight = F.lit(1).cast("long") if value is None else (
        F.col(value) if isinstance(value, str) else value)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    d = with_block(df.where(present), orders[0], rows_per_block, span).withColumn("_w", weight)
    sums = d.groupBy(*keys, BLOCK).agg(F.sum("_w").alias("_block_sum"))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, BLOCK,
                          F.coalesce(F.sum("_block_sum").over(earlier), F.lit(0)).alias("_offset"))
    upto = (Window.partitionBy(*keys, BLOCK).orderBy(*orders)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (d.join(offsets, [*keys, BLOCK])
            .withColumn(out, F.sum("_w").over(upto) + F.col("_offset"))
            .drop(BLOCK, "_w", "_offset"))


def with_neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    prev_prefix: str | None = "prev_",
    next_prefix: str | None = None,
    rows_per_block: int | None = None,
    span: float | None = None,
    keep_block: bool = False,
) -> DataFrame:
    """Add the ``carry`` columns of each row's previous and/or next row of the
    same key in ``order``, as ``prev_<col>`` / ``next_<col>``.

    Also adds ``has_prev`` / ``has_next``.  Rows of a key are scanned in
    blocks of ``order[0]``; the neighbour across a block boundary comes from
    the per-block first/last row.  With ``keep_block`` the block column stays,
    so a following block scan of the same rows reuses their partitioning.
    """
    carry = list(carry)
    d = with_block(df.where(F.col(key).isNotNull()), order[0], rows_per_block, span)
    rank = F.struct(*[F.col(o) for o in order])
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    summary = d.groupBy(key, BLOCK).agg(
        F.max_by(payload, rank).alias("_last"),
        F.min_by(payload, rank).alias("_first"),
    )
    by_block = Window.partitionBy(key).orderBy(BLOCK)
    summary = summary.select(
        key, BLOCK,
        F.lag("_last").over(by_block).alias("_carry_prev"),
        F.lead("_first").over(by_block).alias("_carry_next"),
    )
    w = Window.partitionBy(key, BLOCK).orderBy(*order)
    j = d.join(summary, [key, BLOCK])
    adds: list[Column] = []
    if prev_prefix is not None:
        inner = F.lag(payload, 1).over(w)
        prev = F.coalesce(inner, F.col("_carry_prev"))
        j = j.withColumn("_prev", prev)
        adds += [F.col("_prev").isNotNull().alias("has_prev")]
        adds += [F.col("_prev")[c].alias(prev_prefix + c) for c in carry]
    if next_prefix is not None:
        inner = F.lead(payload, 1).over(w)
        nxt = F.coalesce(inner, F.col("_carry_next"))
        j = j.withColumn("_next", nxt)
        adds += [F.col("_next").isNotNull().alias("has_next")]
        adds += [F.col("_next")[c].alias(next_prefix + c) for c in carry]
    return j.select(*df.columns, *([BLOCK] if keep_block else []), *adds)


def since_previous(
    df: DataFrame,
    key: str = "call_out",
    order: str = "seq",
    time: str = "call_time",
    out: str = "interval_ms",
    drop_zero: bool = True,
    rows_per_block: int | None = None,
    span: float | None = None,
) -> DataFrame:
    """Time since the key's previous row in arrival order.

    A key's first row gives nothing; with ``drop_zero`` zero gaps are dropped
    too (so the second copy of a repeated row vanishes).  Gaps follow arrival
    order, not time, so negative values occur and are kept.
    Returns ``order, key, out``.
    """
    n = with_neighbours(df.select(order, key, time), key, [order], [time],
                        rows_per_block=rows_per_block, span=span)
    res = (n.where(F.col("has_prev"))
           .select(order, key, wrapped_difference(time, "prev_" + time).alias(out)))
    return res.where(F.col(out) != 0) if drop_zero else res


def since_first(
    df: DataFrame,
    key: str = "call_out",
    order: str = "seq",
    time: str = "call_time",
    out: str = "interval_ms",
) -> DataFrame:
    """Time since the key's first row with a non-zero time (the anchor).

    The anchor row and the rows before it give nothing; every later row in
    arrival order gives ``time - anchor``, zero and negative values kept.
    Copies of the anchor row (equal ``order``) come after it and give 0.
    Returns ``order, key, out``.

    The anchor is a grouped aggregate per key, combined map-side, so a hot key
    costs no more than any other.  Rows are joined back to it once (one
    shuffle of the rows, which adaptive execution can split when a key is
    skewed); the later rows and the few copies of anchor rows are two filters
    over that join, and only the copies are numbered.
    """
    d = df.where(F.col(key).isNotNull()).select(order, key, time)
    anchors = (d.where(F.col(time) != 0).groupBy(key)
               .agg(F.min(order).alias("_aseq"), F.min_by(time, order).alias("_atime")))
    j = d.join(anchors, key)
    later = j.where(F.col(order) > F.col("_aseq"))
    copies = (j.where(F.col(order) == F.col("_aseq"))
              .withColumn("_copy", F.row_number().over(
                  Window.partitionBy(key, order).orderBy(time)))
              .where(F.col("_copy") > 1))
    cols = [order, key, wrapped_difference(time, "_atime").alias(out)]
    return later.select(*cols).unionByName(copies.select(*cols))


def running_latest(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    marked: Column,
    value: Column,
    out: str,
    rows_per_block: int | None = None,
    span: float | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the latest row at or before each row (in
    ``order``, same key) for which ``marked`` holds; null if none.

    ``value`` must grow with ``order`` (for example a struct of the order
    columns), because the scan keeps the running maximum of the marked values.
    """
    d = _blocked(df, key, order[0], rows_per_block, span)
    d = d.withColumn("_mark", F.when(marked, value))
    summary = d.groupBy(key, BLOCK).agg(F.max("_mark").alias("_block_max"))
    earlier = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, BLOCK, F.max("_block_max").over(earlier).alias("_carry"))
    upto = (Window.partitionBy(key, BLOCK).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (d.join(summary, [key, BLOCK])
            .withColumn(out, F.coalesce(F.max("_mark").over(upto), F.col("_carry")))
            .drop(BLOCK, "_mark", "_carry"))


def running_next(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    marked: Column,
    value: Column,
    out: str,
    rows_per_block: int | None = None,
    span: float | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the earliest row at or after each row (in
    ``order``, same key) for which ``marked`` holds; null if none.

    ``value`` must grow with ``order``: the scan keeps the running minimum of
    the marked values from the end of the key back to each row.  It runs backwards
    because a frame that ends with its partition is read anew for every row.
    """
    d = _blocked(df, key, order[0], rows_per_block, span)
    d = d.withColumn("_mark", F.when(marked, value))
    summary = d.groupBy(key, BLOCK).agg(F.min("_mark").alias("_block_min"))
    later = (Window.partitionBy(key).orderBy(F.desc(BLOCK))
             .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(key, BLOCK, F.min("_block_min").over(later).alias("_carry"))
    onward = (Window.partitionBy(key, BLOCK).orderBy(*[F.desc(o) for o in order])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (d.join(summary, [key, BLOCK])
            .withColumn(out, F.coalesce(F.min("_mark").over(onward), F.col("_carry")))
            .drop(BLOCK, "_mark", "_carry"))
