"""The unresolved-failure alarm on event time, exact however late calls arrive.

Every micro-batch stores its calls and then looks again only at the hours of a
callee in which something changed: hours with new calls, and hours whose
failures were still waiting for their deadline.  The hours next to them are
read too, up to the nearest *calm point*: a call with another outcome, or a
start of an hour without calls for as long as the timeout.  No deadline is
pending at a calm point, so a change on one side never alters the other.

The result is a log of changes: an alarm is raised (``change`` 1) or, when a
late call shows that the failure was resolved in time, withdrawn (-1).  After
any number of batches the standing alarms are those of one replay over all
calls that were not later than an agreed delay.

Every few batches the calls that can still matter are merged: those of each callee
since its last calm point before that delay.  So a batch reads a bounded number of
folders, and calls that are settled are not read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstream.operators.alarms import alarm_events, alarm_message
from callstream.sinks.console import labelled
from callstream.sinks.files import read_batches

HOUR_MS = 3_600_000
#: How late a call may arrive, and after how many batches calls are merged.
MAX_DELAY_MS = 7 * 24 * HOUR_MS
MERGE_EVERY = 64
_MIN_LONG = -(1 << 63)
CHANGES_SCHEMA = "call_in STRING, fired_at BIGINT, message STRING, change INT, batch_id INT"


def _hour(time: str) -> Column:
    """Whole hours since 1970, rounded down, in exact integer arithmetic."""
    return F.expr(f"{time} div {HOUR_MS} - if({time} % {HOUR_MS} < 0, 1, 0)")


def _day(hour: str) -> Column:
    return F.floor(F.col(hour) / 24)


def _around(hours: DataFrame, reach: int) -> DataFrame:
    """The given hours of each callee and ``reach`` hours on both sides."""
    near = F.sequence(F.col("hour") - reach, F.col("hour") + reach)
    return hours.select("call_in", F.explode(near).alias("hour")).distinct()


def _calls_in(calls: DataFrame, hours: DataFrame) -> DataFrame:
    # The day is a folder of the stored calls, so other days are not read.
    return calls.join(hours.select("call_in", "hour", _day("hour").alias("day")),
                      ["day", "call_in", "hour"], "left_semi")


def _bounds(calls: DataFrame, hours: DataFrame, timeout_ms: int) -> DataFrame:
    """Per hour the part to decide again, ``from_ms`` to ``to_ms`` within the
    hour.  At the first and last hour of a run it ends at a calm point, or is
    null if the hour has none."""
    at = F.pmod("call_time", F.lit(HOUR_MS))
    seen = _calls_in(calls, hours).groupBy("call_in", "hour").agg(
        F.min(at).alias("_first"),
        F.min(F.when(~F.col("call_type").eqNullSafe("fail"), at)).alias("_reset"))
    quiet = F.coalesce(F.col("_first") >= timeout_ms, F.lit(True))
    calm = F.when(quiet, F.lit(timeout_ms).cast("long")).otherwise(F.col("_reset"))
    in_order = Window.partitionBy("call_in").orderBy("hour")
    follows = F.coalesce(F.lag("hour").over(in_order) == F.col("hour") - 1, F.lit(False))
    goes_on = F.coalesce(F.lead("hour").over(in_order) == F.col("hour") + 1, F.lit(False))
    return (hours.join(seen, ["call_in", "hour"], "left")
            .select("call_in", "hour",
                    F.when(follows, F.lit(0).cast("long")).otherwise(calm).alias("from_ms"),
                    F.when(goes_on, F.lit(HOUR_MS).cast("long")).otherwise(calm).alias("to_ms")))


def _bounded_hours(calls: DataFrame, changed: DataFrame, timeout_ms: int) -> DataFrame:
    """Hours to decide again, widened until every run of hours has calm ends."""
    reach = 1
    hours = _around(changed, reach)
    while True:
        bounds = _bounds(calls, hours, timeout_ms).checkpoint()
        open_ends = bounds.where(F.col("from_ms").isNull() | F.col("to_ms").isNull())
        if open_ends.isEmpty():
            return bounds
        reach *= 2
        hours = bounds.select("call_in", "hour").union(_around(open_ends, reach)).distinct()


def _within(alarms: DataFrame, bounds: DataFrame, timeout_ms: int) -> DataFrame:
    """Alarms whose failure lies in the part to decide again."""
    armed = alarms.withColumn("_armed", F.col("fired_at") - F.lit(timeout_ms))
    at = F.pmod("_armed", F.lit(HOUR_MS))
    return (armed.withColumn("hour", _hour("_armed")).join(bounds, ["call_in", "hour"])
            .where((at >= F.col("from_ms")) & (at < F.col("to_ms")))
            .select("call_in", "fired_at", "change"))


def _folders(spark: SparkSession, folder: str, merged: str, batch_ids: range, schema: str) -> DataFrame:
    """What the batches ``batch_ids`` stored in ``folder``, and what was merged before them."""
    paths = [f"{folder}/batch_id={n}" for n in batch_ids]
    found = [spark.read.schema(schema).parquet(path) for path in paths]
    if batch_ids.start:
        found.append(spark.read.schema(schema).parquet(f"{merged}/batch_id={batch_ids.start - 1}"))
    return reduce(DataFrame.union, found, spark.createDataFrame([], schema))


def _merge(calls: DataFrame, changes: DataFrame, settled: int, timeout_ms: int, root: str,
           batch_id: int) -> None:
    """Store the calls and alarms of each callee from its last calm point before the
    hour ``settled`` on.  Whatever changes later, nothing before that point does."""
    hours = calls.select("call_in").distinct().withColumn("hour", F.lit(settled).cast("long"))
    start = F.col("hour") * HOUR_MS + F.col("from_ms")
    starts = (_bounded_hours(calls, hours, timeout_ms).groupBy(F.col("call_in").alias("callee"))
              .agg(F.min(start).alias("start")))
    live = calls.join(starts, (F.col("call_in") == F.col("callee")) & (F.col("call_time") >= F.col("start")))
    (live.select(*calls.columns).hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
     .parquet(f"{root}/merged-calls/batch_id={batch_id}"))
    standing = changes.groupBy("call_in", "fired_at").agg(F.sum("change").cast("int").alias("change"))
    (standing.where("change <> 0")
     .join(starts, (F.col("call_in") == F.col("callee")) & (F.col("fired_at") - timeout_ms >= F.col("start")))
     .select("call_in", "fired_at", "change").write.mode("overwrite")
     .parquet(f"{root}/merged-alarms/batch_id={batch_id}"))


def alarm_batches(
    output: str,
    state: str,
    order: Sequence[str] = ("seq",),
    timeout_ms: int = 5000,
    rows_per_block: int | None = None,
    print_label: str | None = None,
    max_delay_ms: int = MAX_DELAY_MS,
    merge_every: int = MERGE_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the alarms over a stream of typed
    calls up to date; :func:`standing_alarms` reads them.

    Changes go to ``output/batch_id=<n>``.  ``state`` holds the calls that can still
    matter, by day, and the event clock: the largest call time so far, up to which
    deadlines fire.  Calls from hours that lie ``max_delay_ms`` or more behind the
    clock of the batches before come too late: they are stored in
    ``<output>-late/batch_id=<n>`` and change nothing.  ``merge_every`` bounds the
    number of folders that a batch reads.

    With ``print_label``, every raised alarm is also written as a line of text under
    that label, to ``<output>-labelled/batch_id=<n>``.  Calls without a callee only
    move the clock.  ``timeout_ms`` is at most one hour.
    """
    if not 0 < timeout_ms < HOUR_MS:
        raise ValueError("timeout_ms must be positive and below one hour")
    order, root, output = list(order), state.rstrip("/"), output.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = (spark.read.schema("clock BIGINT").parquet(f"{root}/clock/batch_id={batch_id - 1}")
                 .first()[0] if batch_id else None)
        newest = batch.agg(F.max("call_time")).first()[0]
        horizon = max((t for t in (clock, newest) if t is not None), default=None)
        settled = _MIN_LONG // HOUR_MS if clock is None else (clock - max_delay_ms) // HOUR_MS
        rows = (batch.where(F.col("call_in").isNotNull())
                .select("call_in", "call_time", *order, "call_type",
                        _hour("call_time").alias("hour"))
                .withColumn("day", _day("hour")))
        if clock is not None:
            (rows.where(F.col("hour") < settled).write.mode("overwrite")
             .parquet(f"{output}-late/batch_id={batch_id}"))
        (rows.where(F.col("hour") >= settled).hint("rebalance", "day").write.mode("overwrite")
         .partitionBy("day").parquet(f"{root}/calls/batch_id={batch_id}"))

        # All earlier batches are complete, so which folders there are follows from the number.
        first = batch_id // merge_every * merge_every
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        new = spark.read.schema(schema).parquet(f"{root}/calls/batch_id={batch_id}")
        known = _folders(spark, f"{root}/calls", f"{root}/merged-calls", range(first, batch_id), schema)
        calls = known.union(new)
        changed = new.select("call_in", "hour")
        if clock is not None:
            waiting = max(clock - timeout_ms, _MIN_LONG)
            changed = changed.union(
                known.where((F.col("day") >= waiting // HOUR_MS // 24)
                            & (F.col("call_time") > F.lit(waiting))).select("call_in", "hour"))
        bounds = _bounded_hours(calls, changed.distinct(), timeout_ms)
        replayed = alarm_events(_calls_in(calls, bounds), order=order, timeout_ms=timeout_ms,
                                horizon=horizon, rows_per_block=rows_per_block)
        now = replayed.where(F.col("fired_at").isNotNull()).withColumn("change", F.lit(1))
        fields = "call_in STRING, fired_at BIGINT, change INT"
        raised = _folders(spark, output, f"{root}/merged-alarms", range(first, batch_id), fields)
        before = raised.withColumn("change", -F.col("change"))
        changes = (_within(now.select(*before.columns).union(before), bounds, timeout_ms)
                   .groupBy("call_in", "fired_at").agg(F.sum("change").cast("int").alias("change"))
                   .where(F.col("change") != 0)
                   .select("call_in", "fired_at", alarm_message().alias("message"), "change"))
        folder = f"{output}/batch_id={batch_id}"
        changes.write.mode("overwrite").parquet(folder)
        if print_label:
            (spark.read.schema(changes.schema).parquet(folder).where(F.col("change") > 0)
             .select(labelled("message", print_label).alias("line")).write.mode("overwrite")
             .text(f"{output}-labelled/batch_id={batch_id}"))
        if batch_id % merge_every == merge_every - 1:
            latest = spark.read.schema(fields).parquet(folder)
            _merge(calls, raised.union(latest), settled, timeout_ms, root, batch_id)
        (spark.createDataFrame([(horizon,)], "clock BIGINT").write.mode("overwrite")
         .parquet(f"{root}/clock/batch_id={batch_id}"))

    return process


def standing_alarms(spark: SparkSession, output: str) -> DataFrame:
    """``call_in, fired_at, message`` of all alarms raised and not withdrawn."""
    return (read_batches(spark, output, CHANGES_SCHEMA)
            .groupBy("call_in", "fired_at", "message").agg(F.sum("change").alias("_standing"))
            .where(F.col("_standing") > 0).drop("_standing"))
