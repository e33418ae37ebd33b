"""Reports on phone numbers: clones, outages, and who is linked to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.operators.alarms import unresolved_failures
from callstream.operators.networks import core_numbers
from callstream.operators.ordered import (
    DEFAULT_ROWS_PER_BLOCK,
    block_span,
    running_latest,
    running_next,
    running_total,
    with_neighbours,
)
from callstream.plans.calls import alarm_sql
from callstream.sources.tables import read_table

_MAX_LONG = (1 << 63) - 1
#: Time without another outcome after which a failed call raises the alarm.
TIMEOUT_MS = 5000

# --- reference SQL over the same tables -----------------------------------

CLONED_NUMBERS_SQL = """
WITH c AS (SELECT DISTINCT call_out, sid, call_time AS a, call_time + 1000 * duration AS b
           FROM station_logs WHERE call_out IS NOT NULL AND sid IS NOT NULL
            AND call_time <> 0 AND duration >= 1),
t AS (SELECT call_out, a AS t FROM c UNION SELECT call_out, b FROM c),
s AS (SELECT call_out, t, lead(t) OVER (PARTITION BY call_out ORDER BY t) AS next_t FROM t),
n AS (SELECT s.call_out, t, next_t, count(DISTINCT sid) AS stations
      FROM s JOIN c ON s.call_out = c.call_out AND a <= t AND t < b GROUP BY s.call_out, t, next_t)
SELECT call_out, max(stations) AS stations, min(t) AS first_at, sum(next_t - t)::BIGINT AS conflict_ms
FROM n WHERE stations >= 2 GROUP BY call_out
"""

_REACHABLE_SQL = "SELECT * FROM station_logs WHERE call_in IS NOT NULL AND call_time <> 0"

CALLEE_OUTAGES_SQL = f"""
WITH c AS ({_REACHABLE_SQL}),
e AS (SELECT a.call_in, fired_at, min(call_time) AS ended_at
      FROM ({alarm_sql(_REACHABLE_SQL, "seq", TIMEOUT_MS)}) a
      LEFT JOIN c ON a.call_in = c.call_in AND call_type = 'success' AND call_time >= fired_at
      GROUP BY a.call_in, fired_at),
o AS (SELECT call_in, min(fired_at) - {TIMEOUT_MS} AS started_at, ended_at, count(*) AS alarms
      FROM e GROUP BY call_in, ended_at)
SELECT o.call_in, started_at, ended_at, alarms, count(DISTINCT call_out) AS callers
FROM o LEFT JOIN c ON o.call_in = c.call_in AND call_time >= started_at
 AND (ended_at IS NULL OR call_time < ended_at) AND call_type IS DISTINCT FROM 'success'
GROUP BY o.call_in, started_at, ended_at, alarms
"""


# --- jobs ----------------------------------------------------------------

def places_at_once(stays: DataFrame, key: str, place: str, start: str, end: str,
                   rows_per_block: int | None = None) -> DataFrame:
    """Keys that were at two or more places at one moment: ``key, places,
    first_at, conflict``.

    A stay lasts from ``start``, included, to ``end``, excluded.  ``places`` is
    the most different places at once, ``first_at`` the first moment with two,
    and ``conflict`` the whole time with two or more.

    Stays at one place are merged first; a second sweep over the times of the
    key then counts the places.  Both sweeps are cut into the same blocks of time,
    sized from the stays, so no sweep runs twice to size the next one.
    """
    # A stay has two ends.
    _, span = block_span(stays, start, max((rows_per_block or DEFAULT_ROWS_PER_BLOCK) // 2, 1))

    def steps(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "at").agg(F.sum("step").alias("step"))

    ends = stays.where(F.col(start) < F.col(end)).select(
        F.col(key).alias("key"), F.col(place).alias("place"), F.inline(F.array(
            F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
            F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))))
    here = running_total(steps(ends, "key", "place"), ["key", "place"], "at", "step", "here",
                         span=span)
    before = F.col("here") - F.col("step")
    edges = here.select("key", "at", F.when((before == 0) & (F.col("here") > 0), 1)
                        .when((before > 0) & (F.col("here") == 0), -1).alias("step"))
    places = running_total(steps(edges.where("step IS NOT NULL"), "key"), "key", "at", "step",
                           "places", span=span)
    spans = with_neighbours(places, "key", ["at"], ["at"], prev_prefix=None, next_prefix="next_",
                            span=span)
    return spans.where("places >= 2").groupBy(F.col("key").alias(key)).agg(
        F.max("places").alias("places"), F.min("at").alias("first_at"),
        F.sum(F.col("next_at") - F.col("at")).alias("conflict"))


def cloned_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callers with calls in progress at different stations at the same time,
    which a single phone cannot have."""
    end = F.coalesce(F.try_add("call_time", F.try_multiply(F.lit(1000), "duration")),
                     F.lit(_MAX_LONG))
    calls = (read_table(spark, data_dir, "station_logs")
             .where("call_out IS NOT NULL AND sid IS NOT NULL AND call_time <> 0 AND duration >= 1")
             .select("call_out", "sid", "call_time", end.alias("end")))
    return places_at_once(calls, "call_out", "sid", "call_time", "end").toDF(
        "call_out", "stations", "first_at", "conflict_ms")


def outages(calls: DataFrame, timeout_ms: int = TIMEOUT_MS,
            rows_per_block: int | None = None) -> DataFrame:
    """Spells in which a callee could not be reached: ``call_in, started_at,
    ended_at, alarms, callers``.

    A spell starts with the failure that raised its first alarm and ends with
    the next successful call (null: not yet).  ``callers`` counts the different
    callers that tried in vain.  Spells of a callee don't overlap, so one scan
    in time order finds the spell of every call, and a hot callee stays split.
    """
    calls = calls.where("call_in IS NOT NULL")
    # One pass over the calls sizes the blocks of the scans below.
    _, span = block_span(calls, "call_time", rows_per_block or DEFAULT_ROWS_PER_BLOCK)
    alarms = unresolved_failures(calls, timeout_ms=timeout_ms, rows_per_block=rows_per_block)
    good = F.col("call_type").eqNullSafe("success")
    # An alarm sorts before a success at the same time, which ends its spell.
    marks = alarms.select("call_in", F.col("fired_at").alias("at"), F.lit(False).alias("good")).union(
        calls.where(good).select("call_in", "call_time", F.lit(True)).distinct())
    ends = running_next(marks, "call_in", ["at", "good"], F.col("good"), F.col("at"), "ended_at",
                        span=span)
    # Used for the scan of calls and for the result.
    spells = (ends.where("NOT good").groupBy("call_in", "ended_at")
              .agg((F.min("at") - timeout_ms).alias("started_at"), F.count(F.lit(1)).alias("alarms"))
              .checkpoint())
    spell = F.struct("started_at", "ended_at")
    tries = spells.select("call_in", F.col("started_at").alias("at"), F.lit(False).alias("call"),
                          F.lit(None).cast("string").alias("call_out"), spell.alias("spell")).union(
        calls.where(~good & F.col("call_out").isNotNull())
        .select("call_in", "call_time", F.lit(True), "call_out", F.lit(None)).distinct())
    tries = running_latest(tries, "call_in", ["at", "call"], ~F.col("call"), F.col("spell"), "within",
                           span=span)
    inside = F.col("within.ended_at").isNull() | (F.col("at") < F.col("within.ended_at"))
    callers = (tries.where(F.col("call") & F.col("within").isNotNull() & inside)
               .groupBy("call_in", F.col("within.started_at").alias("started_at"))
               .agg(F.count_distinct("call_out").alias("callers")))
    return spells.join(callers, ["call_in", "started_at"], "left").select(
        "call_in", "started_at", "ended_at", "alarms",
        F.coalesce("callers", F.lit(0)).alias("callers"))


def callee_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of the spells in which a number could not be reached."""
    return outages(read_table(spark, data_dir, "station_logs").where("call_time <> 0"))


def call_network_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many numbers each number is linked to by calls, and how deep it sits
    in a tightly linked group, to find fraud rings."""
    calls = read_table(spark, data_dir, "station_logs")
    return core_numbers(calls, "call_out", "call_in").withColumnRenamed("node", "number")
