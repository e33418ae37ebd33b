"""Call-record jobs over ``station_logs`` and ``call_log_lines``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstream.functions.calls import (
    _DIGITS_FROM,
    _DIGITS_TO,
    CALL_FIELDS,
    hour_bucket,
    render_station_log,
)
from callstream.operators import aggregates, ordered, sessions
from callstream.operators.alarms import unresolved_failures
from callstream.operators.calls import ACCEPTED, fail_on_reject, parse_call_lines
from callstream.operators.routing import route_calls, route_rows, tag_calls, write_routes
from callstream.session import run_dir
from callstream.sources.tables import read_table
from callstream.sources.text import read_numbered_lines

# --- reference SQL over the same tables -----------------------------------

# Typed parse of call_log_lines.value: six trimmed fields, two strict integers.
_TRIM_SET = "(SELECT string_agg(chr(i::INT), '') FROM range(0, 33) t(i))"
PARSED_LINES_SQL = f"""
WITH f AS (
  SELECT seq, path, line_no, value, string_split(value, ',') AS p FROM call_log_lines
), t AS (
  SELECT *, trim(p[1], {_TRIM_SET}) AS sid, trim(p[2], {_TRIM_SET}) AS call_out,
         trim(p[3], {_TRIM_SET}) AS call_in, trim(p[4], {_TRIM_SET}) AS call_type,
         translate(trim(p[5], {_TRIM_SET}), '{_DIGITS_FROM}', '{_DIGITS_TO}') AS t_txt,
         translate(trim(p[6], {_TRIM_SET}), '{_DIGITS_FROM}', '{_DIGITS_TO}') AS d_txt
  FROM f
)
SELECT seq, path, line_no, value, sid, call_out, call_in, call_type,
       CASE WHEN regexp_full_match(t_txt, '[+-]?[0-9]+') THEN TRY_CAST(t_txt AS BIGINT) END AS call_time,
       CASE WHEN regexp_full_match(d_txt, '[+-]?[0-9]+') THEN TRY_CAST(d_txt AS BIGINT) END AS duration,
       len(p) >= 6 AS has_fields
FROM t
"""

CALL_LOG_INGEST_SQL = f"""
SELECT seq, sid, call_out, call_in, call_type, call_time, duration
FROM ({PARSED_LINES_SQL}) WHERE has_fields AND call_time IS NOT NULL AND duration IS NOT NULL
"""

CALL_LOG_LOAD_SQL = f"""
SELECT seq, path, line_no, sid, call_out, call_in, call_type, call_time, duration
FROM ({PARSED_LINES_SQL}) WHERE has_fields AND call_time IS NOT NULL AND duration IS NOT NULL
"""

CALL_LOG_REJECTS_SQL = f"""
SELECT seq, path, line_no, value
FROM ({PARSED_LINES_SQL})
WHERE NOT (has_fields AND call_time IS NOT NULL AND duration IS NOT NULL)
"""

_RENDER_SQL = """'StationLog(' || coalesce(sid, 'null') || ',' || coalesce(call_out, 'null') || ','
  || coalesce(call_in, 'null') || ',' || coalesce(call_type, 'null') || ','
  || coalesce(CAST(call_time AS VARCHAR), 'null') || ',' || coalesce(CAST(duration AS VARCHAR), 'null') || ')'"""

CALL_OUTCOME_ROUTES_SQL = """
SELECT *, CASE WHEN call_type IS NOT DISTINCT FROM 'success' THEN 'success' ELSE 'not_success' END AS route
FROM station_logs
"""

CALL_TAG_SELECT_SQL = """
SELECT *, CASE WHEN call_type IS NOT DISTINCT FROM 'success' THEN ['Success'] ELSE ['No Success'] END AS tags
FROM station_logs
"""

CALL_RECORD_RENDER_SQL = f"SELECT seq, {_RENDER_SQL} AS value FROM station_logs"

CALL_LOG_SIDE_OUTPUTS_SQL = f"""
SELECT seq, CASE WHEN call_type = 'success' THEN '主流' ELSE '侧流' END AS label,
       {_RENDER_SQL} AS value
FROM ({CALL_LOG_INGEST_SQL})
"""

OUTCOME_COUNTS_SQL = "SELECT call_type, count(*) AS calls FROM station_logs GROUP BY call_type"

TALK_TIME_PER_CALLER_SQL = """
SELECT call_out, count(*) AS calls, sum(duration) AS total_duration FROM station_logs GROUP BY call_out
"""

FAILURES_PER_CALLEE_SQL = """
SELECT call_in, count(*) AS failures FROM station_logs
WHERE call_type = 'fail' AND call_in IS NOT NULL GROUP BY call_in
"""

HOURLY_CALL_COUNTS_SQL = """
SELECT strftime(make_timestamp(call_time * 1000), '%Y-%m-%d--%H') AS bucket, count(*) AS calls
FROM station_logs GROUP BY bucket
"""

CALL_LOG_HOURLY_FILES_SQL = f"""
SELECT strftime(make_timestamp(call_time * 1000), '%Y-%m-%d--%H') AS bucket, {_RENDER_SQL} AS value
FROM station_logs
"""

CALL_LOG_TABLE_APPEND_SQL = """
SELECT sid, call_out, call_in, call_type, call_time, duration FROM station_logs
"""


def _since_first_sql(calls: str) -> str:
    return f"""
SELECT seq, call_out, interval_ms FROM (
  SELECT seq, call_out,
         call_time - first_value(nullif(call_time, 0) IGNORE NULLS) OVER (
           PARTITION BY call_out ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS interval_ms
  FROM ({calls}) WHERE call_out IS NOT NULL)
WHERE interval_ms IS NOT NULL
"""


def _since_previous_sql(calls: str) -> str:
    return f"""
SELECT seq, call_out, interval_ms FROM (
  SELECT seq, call_out,
         call_time - lag(call_time) OVER (PARTITION BY call_out ORDER BY seq) AS interval_ms
  FROM ({calls}) WHERE call_out IS NOT NULL)
WHERE interval_ms IS NOT NULL AND interval_ms <> 0
"""


def alarm_sql(calls: str, order: str, timeout_ms: int = 5000) -> str:
    # Copies of a row (equal in every column) change nothing in the alarm rule,
    # so the recursion runs over distinct rows; that keeps its order total.
    return f"""
WITH RECURSIVE o AS (
  SELECT call_in, call_time AS t, call_type IS NOT DISTINCT FROM 'fail' AS bad,
         row_number() OVER w AS rn,
         coalesce(lead(call_time) OVER w, (SELECT max(call_time) FROM ({calls}))) AS next_t
  FROM (SELECT DISTINCT call_in, call_time, call_type, {order} FROM ({calls}))
  WHERE call_in IS NOT NULL
  WINDOW w AS (PARTITION BY call_in ORDER BY call_time, {order})
), m(call_in, rn, deadline, next_t) AS (
  SELECT call_in, rn, CASE WHEN bad THEN t + {timeout_ms} END, next_t FROM o WHERE rn = 1
  UNION ALL
  SELECT o.call_in, o.rn,
         CASE WHEN NOT o.bad THEN NULL
              WHEN m.deadline > o.t THEN m.deadline
              ELSE o.t + {timeout_ms} END,
         o.next_t
  FROM m JOIN o ON o.call_in = m.call_in AND o.rn = m.rn + 1
)
SELECT call_in, deadline AS fired_at,
       '触发的时间：' || CAST(deadline AS VARCHAR) || ' 手机号：' || call_in AS message
FROM m WHERE deadline <= next_t
"""


SINCE_FIRST_CALL_SQL = _since_first_sql("SELECT * FROM station_logs")
SINCE_PREVIOUS_CALL_SQL = _since_previous_sql("SELECT * FROM station_logs")
CALLER_FIRST_INTERVAL_SQL = _since_first_sql(CALL_LOG_INGEST_SQL)
CALLER_PREVIOUS_INTERVAL_SQL = _since_previous_sql(CALL_LOG_INGEST_SQL)

RUNNING_TALK_TIME_SQL = """
SELECT seq, call_out, sum(duration) OVER (PARTITION BY call_out ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_duration
FROM station_logs WHERE call_out IS NOT NULL
"""

RUNNING_CALLS_PER_CALLEE_SQL = """
SELECT seq, call_in, row_number() OVER (PARTITION BY call_in ORDER BY seq) AS calls
FROM station_logs WHERE call_in IS NOT NULL
"""

FAILURE_ALARM_SQL = alarm_sql("SELECT * FROM station_logs", "seq")
FAILURE_ALARM_JOB_SQL = alarm_sql(CALL_LOG_INGEST_SQL, "seq")


# --- jobs ----------------------------------------------------------------

def _station_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_logs")


def ingest_lines(lines: DataFrame, path: str, keep: tuple[str, ...] = ("path", "line_no"),
                 strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Store raw call-log lines as typed calls and a quarantine, both below ``path``.

    Lines are parsed once.  Returns the calls (``keep`` and the six fields) and
    the lines that do not parse, unchanged (``keep`` and ``value``).  With
    ``strict`` the first such line stops the job.
    """
    parsed = parse_call_lines(lines)
    if strict:
        parsed = fail_on_reject(parsed, keep)
    bad = ~F.col(ACCEPTED)
    output = write_routes(route_rows(
        parsed.select(*keep, F.when(bad, F.col("value")).alias("value"), *CALL_FIELDS, ACCEPTED),
        {"quarantine": bad}, "calls").drop(ACCEPTED), path)
    return output("calls").drop("value"), output("quarantine").select(*keep, "value")


def ingest_files(spark: SparkSession, files: str, path: str, strict: bool = False
                 ) -> tuple[DataFrame, DataFrame]:
    """:func:`ingest_lines` for the raw text files at ``files``; a line is known by
    its file and its number there."""
    return ingest_lines(read_numbered_lines(spark, files), path, strict=strict)


def call_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed call records from the raw call-log lines that parse; the others
    go to a quarantine table."""
    return ingest_lines(read_table(spark, data_dir, "call_log_lines"),
                        run_dir(spark, "call-log-ingest") + "/out",
                        ("seq", "path", "line_no"))[0].drop("path", "line_no")


def call_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of the raw call-log lines that do not parse."""
    return ingest_lines(read_table(spark, data_dir, "call_log_lines"),
                        run_dir(spark, "call-log-rejects") + "/out",
                        ("seq", "path", "line_no"))[1]


def call_outcome_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call record with its route, success or not_success.

    The two routes are delivered as separate outputs (one folder per route,
    written in one pass) and read back together.
    """
    routed = route_calls(_station_logs(spark, data_dir))
    where = run_dir(spark, "outcome-routes") + "/out"
    routed.write.partitionBy("route").parquet(where)
    return spark.read.schema(routed.schema).parquet(where).select(*routed.columns)


def call_tag_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call record with its tag list, Success or No Success.

    Each tagged selection is written under its own label (one folder per
    tag) and the selections are read back together; every row carries
    exactly one tag, so together they hold each row once.
    """
    tagged = tag_calls(_station_logs(spark, data_dir))
    where = run_dir(spark, "tag-selections") + "/out"
    by_tag = tagged.select("*", F.explode("tags").alias("label")).drop("tags")
    by_tag.write.partitionBy("label").parquet(where)
    back = spark.read.schema(by_tag.schema).parquet(where)
    return back.select(*[c for c in tagged.columns if c != "tags"],
                       F.array(F.col("label")).alias("tags"))


def call_record_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call record in its default text form."""
    return _station_logs(spark, data_dir).select("seq", render_station_log().alias("value"))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.outcome_counts(_station_logs(spark, data_dir))


def talk_time_per_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.talk_time_per_caller(_station_logs(spark, data_dir))


def failures_per_callee(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.failures_per_callee(_station_logs(spark, data_dir))


def hourly_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.hourly_call_counts(_station_logs(spark, data_dir))


def since_first_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller, time since the first call with a non-zero time."""
    return ordered.since_first(_station_logs(spark, data_dir))


def since_previous_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller, non-zero time since the previous call in arrival order."""
    return ordered.since_previous(_station_logs(spark, data_dir))


def running_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller, talk time so far after every call."""
    calls = _station_logs(spark, data_dir).select("seq", "call_out", "duration")
    return ordered.running_total(calls, "call_out", "seq", "duration",
                                 out="total_duration").select("seq", "call_out", "total_duration")


def running_calls_per_callee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per callee, calls received so far after every call."""
    calls = _station_logs(spark, data_dir).select("seq", "call_in")
    return ordered.running_total(calls, "call_in", "seq", out="calls").select(
        "seq", "call_in", "calls")


def failure_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved-failure alarms replayed on call time, 5000 ms timeout."""
    return unresolved_failures(_station_logs(spark, data_dir), timeout_ms=5000)


def hour_buckets(calls: DataFrame) -> DataFrame:
    """Call records rendered as text lines with their UTC hour bucket."""
    return calls.select(hour_bucket("call_time").alias("bucket"),
                        render_station_log().alias("value"))


HOURLY_OUTCOME_COUNTS_SQL = """
SELECT strftime(make_timestamp(call_time * 1000), '%Y-%m-%d--%H') AS bucket, call_type,
       count(*) AS calls
FROM station_logs GROUP BY bucket, call_type
"""

CALLEE_FAILURE_SHARE_SQL = """
SELECT call_in, count(*) AS calls,
       count(*) FILTER (WHERE call_type = 'fail') AS failures,
       count(*) FILTER (WHERE call_type = 'fail') / count(*) AS fail_share
FROM station_logs WHERE call_in IS NOT NULL GROUP BY call_in
"""


def hourly_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per UTC hour bucket and outcome (exact text), for watching
    failure spikes hour by hour."""
    calls = _station_logs(spark, data_dir)
    return (calls.groupBy(hour_bucket("call_time").alias("bucket"), "call_type")
            .agg(F.count(F.lit(1)).alias("calls")))


def callee_failure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per callee: calls received, failed calls and the failed share, to find
    numbers that fail often without tripping the single-alarm rule."""
    calls = _station_logs(spark, data_dir).where(F.col("call_in").isNotNull())
    failed = F.col("call_type").eqNullSafe("fail").cast("long")
    return (calls.groupBy("call_in")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum(failed).alias("failures"))
            .withColumn("fail_share", F.col("failures") / F.col("calls")))


DIAL_SESSIONS_SQL = """
WITH d AS (
  SELECT DISTINCT seq, call_out, call_in, call_type, call_time FROM station_logs
  WHERE call_out IS NOT NULL AND call_in IS NOT NULL
), o AS (
  SELECT *, lag(call_time) OVER w AS prev_t, lag(call_type) OVER w AS prev_type,
         row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY call_out, call_in ORDER BY call_time, seq)
), s AS (
  SELECT *, sum(CASE WHEN prev_t IS NULL OR call_time - prev_t > 60000
                          OR prev_type IS NOT DISTINCT FROM 'success' THEN 1 ELSE 0 END)
              OVER (PARTITION BY call_out, call_in ORDER BY rn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM o
)
SELECT call_out, call_in, min(call_time) AS started_at, count(*) AS attempts,
       max(call_time) - min(call_time) AS span_ms,
       arg_max(call_type, rn) IS NOT DISTINCT FROM 'success' AS succeeded
FROM s GROUP BY call_out, call_in, session
"""


def dial_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dial sessions per caller and callee: retries until a success or a gap
    of more than a minute, with attempts, span and outcome."""
    return sessions.dial_sessions(_station_logs(spark, data_dir))


CALL_RECORD_TRIAGE_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY seq) AS copy FROM station_logs)
SELECT seq, sid, call_out, call_in, call_type, call_time, duration,
       CASE WHEN copy > 1 THEN 'repeated'
            WHEN coalesce(call_out, '') = '' OR coalesce(call_in, '') = '' THEN 'no_number'
            WHEN call_time = 0 THEN 'no_time'
            WHEN sid IS NULL OR sid NOT IN (SELECT sid FROM stations) THEN 'unknown_station'
            WHEN call_type IS NULL OR call_type NOT IN ('success', 'fail', 'busy', 'barring')
            THEN 'unknown_outcome' ELSE 'clean' END AS route
FROM c
"""


def call_record_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records sorted into a clean table and five kinds of faulty ones, each
    delivered as its own output and read back with its ``route``."""
    calls = _station_logs(spark, data_dir)
    copy = F.row_number().over(Window.partitionBy("seq").orderBy("seq"))
    known = read_table(spark, data_dir, "stations").select("sid").distinct().withColumn("known", F.lit(True))
    routes = {
        "repeated": F.col("copy") > 1,
        "no_number": (F.coalesce("call_out", F.lit("")) == "") | (F.coalesce("call_in", F.lit("")) == ""),
        "no_time": F.col("call_time") == 0,
        "unknown_station": F.col("known").isNull(),
        "unknown_outcome": ~F.coalesce(
            F.col("call_type").isin("success", "fail", "busy", "barring"), F.lit(False)),
    }
    routed = route_rows(calls.withColumn("copy", copy).join(known, "sid", "left"), routes, "clean")
    output = write_routes(routed.select(*calls.columns, "route"), run_dir(spark, "call-triage") + "/out")
    return reduce(DataFrame.union, [output(name).withColumn("route", F.lit(name))
                                    for name in (*routes, "clean")])
