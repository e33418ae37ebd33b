"""Streaming jobs over the standard tables.

Each job reads its table as a file stream, runs with a fresh checkpoint below
the session's ``spark.checkpoint.dir`` until the available input is consumed,
and returns what its sink holds, read back.  The same stream definitions run
continuously when started with a processing-time trigger on a growing folder
or a broker topic.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callstream.functions.calls import CALL_FIELDS, hour_bucket, render_station_log
from callstream.functions.codec import decode_utf8
from callstream.operators.alarms import ALARM_PRINT_LABEL
from callstream.operators.calls import ACCEPTED, accepted_calls, parse_call_lines, rejected_lines
from callstream.operators.routing import is_success
from callstream.operators.words import render_pair, tokenize
from callstream.plans.calls import hour_buckets
from callstream.plans.words import word_count_of
from callstream.session import run_dir
from callstream.sinks.archive import LINES_PER_FILE, hour_file_writer, read_archive
from callstream.sinks.files import (
    batch_folder_writer,
    latest_per_key,
    read_batches,
    write_single_text,
)
from callstream.sinks.messages import count_messages, start_publish, token_messages
from callstream.sinks.store import (
    hash_changelog_writer,
    hash_upsert_writer,
    jdbc_append_writer,
    ledger_append_writer,
)
from callstream.sources.messages import read_topic_table, stream_topic, stream_topic_table
from callstream.sources.tables import (
    CALL_LOG_LINES_SCHEMA,
    SAVED_COUNTS_SCHEMA,
    STATION_LOGS_SCHEMA,
    TEXT_LINES_SCHEMA,
    read_table,
    stream_table,
)
from callstream.streaming import jobs
from callstream.streaming.alarms import failure_alarms_processing_time
from callstream.streaming.carried import KeyedScan, intervals, running_totals, start_scan
from callstream.streaming.revised_alarms import alarm_batches, standing_alarms

OUTPUT_TOPIC = "topic_tst"
HASH_NAME = "t_wc"
# Labels of the two printed outputs: "main stream" and "side stream".
MAIN_LABEL = "主流"
SIDE_LABEL = "侧流"


def _text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "text_lines", TEXT_LINES_SCHEMA)


def _call_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "call_log_lines", CALL_LOG_LINES_SCHEMA)


def _run_to_files(spark: SparkSession, name: str, df: DataFrame, **kw) -> DataFrame:
    """Run ``df`` into a Parquet file sink until the input is consumed."""
    where = run_dir(spark, name)
    jobs.run_to_end(jobs.start(df, f"{where}/checkpoint", path=f"{where}/out", **kw))
    return spark.read.schema(df.schema).parquet(f"{where}/out")


def _quarantine(spark: SparkSession, name: str, parsed: DataFrame,
                keep: tuple[str, ...] = ("seq", "path", "line_no", "value")) -> str:
    """Run the quarantine of a parsed stream into its own sink; returns its path."""
    where = run_dir(spark, name + "-rejects")
    jobs.run_to_end(jobs.start(rejected_lines(parsed, keep), f"{where}/checkpoint",
                               path=f"{where}/out"))
    return f"{where}/out"


# --- word streams ----------------------------------------------------------

def _run_scan(spark: SparkSession, name: str, rows: DataFrame, scan: KeyedScan, schema: str,
              finish: Callable[[DataFrame], DataFrame] = lambda found: found) -> DataFrame:
    """Run a stream through an ordered scan per key; returns all results."""
    where = run_dir(spark, name)
    write = batch_folder_writer(f"{where}/out")
    for query in start_scan(rows, scan, where, lambda found, n: write(finish(found), n)):
        jobs.run_to_end(query)
    return read_batches(spark, f"{where}/out", schema + ", batch_id INT").drop("batch_id")


def _token_counts() -> KeyedScan:
    """Each token's running count of its word, in line order."""
    return running_totals("word", ["line_id", "pos"], "cnt", ["line_id", "pos", "word"])


_TOKEN_COUNT_SCHEMA = "line_id BIGINT, pos INT, word STRING, cnt BIGINT"


def _running_token_counts(spark: SparkSession, data_dir: str, name: str, drop_empty: bool,
                          schema: str = _TOKEN_COUNT_SCHEMA, **finish) -> DataFrame:
    toks = tokenize(_text_stream(spark, data_dir).select("line_id", "value"),
                    drop_empty=drop_empty)
    return _run_scan(spark, name, toks, _token_counts(), schema, **finish)


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total per non-empty word, one row per token, from a line stream."""
    return _running_token_counts(spark, data_dir, "running-word-count", drop_empty=True)


def file_stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total per token, empty tokens included, over files read once."""
    return _running_token_counts(spark, data_dir, "file-running-word-count", drop_empty=False)


def _run_totals(spark: SparkSession, name: str, totals: DataFrame) -> tuple[str, str]:
    where = run_dir(spark, name)
    checkpoint, changes = f"{where}/checkpoint", f"{where}/changes"
    jobs.run_to_end(jobs.start(totals, checkpoint, output_mode="update",
                               foreach_batch=batch_folder_writer(changes)))
    return checkpoint, changes


def _current_totals(spark: SparkSession, changes: str) -> DataFrame:
    stored = read_batches(spark, changes, "word STRING, cnt BIGINT, batch_id INT")
    return latest_per_key(stored, "word", "cnt")


def streaming_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest total per word; each trigger stores the totals that changed."""
    _, changes = _run_totals(spark, "word-totals", jobs.word_totals(
        _text_stream(spark, data_dir)))
    return _current_totals(spark, changes)


def word_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-total stream, stop it, and read its keyed state as a table."""
    checkpoint, _ = _run_totals(spark, "word-state", jobs.word_totals(
        _text_stream(spark, data_dir)))
    return jobs.export_totals_state(spark, checkpoint)


def resume_word_count_from_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new word-total stream seeded with saved totals, plus new text lines."""
    seed = stream_table(spark, data_dir, "saved_counts", SAVED_COUNTS_SCHEMA)
    _, changes = _run_totals(spark, "resumed-totals", jobs.seeded_word_totals(
        seed, _text_stream(spark, data_dir)))
    return _current_totals(spark, changes)


def word_count_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final word counts written as one UTF-8 text file of ``(word,cnt)`` lines."""
    counts = word_count_of(read_table(spark, data_dir, "text_lines").select("value"))
    path = write_single_text(counts.select(render_pair().alias("value")),
                             run_dir(spark, "word-count-text") + "/out")
    return spark.read.option("lineSep", "\n").text(path)


# --- publishing --------------------------------------------------------------

def token_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of the line stream as an unkeyed message for the output topic."""
    toks = tokenize(_text_stream(spark, data_dir).select("line_id", "value"))
    return _run_to_files(spark, "token-publish", token_messages(toks, OUTPUT_TOPIC))


def running_count_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token's new running total as a message keyed by the word."""
    return _running_token_counts(
        spark, data_dir, "running-count-publish", drop_empty=False,
        finish=lambda counted: count_messages(counted, OUTPUT_TOPIC),
        schema="line_id BIGINT, pos INT, topic STRING, key BINARY, value BINARY")


def count_hash_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals upserted into hash ``t_wc`` over its earlier contents.

    The hash is recorded as a changelog table (one version per micro-batch);
    with a Redis client, ``callstream.sinks.store.hash_upsert_writer`` writes
    the same rows to the live hash instead.
    """
    totals = jobs.word_totals(_text_stream(spark, data_dir), drop_empty=False)
    upserts = totals.select(F.col("word").alias("field"), F.col("cnt").cast("string").alias("value"))
    where = run_dir(spark, "hash-upsert")
    jobs.run_to_end(jobs.start(upserts, f"{where}/checkpoint", output_mode="update",
                               foreach_batch=hash_changelog_writer(f"{where}/changes")))
    before = read_table(spark, data_dir, "wc_hash").select(
        "field", "value", F.lit(-1).alias("batch_id"))
    changes = read_batches(spark, f"{where}/changes", "field STRING, value STRING, batch_id INT")
    return latest_per_key(before.unionByName(changes), "field", "value")


# --- message topics ------------------------------------------------------------

def message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of topic ``words-in`` decoded to text, keys dropped."""
    msgs = stream_topic_table(spark, data_dir, "words-in")
    return _run_to_files(spark, "message-values", msgs.select(
        "partition", "offset", decode_utf8("value").alias("value")))


def message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded key and value pairs of topic ``pairs``, nulls kept."""
    msgs = stream_topic_table(spark, data_dir, "pairs")
    return _run_to_files(spark, "message-pairs", decoded_pairs(msgs))


def message_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals over the decoded payloads of topic ``words-in``."""
    msgs = read_topic_table(spark, data_dir, "words-in").where(F.col("value").isNotNull())
    toks = tokenize(msgs.select(decode_utf8("value").alias("value")), keep=(), drop_empty=True)
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def _parsed_messages(msgs: DataFrame) -> DataFrame:
    return parse_call_lines(msgs.select("partition", "offset", F.col("value").alias("raw_value"),
                                        decode_utf8("value").alias("value")))


def message_call_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed call records from topic ``station-calls``; payloads that do not
    parse are quarantined with partition, offset and their raw bytes."""
    parsed = _parsed_messages(stream_topic_table(spark, data_dir, "station-calls"))
    _quarantine(spark, "message-calls", parsed, keep=("partition", "offset", "raw_value"))
    return _run_to_files(spark, "message-calls",
                         accepted_calls(parsed, keep=("partition", "offset")))


def message_count_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of the words on ``words-in``, published keyed by word."""
    msgs = stream_topic_table(spark, data_dir, "words-in").where(F.col("value").isNotNull())
    lines = msgs.select("partition", "offset", decode_utf8("value").alias("value"))
    toks = tokenize(lines, keep=("partition", "offset"), drop_empty=True)
    # Offsets first: a frequent word is then split along each partition too.
    scan = running_totals("word", ["offset", "partition", "pos"], "cnt", ["word"])
    return _run_scan(spark, "message-count-publish", toks, scan,
                     "topic STRING, key BINARY, value BINARY",
                     lambda counted: count_messages(counted, OUTPUT_TOPIC, keep=()))


def message_call_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved-failure alarms over the calls on topic ``station-calls``."""
    where = run_dir(spark, "message-call-alarm")
    jobs.run_to_end(start_message_alarms(stream_topic_table(spark, data_dir, "station-calls"),
                                         f"{where}/checkpoint", f"{where}/out",
                                         trigger=jobs.AVAILABLE_NOW))
    return standing_alarms(spark, f"{where}/out")


# --- call-log streams ------------------------------------------------------------

def call_log_side_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed call-log stream split into a main output (successes) and a side
    output (the rest), each stored under its label; rejects quarantined."""
    parsed = parse_call_lines(_call_line_stream(spark, data_dir))
    labelled = parsed.select(
        "seq",
        F.when(~F.col(ACCEPTED), F.lit("rejected"))
        .when(is_success(), F.lit(MAIN_LABEL)).otherwise(F.lit(SIDE_LABEL)).alias("label"),
        F.when(F.col(ACCEPTED), render_station_log()).otherwise(F.col("value")).alias("value"),
        "path", "line_no")
    where = run_dir(spark, "side-outputs")
    jobs.run_to_end(jobs.start(labelled, f"{where}/checkpoint",
                               foreach_batch=batch_folder_writer(f"{where}/out", "label")))
    out = read_batches(spark, f"{where}/out",
                       "seq BIGINT, value STRING, path STRING, line_no BIGINT, "
                       "batch_id INT, label STRING")
    return out.where(F.col("label").isin(MAIN_LABEL, SIDE_LABEL)).select("seq", "label", "value")


def _with_quarantine(process, rejects: str, keep: tuple[str, ...] = ("seq",),
                     reject_keep: tuple[str, ...] = ("seq", "path", "line_no", "value")):
    """Wrap a per-batch job on typed calls so the same batch, parsed once,
    also stores its rejected lines under ``rejects/batch_id=<n>``."""

    def run(parsed: DataFrame, batch_id: int) -> None:
        parsed = parsed.persist()
        rejected_lines(parsed, reject_keep).write.mode("overwrite").parquet(
            f"{rejects.rstrip('/')}/batch_id={batch_id}")
        process(accepted_calls(parsed, keep), batch_id)
        parsed.unpersist()

    return run


def _interval_job(spark: SparkSession, data_dir: str, anchor: str) -> DataFrame:
    where = run_dir(spark, f"intervals-{anchor}")
    for query in start_caller_intervals(_call_line_stream(spark, data_dir), f"{where}/state",
                                        f"{where}/out", jobs.AVAILABLE_NOW, anchor):
        jobs.run_to_end(query)
    return read_caller_intervals(spark, f"{where}/out")


def caller_first_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller, time since the first non-zero call time, from raw call logs."""
    return _interval_job(spark, data_dir, "first")


def caller_previous_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller, non-zero time since the previous call, from raw call logs."""
    return _interval_job(spark, data_dir, "previous")


def failure_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time unresolved-failure alarms from a stream of raw call-log lines."""
    where = run_dir(spark, "alarm-job")
    jobs.run_to_end(start_failure_alarms(_call_line_stream(spark, data_dir),
                                         f"{where}/checkpoint", f"{where}/out",
                                         trigger=jobs.AVAILABLE_NOW))
    return standing_alarms(spark, f"{where}/out")


def start_failure_alarms(lines: DataFrame, checkpoint: str, out: str,
                         trigger: dict | None = None):
    """Start the alarm job over a stream of raw call-log lines.

    :func:`callstream.streaming.revised_alarms.standing_alarms` reads the alarms
    in ``out``.  Every raised alarm is also printed to text files in
    ``<out>-labelled`` under the label 被叫连续5秒失败, and rejected lines go to
    ``<out>-rejects``.  Started again with the same folders, the job goes on
    where it stopped.
    """
    process = _with_quarantine(
        alarm_batches(output=out, state=f"{checkpoint.rstrip('/')}-state",
                      print_label=ALARM_PRINT_LABEL), f"{out.rstrip('/')}-rejects")
    return jobs.start(parse_call_lines(lines), checkpoint, foreach_batch=process,
                      trigger=trigger or jobs.EVERY_5_SECONDS)


def start_message_alarms(messages: DataFrame, checkpoint: str, out: str,
                         trigger: dict | None = None):
    """The same job over the messages of a topic that carries call-log lines."""
    process = _with_quarantine(
        alarm_batches(output=out, state=f"{checkpoint.rstrip('/')}-state",
                      order=("partition", "offset")),
        f"{out.rstrip('/')}-rejects", keep=("partition", "offset"),
        reject_keep=("partition", "offset", "raw_value"))
    return jobs.start(_parsed_messages(messages), checkpoint, foreach_batch=process,
                      trigger=trigger or jobs.EVERY_5_SECONDS)


def failure_alarm_processing_time(spark: SparkSession, data_dir: str,
                                  timeout_ms: int = 5000) -> DataFrame:
    """Wall-clock alarms: 5 s after a callee's failure unless another outcome
    arrives first.  Runs until the input is consumed and the pending timers
    have had time to fire, then stops."""
    calls = accepted_calls(parse_call_lines(_call_line_stream(spark, data_dir)))
    alarms = failure_alarms_processing_time(calls, timeout_ms=timeout_ms)
    where = run_dir(spark, "alarm-wall-clock")
    query = jobs.start(alarms, f"{where}/checkpoint", path=f"{where}/out",
                       trigger={"processingTime": "1 second"})
    try:
        jobs.wait_for_input_consumed(query)
        # Every deadline is set by now; a batch begun after the last one fires it.
        last_deadline = datetime.now(timezone.utc) + timedelta(milliseconds=timeout_ms)
        jobs.wait_for_batch_begun_after(query, last_deadline)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(alarms.schema).parquet(f"{where}/out")


def call_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw call logs into a typed table and a quarantine, exactly once.

    Each micro-batch is stored under its batch id (a retried batch replaces
    its own folder) and the file source remembers consumed files in the
    checkpoint, so running the job again on the same checkpoint adds nothing.
    """
    where = run_dir(spark, "call-log-load")
    for _ in range(2):  # the second run finds nothing new
        jobs.run_to_end(start_call_log_load(_call_line_stream(spark, data_dir),
                                            f"{where}/checkpoint", f"{where}/out",
                                            trigger=jobs.AVAILABLE_NOW))
    return read_loaded_calls(spark, f"{where}/out")


def start_call_log_load(lines: DataFrame, checkpoint: str, out: str,
                        trigger: dict | None = None):
    """Start the load of a stream of raw call-log lines into the tables in
    ``out``.  A restart with the same folders adds only new lines."""
    routed = parse_call_lines(lines).select(
        "seq", "path", "line_no", "value", "sid", "call_out", "call_in", "call_type", "call_time",
        "duration", F.when(F.col(ACCEPTED), "typed").otherwise("quarantine").alias("table"))
    return jobs.start(routed, checkpoint, foreach_batch=batch_folder_writer(out, "table"),
                      trigger=trigger or jobs.EVERY_5_SECONDS)


def read_loaded_calls(spark: SparkSession, path: str) -> DataFrame:
    """The typed call table that :func:`start_call_log_load` fills."""
    out = read_batches(spark, path,
                       "seq BIGINT, path STRING, line_no BIGINT, value STRING, sid STRING, "
                       "call_out STRING, call_in STRING, call_type STRING, call_time BIGINT, "
                       "duration BIGINT, batch_id INT, table STRING")
    return out.where(F.col("table") == "typed").select(
        "seq", "path", "line_no", "sid", "call_out", "call_in", "call_type", "call_time",
        "duration")


def _station_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "station_logs", STATION_LOGS_SCHEMA)


def call_log_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every call record to table ``t_station_log``.

    With a database, ``callstream.sinks.store.jdbc_append_writer`` does the
    inserts; here the table is a Parquet table written per micro-batch.
    """
    rows = _station_stream(spark, data_dir).select(
        "sid", "call_out", "call_in", "call_type", "call_time", "duration")
    where = run_dir(spark, "t_station_log")
    jobs.run_to_end(jobs.start(rows, f"{where}/checkpoint",
                               foreach_batch=batch_folder_writer(f"{where}/table")))
    return read_batches(spark, f"{where}/table",
                        "sid STRING, call_out STRING, call_in STRING, call_type STRING, "
                        "call_time BIGINT, duration BIGINT, batch_id INT").drop("batch_id")


def start_hourly_files(lines: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None, lines_per_file: int = LINES_PER_FILE
                       ) -> StreamingQuery:
    """Start the rolling-file job on a stream of text lines with their hour
    (``bucket, value``): new files every 10 s by default, each line stored once.

    :func:`callstream.sinks.archive.read_archive` reads the files back.
    """
    return jobs.start(lines, checkpoint, trigger=trigger or {"processingTime": "10 seconds"},
                      foreach_batch=hour_file_writer(path, lines_per_file))


def _hourly_files(spark: SparkSession, name: str, lines: DataFrame) -> DataFrame:
    where = run_dir(spark, name)
    jobs.run_to_end(start_hourly_files(lines, f"{where}/out", f"{where}/checkpoint",
                                       jobs.AVAILABLE_NOW))
    return read_archive(spark, f"{where}/out")


def call_log_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records as text lines in one folder per UTC hour of ``call_time``."""
    return _hourly_files(spark, "hourly-files", hour_buckets(_station_stream(spark, data_dir)))


def call_log_wall_clock_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records as text lines in one folder per UTC wall-clock hour at
    which each micro-batch is written."""
    lines = _station_stream(spark, data_dir).select(
        hour_bucket(F.unix_millis(F.current_timestamp())).alias("bucket"),
        render_station_log().alias("value"))
    return _hourly_files(spark, "wall-clock-files", lines)


# --- restartable jobs ------------------------------------------------------------

def start_word_totals(lines: DataFrame, checkpoint: str, changes: str,
                      trigger: dict | None = None):
    """Start the checkpointed word-total job: progress and totals are saved
    every trigger (every 5 s by default); per-trigger changes go to ``changes``.

    Stopping it at any point and starting it again with the same
    ``checkpoint`` continues the totals with no line lost or counted twice;
    :func:`read_word_totals` gives the current totals.
    """
    return jobs.start(jobs.word_totals(lines), checkpoint, output_mode="update",
                      trigger=trigger or jobs.EVERY_5_SECONDS,
                      foreach_batch=batch_folder_writer(changes))


def read_word_totals(spark: SparkSession, changes: str) -> DataFrame:
    return _current_totals(spark, changes)


def start_caller_intervals(lines: DataFrame, checkpoint: str, out: str,
                           trigger: dict | None = None, anchor: str = "previous"
                           ) -> list[StreamingQuery]:
    """Start the checkpointed job from raw call-log lines to the time since each
    caller's previous call (or ``first`` timed call).

    The time that a caller carries from batch to batch is kept in Spark's state
    store, so a restart on the same ``checkpoint`` neither loses nor repeats an
    interval.  Rejected lines go to ``<out>-rejects``.
    """
    return start_scan(parse_call_lines(lines), intervals(anchor), checkpoint,
                      batch_folder_writer(out), trigger or jobs.EVERY_5_SECONDS,
                      lambda stage: _with_quarantine(stage, f"{out.rstrip('/')}-rejects"))


def read_caller_intervals(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "seq BIGINT, call_out STRING, interval_ms BIGINT, "
                                    "batch_id INT").drop("batch_id")


# --- the same jobs against live systems ------------------------------------------

def _word_upserts(lines: DataFrame) -> DataFrame:
    totals = jobs.word_totals(lines, drop_empty=False)
    return totals.select(F.col("word").alias("field"), F.col("cnt").cast("string").alias("value"))


def start_count_hash_upsert(lines: DataFrame, client_factory, checkpoint: str,
                            trigger: dict | None = None):
    """Keep hash ``t_wc`` of a key-value store at each word's running total.

    ``client_factory`` opens a client with ``pipeline()`` / ``hset`` (for
    example ``lambda: redis.Redis(host, port)``); each trigger sends the totals
    that changed.
    """
    return jobs.start(_word_upserts(lines), checkpoint, output_mode="update",
                      trigger=trigger or {"processingTime": "1 second"},
                      foreach_batch=hash_upsert_writer(HASH_NAME, client_factory))


def start_table_append(calls: DataFrame, url: str, checkpoint: str,
                       properties: dict[str, str] | None = None, table: str = "t_station_log",
                       trigger: dict | None = None):
    """Insert every call record of a stream into a relational table over JDBC.

    A batch that is retried after a failure may insert rows again; see
    :func:`start_table_load`.
    """
    return jobs.start(calls.select(*CALL_FIELDS), checkpoint, trigger=trigger or {"processingTime": "1 second"},
                      foreach_batch=jdbc_append_writer(url, table, properties))


def start_table_load(calls: DataFrame, connect: Callable[[], Any], job: str, checkpoint: str,
                     table: str = "t_station_log", trigger: dict | None = None, **options
                     ) -> StreamingQuery:
    """Insert every call record of a stream into a relational table exactly once.

    ``connect`` opens a DB-API connection to a database with ``table`` and the
    ledger of :func:`callstream.sinks.store.ledger_append_writer`, which gets ``options``.
    """
    return jobs.start(calls.select(*CALL_FIELDS), checkpoint, trigger=trigger or {"processingTime": "1 second"},
                      foreach_batch=ledger_append_writer(connect, table, CALL_FIELDS, job, **options))


def start_token_publish(lines: DataFrame, bootstrap_servers: str, checkpoint: str,
                        trigger: dict | None = None):
    """Publish every token of a line stream to the output topic, unkeyed."""
    toks = tokenize(lines.select("line_id", "value"))
    return start_publish(token_messages(toks, OUTPUT_TOPIC), bootstrap_servers, checkpoint,
                         trigger)


def start_running_count_publish(lines: DataFrame, bootstrap_servers: str, checkpoint: str,
                                trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish each token's running count, keyed by the word, to the output topic."""

    def send(messages: DataFrame) -> None:
        (messages.write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).save())

    def publish(counted: DataFrame, batch_id: int) -> None:
        messages = count_messages(counted, OUTPUT_TOPIC).persist()
        publish_totals_last(messages, send)
        messages.unpersist()

    return start_scan(tokenize(lines.select("line_id", "value")), _token_counts(), checkpoint,
                      publish, trigger or {"processingTime": "1 second"})


def publish_totals_last(messages: DataFrame, send: Callable[[DataFrame], None]) -> None:
    """Send the running counts of one batch so that each word's last message
    holds its total: first all earlier counts, then one total per word."""
    count = F.col("value").cast("string").cast("bigint")
    totals = messages.groupBy("topic", "key").agg(F.max(count).alias("_total"))
    marked = messages.join(totals, ["topic", "key"]).withColumn("_last", count == F.col("_total"))
    for last in (~F.col("_last"), F.col("_last")):
        send(marked.where(last).select("topic", "key", "value"))


def decoded_pairs(messages: DataFrame) -> DataFrame:
    """``partition, offset, key, value`` with key and value decoded from
    UTF-8; nulls stay null."""
    return messages.select("partition", "offset", decode_utf8("key").alias("key"),
                           decode_utf8("value").alias("value"))


def start_message_pairs(spark: SparkSession, bootstrap_servers: str, topic: str,
                        group_id: str, out: str, checkpoint: str,
                        trigger: dict | None = None):
    """Consume a topic as a named consumer group from its latest offsets and
    store the decoded pairs; a restart resumes from the job's checkpoint."""
    msgs = stream_topic(spark, bootstrap_servers, topic, starting_offsets="latest",
                        group_id=group_id)
    return jobs.start(decoded_pairs(msgs), checkpoint, path=out,
                      trigger=trigger or {"processingTime": "1 second"})
