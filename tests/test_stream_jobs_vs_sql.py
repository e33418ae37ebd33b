"""Streaming and file-writing jobs against reference SQL on the small tables."""

from __future__ import annotations

import codecs

import duckdb
import pytest

from callstream.plans import calls, streams, words
from tests.conftest import assert_same_rows, duck, rows_of

CASES = [
    (streams.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (streams.file_stream_running_word_count, words.RUNNING_WORD_COUNT_WITH_EMPTY_SQL),
    (streams.streaming_word_totals, words.NONEMPTY_WORD_COUNT_SQL),
    (streams.word_state_export, words.NONEMPTY_WORD_COUNT_SQL),
    (streams.resume_word_count_from_saved, words.RESUMED_WORD_COUNT_SQL),
    (streams.word_count_text_export, words.WORD_COUNT_TEXT_SQL),
    (streams.token_publish, words.TOKEN_PUBLISH_SQL),
    (streams.running_count_publish, words.RUNNING_COUNT_PUBLISH_SQL),
    (streams.count_hash_upsert, words.HASH_AFTER_UPSERT_SQL),
    (streams.call_log_load, calls.CALL_LOG_LOAD_SQL),
    (streams.call_log_side_outputs, calls.CALL_LOG_SIDE_OUTPUTS_SQL),
    (streams.caller_first_interval_job, calls.CALLER_FIRST_INTERVAL_SQL),
    (streams.caller_previous_interval_job, calls.CALLER_PREVIOUS_INTERVAL_SQL),
    (streams.failure_alarm_job, calls.FAILURE_ALARM_JOB_SQL),
    (streams.call_log_table_append, calls.CALL_LOG_TABLE_APPEND_SQL),
    (streams.call_log_hourly_files, calls.CALL_LOG_HOURLY_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


def _messages(data_dir, topic):
    con = duck(data_dir)
    return con.sql(f"SELECT partition, \"offset\", key, value FROM inbound_messages "
                   f"WHERE topic = '{topic}'").fetchall()


def _text(b):
    return None if b is None else codecs.decode(bytes(b), "utf-8", "replace")


def test_message_values_and_pairs(spark, small_dir):
    want_values = sorted((p, o, _text(v)) for p, o, k, v in _messages(small_dir, "words-in"))
    got = sorted(tuple(r) for r in streams.message_values(spark, small_dir).collect())
    assert got == want_values
    want_pairs = sorted((p, o, _text(k), _text(v)) for p, o, k, v in _messages(small_dir, "pairs"))
    got = sorted(tuple(r) for r in streams.message_pairs(spark, small_dir).collect())
    assert got == want_pairs


def _words(data_dir):
    for p, o, k, v in sorted(_messages(data_dir, "words-in")):
        if v is None:
            continue
        line = _text(v)
        toks = [""] if line == "" else (line.rstrip(" ").split(" ") if line.strip(" ") else [])
        yield from (t for t in toks if t != "")


def test_message_word_count_and_publish(spark, small_dir):
    want = {}
    for w in _words(small_dir):
        want[w] = want.get(w, 0) + 1
    got = {r.word: r.cnt for r in streams.message_word_count(spark, small_dir).collect()}
    assert got == want
    published = streams.message_count_publish(spark, small_dir).collect()
    assert {r.topic for r in published} == {"topic_tst"}
    values = {}
    for r in published:
        values.setdefault(bytes(r.key).decode("utf-8"), []).append(int(bytes(r.value)))
    assert {w: sorted(v) for w, v in values.items()} == {
        w: list(range(1, n + 1)) for w, n in want.items()}


def test_message_call_ingest_and_alarm(spark, small_dir):
    con = duck(small_dir)
    rows = [(p, o, _text(v)) for p, o, k, v in _messages(small_dir, "station-calls")]
    con.execute("CREATE TABLE decoded (partition INT, \"offset\" BIGINT, value VARCHAR)")
    con.executemany("INSERT INTO decoded VALUES (?, ?, ?)", rows)
    parse = calls.PARSED_LINES_SQL.replace(
        "SELECT seq, path, line_no, value, string_split(value, ',') AS p FROM call_log_lines",
        "SELECT partition, \"offset\", value, string_split(value, ',') AS p FROM decoded"
    ).replace("SELECT seq, path, line_no, value, sid,", "SELECT partition, \"offset\", value, sid,")
    ingest = (f"SELECT partition, \"offset\", sid, call_out, call_in, call_type, call_time, "
              f"duration FROM ({parse}) WHERE has_fields AND call_time IS NOT NULL "
              f"AND duration IS NOT NULL")
    want = sorted(tuple(r) for r in con.sql(ingest).fetchall())
    got = sorted(tuple(r) for r in streams.message_call_ingest(spark, small_dir).collect())
    assert got == want
    alarm = calls.alarm_sql(f"SELECT *, partition * 10000000000 + \"offset\" AS seq "
                             f"FROM ({ingest})", "seq")
    want = sorted(tuple(r) for r in con.sql(alarm).fetchall())
    got = sorted(tuple(r) for r in streams.message_call_alarm(spark, small_dir).collect())
    assert got == want
