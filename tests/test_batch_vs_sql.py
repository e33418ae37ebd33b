"""Batch jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from callstream.plans import calls, words
from tests.conftest import assert_same_rows

CASES = [
    (words.line_tokens, words.LINE_TOKENS_SQL),
    (words.nonempty_tokens, words.NONEMPTY_TOKENS_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (lambda s, d: words.running_word_count_batch(s, d, drop_empty=True),
     words.RUNNING_WORD_COUNT_SQL),
    (lambda s, d: words.running_word_count_batch(s, d, drop_empty=False),
     words.RUNNING_WORD_COUNT_WITH_EMPTY_SQL),
    (calls.call_log_ingest, calls.CALL_LOG_INGEST_SQL),
    (calls.call_log_rejects, calls.CALL_LOG_REJECTS_SQL),
    (calls.call_outcome_routes, calls.CALL_OUTCOME_ROUTES_SQL),
    (calls.call_tag_select, calls.CALL_TAG_SELECT_SQL),
    (calls.call_record_render, calls.CALL_RECORD_RENDER_SQL),
    (calls.outcome_counts, calls.OUTCOME_COUNTS_SQL),
    (calls.talk_time_per_caller, calls.TALK_TIME_PER_CALLER_SQL),
    (calls.failures_per_callee, calls.FAILURES_PER_CALLEE_SQL),
    (calls.hourly_call_counts, calls.HOURLY_CALL_COUNTS_SQL),
    (calls.since_first_call, calls.SINCE_FIRST_CALL_SQL),
    (calls.since_previous_call, calls.SINCE_PREVIOUS_CALL_SQL),
    (calls.running_talk_time, calls.RUNNING_TALK_TIME_SQL),
    (calls.running_calls_per_callee, calls.RUNNING_CALLS_PER_CALLEE_SQL),
    (calls.failure_alarm, calls.FAILURE_ALARM_SQL),
    (calls.hourly_outcome_counts, calls.HOURLY_OUTCOME_COUNTS_SQL),
    (calls.callee_failure_share, calls.CALLEE_FAILURE_SHARE_SQL),
    (calls.dial_sessions, calls.DIAL_SESSIONS_SQL),
    (calls.call_record_triage, calls.CALL_RECORD_TRIAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[
    getattr(c[0], "__name__", "job") + f"_{i}" for i, c in enumerate(CASES)])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)
