"""Batch operators: DataFrame in, DataFrame out."""

from callstream.operators.aggregates import (
    failures_per_callee,
    hourly_call_counts,
    outcome_counts,
    talk_time_per_caller,
)
from callstream.operators.alarms import alarm_message, unresolved_failures
from callstream.operators.calls import (
    accepted_calls,
    fail_on_reject,
    parse_call_lines,
    rejected_lines,
)
from callstream.operators.ordered import (
    running_latest,
    running_total,
    since_first,
    since_previous,
    with_neighbours,
)
from callstream.operators.sessions import dial_sessions
from callstream.operators.routing import (
    route_calls,
    route_rows,
    select_tag,
    split_routes,
    tag_calls,
    write_routes,
)
from callstream.operators.words import render_pair, running_word_count, tokenize, word_count

__all__ = [
    "accepted_calls",
    "dial_sessions",
    "alarm_message",
    "fail_on_reject",
    "failures_per_callee",
    "hourly_call_counts",
    "outcome_counts",
    "parse_call_lines",
    "rejected_lines",
    "render_pair",
    "route_calls",
    "route_rows",
    "running_latest",
    "running_total",
    "running_word_count",
    "select_tag",
    "since_first",
    "since_previous",
    "split_routes",
    "tag_calls",
    "talk_time_per_caller",
    "tokenize",
    "unresolved_failures",
    "with_neighbours",
    "word_count",
    "write_routes",
]
