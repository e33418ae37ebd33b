"""Call-log parsing, routing, intervals and alarms on small hand-made logs."""

from __future__ import annotations

import pytest

from callstream.operators import (
    accepted_calls,
    fail_on_reject,
    parse_call_lines,
    rejected_lines,
    route_calls,
    running_total,
    since_first,
    since_previous,
    split_routes,
    tag_calls,
    select_tag,
    unresolved_failures,
)

# Calls made up for the tests: caller, callee, outcome, milliseconds after T0
# and talk time.  Nobody uses numbers that start with 10.
T0 = 1780300000000
P, Q, R = "10155500017", "10155500028", "10155500039"
X, Y = "10199900001", "10199900002"
LOG = [
    (P, X, "success", 0, 42), (Q, X, "fail", 1000, 0), (P, Y, "fail", 2500, 0),
    (Q, X, "busy", 3000, 0), (R, Y, "fail", 6000, 0), (P, X, "barring", 9000, 0),
    (R, Y, "success", 9500, 18), (Q, Y, "fail", 12000, 0), (P, X, "success", 20000, 7),
]


@pytest.fixture()
def log_lines(spark):
    rows = [(i + 1, "calls.txt", i + 1, f"mast-{i % 4},{who},{to},{kind},{T0 + dt},{talk}")
            for i, (who, to, kind, dt, talk) in enumerate(LOG)]
    return spark.createDataFrame(rows, "seq BIGINT, path STRING, line_no BIGINT, value STRING")


@pytest.fixture()
def calls(log_lines):
    return accepted_calls(parse_call_lines(log_lines))


def test_parse_every_call(calls):
    kinds = {}
    for r in calls.collect():
        kinds[r.call_type] = kinds.get(r.call_type, 0) + 1
    assert kinds == {"fail": 4, "success": 3, "barring": 1, "busy": 1}


def test_routes_and_tags(calls):
    routes = split_routes(route_calls(calls))
    assert sorted(r.seq for r in routes["success"].collect()) == [1, 7, 9]
    assert routes["not_success"].count() == 6
    named = split_routes(route_calls(calls, main="ok", side="rest"), ["ok", "rest"])
    assert (named["ok"].count(), named["rest"].count()) == (3, 6)
    tagged = tag_calls(calls)
    assert sorted(r.seq for r in select_tag(tagged, "Success").collect()) == [1, 7, 9]
    assert select_tag(tagged, "No Success").count() == 6


def test_since_first(calls):
    got = sorted((r.call_out, r.interval_ms) for r in since_first(calls).collect())
    assert got == [(P, 2500), (P, 9000), (P, 20000), (Q, 2000), (Q, 11000), (R, 3500)]


@pytest.mark.parametrize("rows_per_block", [None, 1, 3])
def test_since_previous(calls, rows_per_block):
    got = sorted((r.call_out, r.interval_ms)
                 for r in since_previous(calls, rows_per_block=rows_per_block).collect())
    assert got == [(P, 2500), (P, 6500), (P, 11000), (Q, 2000), (Q, 9000), (R, 3500)]


def test_alarm_on_the_log(calls):
    fired = sorted(r.fired_at for r in unresolved_failures(calls).collect())
    assert fired == [T0 + 7500, T0 + 17000]


def _one_key(spark, times, seqs=None):
    seqs = seqs or list(range(1, len(times) + 1))
    rows = [(s, "k", t) for s, t in zip(seqs, times)]
    return spark.createDataFrame(rows, "seq BIGINT, call_out STRING, call_time BIGINT")


@pytest.mark.parametrize("rows_per_block", [None, 1, 2])
def test_intervals_follow_arrival_order(spark, rows_per_block):
    calls = _one_key(spark, [0, 10, 25, 25, 0, 5])
    first = [r.interval_ms for r in since_first(calls).orderBy("seq").collect()]
    assert first == [15, 15, -10, -5]
    prev = [r.interval_ms for r in since_previous(calls, rows_per_block=rows_per_block)
            .orderBy("seq").collect()]
    assert prev == [10, 15, -25, 5]


def test_copies_of_a_row(spark):
    # Two copies of each arrival (equal seq): the copy of the anchor gives 0,
    # the copy's zero gap is dropped.
    calls = _one_key(spark, [10, 10, 30, 30], seqs=[1, 1, 2, 2])
    assert sorted(r.interval_ms for r in since_first(calls).collect()) == [0, 20, 20]
    assert [r.interval_ms for r in since_previous(calls).collect()] == [20]


@pytest.mark.parametrize("rows_per_block", [None, 1, 2])
def test_running_total_matches_prefix_sums(spark, rows_per_block):
    rows = [(i, "k" if i % 3 else "j", i * 2) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, v BIGINT")
    got = {r.seq: r.total for r in running_total(df, "key", "seq", "v",
                                                  rows_per_block=rows_per_block).collect()}
    want, acc = {}, {}
    for seq, key, v in rows:
        acc[key] = acc.get(key, 0) + v
        want[seq] = acc[key]
    assert got == want


def test_ingest_edge_cases(spark):
    good = ["\t042 , 1 ,2, busy ,+5, 7 ,extra", ",1,2,fail,3,4", "s,1,2,x,１２,0\r",
            "s,1,2,x,-9223372036854775808,0"]
    bad = ["", "s,1,2,fail,3", "s,1,2,fail,1.0,1", "s,1,2,fail,1e3,1",
           "s,1,2,fail,9223372036854775808,1", "s,1,2,fail,5,,", "sid,call_out,call_in,t,ct,d"]
    rows = [(i, "f", i, v) for i, v in enumerate(good + bad)]
    lines = spark.createDataFrame(rows, "seq BIGINT, path STRING, line_no BIGINT, value STRING")
    parsed = parse_call_lines(lines)
    ok = {r.seq: r for r in accepted_calls(parsed).collect()}
    assert sorted(ok) == [0, 1, 2, 3]
    assert (ok[0].sid, ok[0].call_type, ok[0].call_time, ok[0].duration) == ("042", "busy", 5, 7)
    assert ok[1].sid == "" and ok[2].call_time == 12
    assert ok[3].call_time == -9223372036854775808
    assert sorted(r.seq for r in rejected_lines(parsed).collect()) == list(
        range(len(good), len(good) + len(bad)))
    with pytest.raises(Exception, match="unparseable call-log line"):
        accepted_calls(fail_on_reject(parsed)).collect()


ALARM_CASES = [
    ("lone failure", [("fail", 0)], [5000]),
    ("success cancels", [("fail", 0), ("success", 4999)], []),
    ("busy cancels too", [("fail", 0), ("busy", 1000)], []),
    ("not extended", [("fail", 0), ("fail", 4000)], [5000]),
    ("re-arms after firing", [("fail", 0), ("fail", 4000), ("fail", 6000)], [5000, 11000]),
    ("re-arms after a cancel", [("fail", 0), ("success", 1000), ("fail", 2000)], [7000]),
    ("timer wins a tie", [("fail", 0), ("success", 5000)], [5000]),
    ("failure at the deadline", [("fail", 0), ("fail", 5000)], [5000, 10000]),
    ("no failure", [("success", 0)], []),
    ("pending at the horizon", [("fail", 18000)], []),
    ("other case does not arm", [("FAIL", 0), (None, 100)], []),
]


def alarm_input(spark, events):
    rows = [(i, "callee", kind, t) for i, (kind, t) in enumerate(events)]
    return spark.createDataFrame(rows, "seq BIGINT, call_in STRING, call_type STRING, "
                                       "call_time BIGINT")


@pytest.mark.parametrize("max_fold", [100_000, 1])
@pytest.mark.parametrize("name,events,want", ALARM_CASES, ids=[c[0] for c in ALARM_CASES])
def test_alarm_cases(spark, name, events, want, max_fold):
    got = unresolved_failures(alarm_input(spark, events), timeout_ms=5000, horizon=20000,
                              rows_per_block=1, max_fold=max_fold)
    assert sorted(r.fired_at for r in got.collect()) == want
    for r in got.collect():
        assert r.message == f"触发的时间：{r.fired_at} 手机号：callee"


@pytest.mark.parametrize("rows_per_block", [None, 1])
def test_dial_sessions(spark, rows_per_block):
    from callstream.operators import dial_sessions
    # Made-up calls of one caller to one callee: retries, a success, a long
    # pause, and a copy of the last row from a retried append.
    rows = [(1, "a", "k", "fail", 0), (2, "a", "k", "busy", 10_000),
            (3, "a", "k", "success", 20_000), (4, "a", "k", "fail", 30_000),
            (5, "a", "k", "fail", 100_000), (5, "a", "k", "fail", 100_000),
            (6, "b", "k", "success", 5)]
    df = spark.createDataFrame(rows, "seq BIGINT, call_out STRING, call_in STRING, "
                                     "call_type STRING, call_time BIGINT")
    got = sorted(tuple(r) for r in dial_sessions(df, rows_per_block=rows_per_block).collect())
    assert got == [("a", "k", 0, 3, 20_000, True), ("a", "k", 30_000, 1, 0, False),
                   ("a", "k", 100_000, 1, 0, False), ("b", "k", 5, 1, 0, True)]


def test_hour_bucket_edges(spark):
    from callstream.functions import hour_bucket
    df = spark.createDataFrame([(0,), (3_599_999,), (3_600_000,), (-1,),
                                (1780272160296,), (9223372036854775807,)], "t BIGINT")
    got = [r[0] for r in df.select(hour_bucket("t")).collect()]
    assert got == ["1970-01-01--00", "1970-01-01--00", "1970-01-01--01", "1969-12-31--23",
                   "2026-06-01--00", None]


def test_extreme_times(spark):
    # Made-up calls at both ends of the 64-bit range.
    lo, hi = -(1 << 63), (1 << 63) - 1
    calls = spark.createDataFrame(
        [(1, "c", "k", "fail", lo), (2, "c", "k", "fail", hi), (3, "c", "k", "fail", 7)],
        "seq BIGINT, call_out STRING, call_in STRING, call_type STRING, call_time BIGINT")
    fired = sorted(r.fired_at for r in unresolved_failures(calls).collect())
    assert fired == [lo + 5000, 5007]
    gaps = {r.seq: r.interval_ms for r in since_previous(calls).collect()}
    assert gaps == {2: -1, 3: 7 - hi}
    gaps = {r.seq: r.interval_ms for r in since_first(calls).collect()}
    assert gaps == {2: -1, 3: 7 + lo}
