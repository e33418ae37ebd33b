"""Randomised checks of the ordered operators against plain per-key loops.

Each test builds many small random keys in one DataFrame, so one Spark job
checks hundreds of sequences with ties, zero times, copies and disorder.
"""

from __future__ import annotations

import random

import pytest

from callstream.operators import running_total, since_first, since_previous, unresolved_failures

KINDS = ["fail", "fail", "fail", "success", "busy", "barring", "FAIL", None]


def random_calls(seed: int, keys: int = 300):
    rng = random.Random(seed)
    rows, seq = [], 0
    for k in range(keys):
        t = rng.choice([0, 1000, 50_000])
        for _ in range(rng.randint(1, 12)):
            seq += rng.choice([1, 1, 1, 0])  # 0: a copy of the previous arrival
            if rows and seq == rows[-1][0] and rows[-1][1] == f"k{k}":
                rows.append(rows[-1])
                continue
            t += rng.choice([0, 1, 2000, 4999, 5000, 7000, -3000])
            if rng.random() < 0.05:
                t = 0
            seq = max(seq, rows[-1][0] + 1 if rows else 0)
            rows.append((seq, f"k{k}", rng.choice(KINDS), t, rng.randint(0, 60)))
    return rows


SCHEMA = "seq BIGINT, key STRING, kind STRING, t BIGINT, d BIGINT"


def loop_alarms(rows, timeout, horizon):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    fired = []
    for key, rs in by_key.items():
        deadline = None
        for seq, _, kind, t, _ in sorted(rs, key=lambda r: (r[3], r[0])):
            if deadline is not None and deadline <= t:
                fired.append((key, deadline))
                deadline = None
            if kind == "fail":
                if deadline is None:
                    deadline = t + timeout
            else:
                deadline = None
        if deadline is not None and deadline <= horizon:
            fired.append((key, deadline))
    return sorted(fired)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("rows_per_block,max_fold", [(None, 100_000), (7, 100_000), (7, 1)])
def test_alarm_matches_loop(spark, seed, rows_per_block, max_fold):
    rows = random_calls(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = unresolved_failures(df, key="key", time="t", order="seq", outcome="kind",
                              rows_per_block=rows_per_block, max_fold=max_fold)
    horizon = max(r[3] for r in rows)
    assert sorted((r.key, r.fired_at) for r in got.collect()) == loop_alarms(rows, 5000, horizon)


@pytest.mark.parametrize("seed", [4, 5])
def test_scans_match_loops(spark, seed):
    rows = random_calls(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    by_key = {}
    for r in sorted(rows, key=lambda r: r[0]):
        by_key.setdefault(r[1], []).append(r)
    want_prev, want_first, want_total = [], [], []
    for key, rs in by_key.items():
        anchor, prev, total = None, None, 0
        for seq, _, _, t, d in rs:
            total += d
            want_total.append((seq, key, total))
            if prev is not None and t - prev != 0:
                want_prev.append((seq, key, t - prev))
            prev = t
            if anchor is not None:
                want_first.append((seq, key, t - anchor))
            elif t != 0:
                anchor = t
    got_prev = since_previous(df, "key", "seq", "t", rows_per_block=5)
    assert sorted(tuple(r) for r in got_prev.collect()) == sorted(want_prev)
    got_first = since_first(df, "key", "seq", "t")
    assert sorted(tuple(r) for r in got_first.collect()) == sorted(want_first)
    got_total = running_total(df, "key", "seq", "d", rows_per_block=5).select("seq", "key", "total")
    assert sorted(tuple(r) for r in got_total.collect()) == sorted(want_total)


def test_long_burst_by_jumping(spark):
    # One callee failing every 700 ms for a long stretch: a single burst that
    # the doubling path resolves (max_fold=10 forces it).
    times = [i * 700 for i in range(400)]
    rows = [(i, "hot", "fail", t, 0) for i, t in enumerate(times)] + [
        (1000, "hot", "success", times[-1] + 3000, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = unresolved_failures(df, key="key", time="t", order="seq", outcome="kind",
                              max_fold=10)
    horizon = max(r[3] for r in rows)
    assert sorted((r.key, r.fired_at) for r in got.collect()) == loop_alarms(rows, 5000, horizon)


def jvm_split(line: str) -> list[str]:
    """Plain-Python statement of String.split(" "): trailing empties dropped."""
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def test_tokenizer_matches_split_rule(spark):
    from callstream.functions import split_tokens
    rng = random.Random(11)
    alphabet = ["a", "B", " ", " ", "\t", "\r", " ", "　", ",", "é", "é", "字"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))
             for _ in range(3000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i BIGINT, s STRING")
    got = {r.i: r.t for r in df.select("i", split_tokens("s").alias("t")).collect()}
    assert all(got[i] == jvm_split(s) for i, s in enumerate(lines))


def jvm_parse(line: str):
    """Plain-Python statement of the call-line rule: split on ',', drop
    trailing empty fields, need six, trim U+0000-U+0020, strict 64-bit ints."""
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 6:
        return None
    f = [x.strip("".join(chr(c) for c in range(33))) for x in fields[:6]]

    def to_long(text):
        body = text[1:] if text[:1] in "+-" else text
        if not body or not all(ch.isdecimal() for ch in body):
            return None
        value = int(("-" if text[:1] == "-" else "") + "".join(str(int(ch)) for ch in body))
        return value if -(1 << 63) <= value < (1 << 63) else None

    t, d = to_long(f[4]), to_long(f[5])
    if t is None or d is None:
        return None
    return (f[0], f[1], f[2], f[3], t, d)


def test_call_parser_matches_rule(spark):
    from callstream.operators import accepted_calls, parse_call_lines
    rng = random.Random(12)
    pieces = ["s", " ", "\t", "", "1", "-2", "+3", "１２", "٣", "1.0", "1e3", "x",
              "9223372036854775807", "9223372036854775808", "-9223372036854775808", "\r", '"q"']
    lines = []
    for _ in range(3000):
        n = rng.randint(0, 8)
        lines.append(",".join("".join(rng.choice(pieces) for _ in range(rng.randint(0, 2)))
                              for _ in range(n)))
    rows = [(i, "f", i, s) for i, s in enumerate(lines)]
    df = spark.createDataFrame(rows, "seq BIGINT, path STRING, line_no BIGINT, value STRING")
    got = {r.seq: tuple(r)[1:] for r in accepted_calls(parse_call_lines(df)).collect()}
    want = {i: p for i, s in enumerate(lines) if (p := jvm_parse(s)) is not None}
    assert got == want
