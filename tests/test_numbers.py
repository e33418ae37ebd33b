"""Reports on phone numbers and file keywords: reference SQL, plain loops, cases by hand."""

from __future__ import annotations

import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from callstream.operators import ordered
from callstream.operators.networks import core_numbers
from callstream.plans import numbers, words
from tests.conftest import assert_same_rows

CASES = [
    (numbers.cloned_numbers, numbers.CLONED_NUMBERS_SQL),
    (numbers.callee_outages, numbers.CALLEE_OUTAGES_SQL),
    (words.file_keywords, words.FILE_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("rows_per_block", [None, 5])
def test_places_at_once_equals_a_plain_loop(spark, rows_per_block):
    """Made-up stays, many of them by one key, some touching, some repeated."""
    draw = random.Random(3)
    rows = []
    for _ in range(150):
        at = draw.randint(0, 400)
        rows.append((draw.choice(["hot", "hot", "a", "b"]), draw.choice("uvw"), at, at + draw.randint(0, 9)))
    rows += rows[:10] + [("one", "u", 0, 5), ("one", "v", 5, 9), ("same", "u", 0, 5), ("same", "u", 2, 9)]
    want = {}
    for key in {r[0] for r in rows}:
        at_once = [len({p for k, p, a, b in rows if k == key and a <= t < b}) for t in range(420)]
        if max(at_once) > 1:
            want[key] = (max(at_once), next(t for t, n in enumerate(at_once) if n > 1),
                         sum(n > 1 for n in at_once))
    df = spark.createDataFrame(rows, "who STRING, place STRING, a BIGINT, b BIGINT")
    got = numbers.places_at_once(df, "who", "place", "a", "b", rows_per_block).collect()
    assert {r.who: tuple(r)[1:] for r in got} == want


def peeled(pairs: set[frozenset]) -> dict:
    """Core numbers by taking away the node with the fewest links, one by one."""
    near = {n: {m for p in pairs if n in p for m in p} - {n} for p in pairs for n in p}
    links, core, level = {n: len(m) for n, m in near.items()}, {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        level = max(level, len(near[node]))
        core[node] = (links[node], level)
        for other in near.pop(node):
            near[other].discard(node)
    return core


def test_core_numbers_equal_peeling(spark):
    """Made-up calls: a dense ring, a hub with many callers, a chain, odd rows."""
    draw = random.Random(5)
    rows = [(f"r{draw.randrange(9)}", f"r{draw.randrange(9)}") for _ in range(60)]
    rows += [("hub", f"c{n}") for n in range(40)] + [(f"n{n}", f"n{n + 1}") for n in range(9)]
    rows += [("hub", "r1"), ("c1", "hub"), ("alone", "alone"), (None, "r1"), ("r1", None), ("n3", "r2")]
    want = peeled({frozenset(r) for r in rows if None not in r and r[0] != r[1]})
    for df in (spark.createDataFrame(rows, "a STRING, b STRING"),
               spark.createDataFrame([r[::-1] for r in rows], "a STRING, b STRING")):
        assert {r.node: (r.links, r.core) for r in core_numbers(df, "a", "b").collect()} == want
    assert core_numbers(df.where("a = 'alone'"), "a", "b").count() == 0


def test_core_numbers_follow_only_what_changes(spark):
    """Made-up calls: a chain that settles from its ends, beside rings that stand from the start."""
    rows = [(f"n{n}", f"n{n + 1}") for n in range(24)]
    rows += [(f"r{n}-{k}", f"r{n}-{(k + 1) % 3}") for n in range(200) for k in range(3)]
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(root.glob("cores-*"))
    got = core_numbers(spark.createDataFrame(rows, "a STRING, b STRING"), "a", "b").collect()
    assert {r.node: (r.links, r.core) for r in got} == peeled({frozenset(r) for r in rows})
    folder, = set(root.glob("cores-*")) - before
    later = [spark.read.parquet(str(f)).count() for f in folder.glob("counts-*") if f.name != "counts-0"]
    assert len(later) > 8 and max(later) <= 8  # two ends, two neighbours, two values


def test_outages_by_hand(spark):
    """Made-up calls; the second number is never reached again."""
    calls = [(1, "a", "x", "fail", 1000), (2, "b", "x", "fail", 9000), (2, "b", "x", "fail", 9000),
             (3, "a", "x", "success", 20000), (4, "a", "x", "busy", 21000),
             (5, None, "y", "fail", 30000), (6, "c", "y", None, 36000), (7, "c", "z", "fail", 40000)]
    df = spark.createDataFrame(
        calls, "seq BIGINT, call_out STRING, call_in STRING, call_type STRING, call_time BIGINT")
    for rows_per_block in (None, 2):
        got = numbers.outages(df, rows_per_block=rows_per_block).collect()
        assert sorted(map(tuple, got)) == [("x", 1000, 20000, 2, 2), ("y", 30000, None, 1, 1)]


def test_keywords_by_hand(spark):
    rows = [("f", "b b a"), ("f", "b  a"), ("g", "a"), ("h", "c a é"), ("i", "")]
    lines = spark.createDataFrame(rows, "path STRING, value STRING")
    got = words.keywords(words.tokenize(lines, keep=("path",), drop_empty=True), 4, top=2).collect()
    assert sorted(map(tuple, got)) == [
        ("f", 1, "b", 3, 4.158883), ("f", 2, "a", 2, 0.575364), ("g", 1, "a", 1, 0.287682),
        ("h", 1, "c", 1, 1.386294), ("h", 2, "é", 1, 1.386294)]


def test_places_are_swept_without_sizing_again(spark, monkeypatch):
    """Made-up stays; sizing the blocks of a sweep would run the sweeps before it again."""
    monkeypatch.delattr(ordered, "block_span")
    df = spark.createDataFrame([("a", "x", 0, 10), ("a", "y", 4, 6), ("b", "x", 1, 2)],
                               "who STRING, place STRING, start BIGINT, stop BIGINT")
    got = numbers.places_at_once(df, "who", "place", "start", "stop").collect()
    assert list(map(tuple, got)) == [("a", 2, 4, 2)]


def test_next_marked_row_takes_one_pass(spark):
    """Made-up rows of one key: a scan that starts anew for each of them takes minutes."""
    rows = spark.range(100_000).selectExpr("'k' key", "id at", "id % 50000 = 49999 marked")
    start = time.monotonic()
    got = ordered.running_next(rows, "key", ["at"], F.col("marked"), F.col("at"), "next")
    assert got.groupBy("next").count().orderBy("next").collect() == [(49_999, 50_000), (99_999, 50_000)]
    assert time.monotonic() - start < 60
