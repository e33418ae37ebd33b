"""Streaming jobs: equal to batch over several micro-batches, and restartable."""

from __future__ import annotations

import json
import os
import random
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from callstream.functions import decode_utf8
from callstream.operators import since_previous, tokenize, unresolved_failures
from callstream.plans import streams
from callstream.sinks.files import batch_folder_writer, read_batches
from callstream.sinks.store import hash_upsert_writer
from callstream.sources.tables import (
    CALL_LOG_LINES_SCHEMA,
    SAVED_COUNTS_SCHEMA,
    TEXT_LINES_SCHEMA,
    stream_table,
)
from callstream.streaming import jobs
from callstream.streaming.carried import (
    intervals,
    running_totals,
    stage_batches,
    start_results,
    start_scan,
)
from callstream.streaming.revised_alarms import alarm_batches, standing_alarms


def add_file(folder, name, frame: pd.DataFrame, stamp: int) -> None:
    """Add one Parquet file with a modification time that orders the files."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    frame.to_parquet(path, index=False)
    os.utime(path, (stamp, stamp))


def text_frame(first_id, lines):
    return pd.DataFrame({"line_id": pd.array(range(first_id, first_id + len(lines)), "int64"),
                         "path": "f", "line_no": pd.array(range(1, len(lines) + 1), "int64"),
                         "value": lines})


# Made-up lines of words split over three files.
PIECES = [["b a a", "", "c  a"], ["a b", " b"], ["c c a ", "a"]]


@pytest.fixture()
def text_dir(tmp_path):
    root = tmp_path / "data"
    first = 0
    for i, lines in enumerate(PIECES):
        add_file(str(root / "text_lines.parquet"), f"part-{i}.parquet",
                 text_frame(first, lines), 1_000_000 + i)
        first += len(lines)
    return str(root)


def test_word_totals_survive_a_restart(spark, tmp_path):
    folder = str(tmp_path / "in" / "text_lines.parquet")
    add_file(folder, "p0.parquet", text_frame(0, ["a a b"]), 1_000_000)
    lines = stream_table(spark, str(tmp_path / "in"), "text_lines", TEXT_LINES_SCHEMA)
    ck, changes = str(tmp_path / "ck"), str(tmp_path / "changes")
    jobs.run_to_end(streams.start_word_totals(lines, ck, changes, trigger=jobs.AVAILABLE_NOW))
    add_file(folder, "p1.parquet", text_frame(1, ["a"]), 1_000_100)
    jobs.run_to_end(streams.start_word_totals(lines, ck, changes, trigger=jobs.AVAILABLE_NOW))
    totals = {r.word: r.cnt for r in streams.read_word_totals(spark, changes).collect()}
    assert totals == {"a": 3, "b": 1}
    state = {r.word: r.cnt for r in jobs.export_totals_state(spark, ck).collect()}
    assert state == {"a": 3, "b": 1}


def test_seeded_totals(spark, tmp_path):
    root = tmp_path / "in"
    add_file(str(root / "saved_counts.parquet"), "s.parquet",
             pd.DataFrame({"word": ["a", "z"], "cnt": pd.array([100, 7], "int64")}), 1_000_000)
    add_file(str(root / "text_lines.parquet"), "t.parquet", text_frame(0, ["a a", "a b"]),
             1_000_000)
    seed = stream_table(spark, str(root), "saved_counts", SAVED_COUNTS_SCHEMA)
    lines = stream_table(spark, str(root), "text_lines", TEXT_LINES_SCHEMA)
    ck, changes = str(tmp_path / "ck"), str(tmp_path / "changes")
    jobs.run_to_end(jobs.start(jobs.seeded_word_totals(seed, lines), ck, output_mode="update",
                               foreach_batch=streams.batch_folder_writer(changes)))
    totals = {r.word: r.cnt for r in streams.read_word_totals(spark, changes).collect()}
    assert totals == {"a": 103, "b": 1, "z": 7}


def call_frame(first_seq, rows):
    return pd.DataFrame({
        "seq": pd.array(range(first_seq, first_seq + len(rows)), "int64"), "path": "log",
        "line_no": pd.array(range(1, len(rows) + 1), "int64"), "value": rows})


# Made-up call-log lines (caller, callee, outcome, time) over two files.
CALL_PIECES = [
    ["s,c1,k1,fail,0,0", "s,c2,k1,busy,100,0", "s,c1,k2,fail,50,0", "bad line",
     "s,c1,k1,fail,3000,0"],
    ["s,c2,k1,fail,9000,0", "s,c1,k2,success,4000,1", "s,c1,k1,success,20000,3",
     "s,c2,k2,fail,0,0"],
]


@pytest.fixture()
def call_dir(tmp_path):
    root = tmp_path / "calls"
    first = 0
    for i, rows in enumerate(CALL_PIECES):
        add_file(str(root / "call_log_lines.parquet"), f"part-{i}.parquet",
                 call_frame(first, rows), 1_000_000 + i)
        first += len(rows)
    return str(root)


def test_interval_stream_restart_equals_batch(spark, call_dir, tmp_path):
    lines = stream_table(spark, call_dir, "call_log_lines", CALL_LOG_LINES_SCHEMA,
                         max_files_per_trigger=1)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    first = streams.start_caller_intervals(lines, ck, out, trigger={"processingTime": "1 second"})
    end = time.time() + 60
    while time.time() < end and not any(p.get("numInputRows", 0) for p in first[-1].recentProgress):
        time.sleep(0.2)
    for query in first:
        query.stop()
    for query in streams.start_caller_intervals(lines, ck, out, trigger=jobs.AVAILABLE_NOW):
        jobs.run_to_end(query)
    got = sorted(tuple(r) for r in streams.read_caller_intervals(spark, out).collect())
    batch_lines = spark.read.parquet(f"{call_dir}/call_log_lines.parquet")
    from callstream.operators import accepted_calls, parse_call_lines
    want = sorted(tuple(r) for r in since_previous(accepted_calls(parse_call_lines(batch_lines)))
                  .collect())
    assert got == want and got


def test_decode_replaces_bad_bytes(spark):
    df = spark.createDataFrame([(bytes([0x61, 0xFF]),), (None,), (b"",)], "b BINARY")
    assert [r[0] for r in df.select(decode_utf8("b")).collect()] == ["a�", None, ""]


class RecordingHash:
    """Stands in for a key-value store client: appends every HSET to a file,
    since partitions are written from Python worker processes."""

    def __init__(self, path):
        self.path = path
        self.pending = []

    def pipeline(self):
        return self

    def hset(self, name, field, value):
        self.pending.append(json.dumps([name, field, value]))

    def execute(self):
        with open(self.path, "a", encoding="utf-8") as out:
            out.write("".join(line + "\n" for line in self.pending))
        self.pending = []


def test_hash_writer_upserts(spark, tmp_path):
    log = str(tmp_path / "hset.log")
    batch = spark.createDataFrame([("a", "3"), ("", "1"), ("b", "7")], "field STRING, value STRING")
    hash_upsert_writer("t_wc", lambda: RecordingHash(log), pipeline_size=2)(batch.repartition(2), 0)
    with open(log, encoding="utf-8") as f:
        calls = [json.loads(line) for line in f]
    assert sorted(map(tuple, calls)) == [("t_wc", "", "1"), ("t_wc", "a", "3"), ("t_wc", "b", "7")]


def running_counts(lines):
    """Every token with its word's count so far, by a plain loop."""
    found, seen = [], {}
    for line_id, line in enumerate(lines):
        toks = [""] if line == "" else line.rstrip(" ").split(" ") if line.strip(" ") else []
        for pos, w in enumerate(toks):
            seen[w] = seen.get(w, 0) + 1
            found.append((line_id, pos, w, seen[w]))
    return sorted(found)


def test_running_count_over_several_batches(spark, text_dir, tmp_path):
    lines = stream_table(spark, text_dir, "text_lines", TEXT_LINES_SCHEMA, max_files_per_trigger=1)
    toks = tokenize(lines.select("line_id", "value"))
    scan = running_totals("word", ["line_id", "pos"], "cnt", ["line_id", "pos", "word"],
                          rows_per_block=2)
    folder, out = str(tmp_path / "scan"), str(tmp_path / "out")
    for _ in range(2):  # the second run finds nothing new
        for query in start_scan(toks, scan, folder, batch_folder_writer(out)):
            jobs.run_to_end(query)
        got = read_batches(spark, out, "line_id BIGINT, pos INT, word STRING, cnt BIGINT, batch_id INT")
        assert sorted(tuple(r) for r in got.drop("batch_id").collect()) == running_counts(sum(PIECES, []))
    assert sorted(os.listdir(f"{folder}/rows")) == ["batch_id=0", "batch_id=1", "batch_id=2"]
    # A batch that is staged again, as after a failure, changes nothing.
    again = spark.read.parquet(f"{folder}/rows").where("batch_id = 1").drop("batch_id").cache()
    again.count()
    stage_batches(scan, folder)(again, 1)
    jobs.run_to_end(start_results(spark, scan, folder, batch_folder_writer(str(tmp_path / "more"))))
    assert not os.path.exists(tmp_path / "more")
    add_file(f"{text_dir}/text_lines.parquet", "part-9.parquet", text_frame(7, ["b a"]), 1_000_009)
    for query in start_scan(toks, scan, folder, batch_folder_writer(str(tmp_path / "more"))):
        jobs.run_to_end(query)
    got = spark.read.parquet(str(tmp_path / "more")).select("word", "cnt").collect()
    assert sorted(map(tuple, got)) == [("a", 7), ("b", 4)]


@pytest.mark.parametrize("anchor", ["first", "previous"])
def test_intervals_over_several_batches(spark, tmp_path, anchor):
    """Made-up calls with clocks at 0, repeated rows and callers that come back later."""
    draw = random.Random(5)
    rows = [(seq // 2, draw.choice(["a", "b", "c", None]), draw.choice([0, 0, 5, 9, 20]) * 1000)
            for seq in range(0, 120)]
    rows.sort(key=lambda r: r[0])
    want, carried = [], {}
    for seq, caller, at in rows:
        if caller is None:
            continue
        if anchor == "first":
            if caller in carried:
                want.append((caller, at - carried[caller]))
            elif at:
                carried[caller] = at
        else:
            if caller in carried and at != carried[caller]:
                want.append((caller, at - carried[caller]))
            carried[caller] = at
    folder = tmp_path / "in"
    for i in range(4):
        frame = pd.DataFrame(rows[i * 30:i * 30 + 30], columns=["seq", "call_out", "call_time"])
        frame["seq"] = range(i * 30, i * 30 + 30)
        add_file(str(folder), f"p{i}.parquet", frame, 1_000_000 + i)
    stream = (spark.readStream.schema("seq BIGINT, call_out STRING, call_time BIGINT")
              .option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d").parquet(str(folder)))
    for query in start_scan(stream, intervals(anchor), str(tmp_path / "scan"),
                            batch_folder_writer(str(tmp_path / "out"))):
        jobs.run_to_end(query)
    got = spark.read.parquet(str(tmp_path / "out")).orderBy("seq").collect()
    assert [(r.call_out, r.interval_ms) for r in got] == want


def test_alarm_job_restarts_and_counts_late_calls(spark, call_dir, tmp_path):
    from callstream.operators import accepted_calls, parse_call_lines
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    batch = accepted_calls(parse_call_lines(
        spark.read.parquet(f"{call_dir}/call_log_lines.parquet")))
    want = sorted(tuple(r) for r in unresolved_failures(batch).collect())
    # The last file comes after the first run; its calls for k2 are late.
    os.rename(f"{call_dir}/call_log_lines.parquet/part-1.parquet", str(tmp_path / "later"))
    for step in range(2):
        if step:
            os.rename(str(tmp_path / "later"), f"{call_dir}/call_log_lines.parquet/part-1.parquet")
        lines = stream_table(spark, call_dir, "call_log_lines", CALL_LOG_LINES_SCHEMA)
        jobs.run_to_end(streams.start_failure_alarms(lines, ck, out, trigger=jobs.AVAILABLE_NOW))
    got = sorted(tuple(r) for r in standing_alarms(spark, out).collect())
    assert got == want
    # k1: armed at 3000, fired at 8000 by the failure at 9000, which re-arms
    # until 14000, before the success at 20000.  k2 is cancelled at 4000.
    assert [(r[0], r[1]) for r in got] == [("k1", 8000), ("k1", 14000)]
    rejects = spark.read.parquet(f"{out}-rejects").collect()
    assert [(r.path, r.line_no, r.value) for r in rejects] == [("log", 4, "bad line")]


def made_up_calls(seed):
    """Invented calls around full hours, in arrival order, many of them late.
    Callee ``busy`` fails every 4 seconds for two hours."""
    draw = random.Random(seed)
    calls = [("busy", t, "fail") for t in range(0, 7_200_000, 4000)]
    for _ in range(600):
        hour = draw.choice([-1, 0, 1, 2, 3, 7])
        calls.append((draw.choice("xyz"), hour * 3_600_000 + draw.randint(-15_000, 15_000),
                      draw.choice(["fail", "fail", "fail", "busy", "success", None])))
    calls += [("busy", 3_599_000, "success"), (None, 50_000_000, "fail"), ("x", 0, "fail")]
    draw.shuffle(calls)
    return [(seq, *call) for seq, call in enumerate(calls)]


@pytest.mark.parametrize("seed,merge_every", [(1, 64), (2, 2)])
def test_alarms_over_batches_equal_one_replay(spark, tmp_path, seed, merge_every):
    schema = "seq BIGINT, call_in STRING, call_time BIGINT, call_type STRING"
    calls = made_up_calls(seed)
    process = alarm_batches(output=str(tmp_path / "out"), state=str(tmp_path / "state"),
                            print_label="late", merge_every=merge_every)
    cuts = [0, 900, 1700, 1700, 2100, len(calls)]  # the third batch is empty
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        process(spark.createDataFrame(calls[a:b], schema), n)
        if n in (1, 3):  # a batch that is run again changes nothing
            process(spark.createDataFrame(calls[a:b], schema), n)
        got = sorted(tuple(r) for r in standing_alarms(spark, str(tmp_path / "out")).collect())
        want = unresolved_failures(spark.createDataFrame(calls[:b], schema))
        assert got == sorted(tuple(r) for r in want.collect())
    raised = spark.read.parquet(str(tmp_path / "out")).where("change > 0").count()
    assert spark.read.text(str(tmp_path / "out-labelled")).count() == raised > 20


def test_settled_calls_are_dropped(spark, tmp_path):
    """Made-up calls that move on by an hour a batch; calls may be two hours late."""
    draw = random.Random(3)
    schema = "seq BIGINT, call_in STRING, call_time BIGINT, call_type STRING"
    process = alarm_batches(output=str(tmp_path / "out"), state=str(tmp_path / "state"),
                            max_delay_ms=2 * 3_600_000, merge_every=3)
    on_time, late, clock = [], 0, None
    for n in range(8):
        batch = [(100 * n + k, draw.choice("xyz"), n * 3_600_000 + draw.randint(-12_000_000, 3_600_000),
                  draw.choice(["fail", "fail", "busy"])) for k in range(50)]
        # One callee fails every 4 seconds without a pause, so it is calm only at its start.
        batch += [(100 * n + 50 + k, "busy", n * 3_600_000 + k * 4000, "fail") for k in range(900)]
        process(spark.createDataFrame(batch, schema), n)
        ok = [c for c in batch if clock is None or c[2] // 3_600_000 >= (clock - 7_200_000) // 3_600_000]
        late += len(batch) - len(ok)
        on_time += ok
        clock = max([clock or 0, *[c[2] for c in batch]])
    got = sorted(tuple(r) for r in standing_alarms(spark, str(tmp_path / "out")).collect())
    want = unresolved_failures(spark.createDataFrame(on_time, schema), horizon=clock)
    assert got == sorted(tuple(r) for r in want.collect())
    assert spark.read.parquet(str(tmp_path / "out-late")).count() == late > 0
    merged = spark.read.parquet(str(tmp_path / "state" / "merged-calls" / "batch_id=5"))
    assert 0 < merged.where("call_in <> 'busy'").count() < sum(c[1] != "busy" for c in on_time) / 2


def test_totals_are_published_last(spark):
    # Made-up counts of two words, in mixed order.
    rows = [("t", w.encode(), str(n).encode()) for n in range(12, 0, -1) for w in ("a", "b")
            if w == "a" or n < 3]
    sent = []
    streams.publish_totals_last(
        spark.createDataFrame(rows, "topic STRING, key BINARY, value BINARY").repartition(4),
        lambda messages: sent.append([(bytes(r.key), int(r.value)) for r in messages.collect()]))
    assert sorted(sent[1]) == [(b"a", 12), (b"b", 2)]
    assert sorted(sent[0] + sent[1]) == sorted((k, int(v)) for _, k, v in rows)


def test_live_hash_upsert_job(spark, text_dir, tmp_path):
    log = str(tmp_path / "hset.log")
    lines = stream_table(spark, text_dir, "text_lines", TEXT_LINES_SCHEMA, max_files_per_trigger=1)
    query = streams.start_count_hash_upsert(lines, lambda: RecordingHash(log),
                                            str(tmp_path / "ck"), trigger=jobs.AVAILABLE_NOW)
    jobs.run_to_end(query)
    final = {}
    with open(log, encoding="utf-8") as f:
        for name, field, value in (json.loads(line) for line in f):
            assert name == "t_wc"
            final[field] = value
    counts = {}
    for piece in PIECES:
        for line in piece:
            toks = [""] if line == "" else line.rstrip(" ").split(" ") if line.strip(" ") else []
            for w in toks:
                counts[w] = counts.get(w, 0) + 1
    assert final == {w: str(n) for w, n in counts.items()}


@pytest.mark.parametrize("anchor", ["previous", "first"])
def test_batched_intervals_with_small_blocks(spark, call_dir, tmp_path, anchor):
    from callstream.operators import accepted_calls, parse_call_lines, since_first
    lines = stream_table(spark, call_dir, "call_log_lines", CALL_LOG_LINES_SCHEMA,
                         max_files_per_trigger=1)
    for query in start_scan(accepted_calls(parse_call_lines(lines)), intervals(anchor, rows_per_block=1),
                            str(tmp_path / "scan"), batch_folder_writer(str(tmp_path / "out"))):
        jobs.run_to_end(query)
    got = sorted(tuple(r) for r in read_batches(spark, str(tmp_path / "out"))
                 .drop("batch_id").collect())
    batch = accepted_calls(parse_call_lines(
        spark.read.parquet(f"{call_dir}/call_log_lines.parquet")))
    op = since_previous if anchor == "previous" else since_first
    assert got == sorted(tuple(r) for r in op(batch).collect())
