"""File outputs and the wall-clock alarm on small hand-made tables."""

from __future__ import annotations

import os
import sqlite3
import time
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from callstream.functions.calls import CALL_FIELDS
from callstream.operators import route_rows, write_routes
from callstream.plans import streams
from callstream.sinks.console import start_labelled_console
from callstream.sinks.store import ledger_append_writer
from callstream.sources import call_records
from callstream.streaming import jobs
from callstream.streaming.alarms import PARTS, failure_alarms_processing_time


def write_table(folder, name, frame):
    os.makedirs(folder, exist_ok=True)
    frame.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)


def test_single_text_file(spark, small_dir):
    lines = streams.word_count_text_export(spark, small_dir)
    paths = {r[0] for r in lines.selectExpr("input_file_name()").collect()}
    assert len(paths) == 1
    assert all(v.startswith("(") and v.endswith(")") for v in (r.value for r in lines.collect()))


def test_wall_clock_buckets(spark, tmp_path):
    # Made-up call records; only the write time decides their folder.
    frame = pd.DataFrame({"seq": pd.array([1, 2], "int64"), "sid": ["042", None],
                          "call_out": ["100", "101"], "call_in": ["200", "201"],
                          "call_type": ["success", "fail"],
                          "call_time": pd.array([0, 5], "int64"),
                          "duration": pd.array([3, 0], "int64")})
    write_table(str(tmp_path), "station_logs", frame)
    before = datetime.now(timezone.utc).strftime("%Y-%m-%d--%H")
    got = streams.call_log_wall_clock_files(spark, str(tmp_path)).collect()
    after = datetime.now(timezone.utc).strftime("%Y-%m-%d--%H")
    assert {r.bucket for r in got} <= {before, after}
    assert sorted(r.value for r in got) == ["StationLog(042,100,200,success,0,3)",
                                            "StationLog(null,101,201,fail,5,0)"]


def test_wall_clock_alarm(spark, tmp_path):
    # Made-up raw call-log lines: k1 fails and stays silent, k2 fails and then
    # gets a busy outcome, k3 only succeeds.
    lines = ["s,a,k1,fail,1,0", "s,a,k2,fail,2,0", "s,b,k2,busy,3,0", "s,c,k3,success,4,5"]
    frame = pd.DataFrame({"seq": pd.array(range(len(lines)), "int64"), "path": "log",
                          "line_no": pd.array(range(1, len(lines) + 1), "int64"),
                          "value": lines})
    write_table(str(tmp_path), "call_log_lines", frame)
    start = int(time.time() * 1000)
    got = streams.failure_alarm_processing_time(spark, str(tmp_path), timeout_ms=1000).collect()
    assert [r.call_in for r in got] == ["k1"]
    assert got[0].fired_at >= start + 1000
    assert got[0].message == f"触发的时间：{got[0].fired_at} 手机号：k1"


def test_wall_clock_state_is_shared_by_callees(spark, tmp_path):
    """Made-up calls: 3000 numbers fail once."""
    fails = spark.range(3000).selectExpr("id seq", "'k' || id call_in", "'fail' call_type")
    fails.write.parquet(str(tmp_path / "in"))
    calls = spark.readStream.schema(fails.schema).parquet(str(tmp_path / "in"))
    query = jobs.start(failure_alarms_processing_time(calls, timeout_ms=1000), str(tmp_path / "ck"),
                       path=str(tmp_path / "out"), trigger={"processingTime": "1 second"})
    try:
        jobs.wait_for_input_consumed(query)
        jobs.wait_for_batch_begun_after(query, datetime.now(timezone.utc) + timedelta(seconds=1))
        kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress]
    finally:
        query.stop()
    assert 0 < max(kept) <= PARTS
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(r.call_in for r in got) == sorted(f"k{n}" for n in range(3000))


def test_labelled_console_stream(spark, tmp_path, capsys):
    # Made-up text file to print under a label.
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("".join(f"line {n}\n" for n in range(50)), encoding="utf-8")
    stream = spark.readStream.text(str(folder))
    query = start_labelled_console(stream, "words", "value", str(tmp_path / "ck"),
                                   trigger={"availableNow": True})
    jobs.run_to_end(query)
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(f"words> line {n}" for n in range(50))


def test_four_outputs(spark, tmp_path):
    rows = [(1, "fail"), (2, "busy"), (3, None), (4, "success"), (5, "FAIL"), (-6, "fail"), (None, "busy")]
    df = spark.createDataFrame(rows, "n BIGINT, outcome STRING")
    routed = route_rows(df, {"negative": df.n < 0, "failed": df.outcome == "fail",
                             "engaged": (df.outcome == "busy") & (df.n > 0), "never": df.n > 99}, "rest")
    output = write_routes(routed, str(tmp_path / "out"))
    got = {name: {r.n for r in output(name).collect()}
           for name in ("negative", "failed", "engaged", "never", "rest")}
    assert got == {"negative": {-6}, "failed": {1}, "engaged": {2}, "never": set(), "rest": {3, 4, 5, None}}


class FailingOnce:
    """A database connection whose first commit in a task fails after its rows were sent."""

    def __init__(self, path, flag):
        self.db, self.flag = sqlite3.connect(path, timeout=60), flag

    def cursor(self):
        return self.db.cursor()

    def commit(self):
        if not os.path.exists(self.flag):
            open(self.flag, "w").close()
            raise ConnectionError("lost the connection")
        self.db.commit()

    def close(self):
        self.db.close()


def test_table_load_inserts_each_row_once(spark, tmp_path):
    """Made-up calls, two of them equal, sent again after a failure and after a restart."""
    path = str(tmp_path / "calls.db")
    with sqlite3.connect(path) as db:
        db.execute("CREATE TABLE t_station_log (sid, call_out, call_in, call_type, call_time, duration)")
        db.execute("CREATE TABLE finished_parts (job, batch_id, part, PRIMARY KEY (job, batch_id, part))")
    rows = [(f"s{n}", "a", None, "fail", n, 0) for n in range(40)] + [("s1", "a", None, "fail", 1, 0)]
    batch = call_records(spark, rows).repartition(5)
    flag = str(tmp_path / "failed")
    write = ledger_append_writer(lambda: FailingOnce(path, flag), "t_station_log", CALL_FIELDS, "load",
                                 parts=4, rows_per_insert=3)
    with pytest.raises(Exception, match="lost the connection"):
        write(batch, 0)
    for _ in range(2):
        write(batch.repartition(3), 0)
    with sqlite3.connect(path) as db:
        assert sorted(db.execute("SELECT * FROM t_station_log"), key=str) == sorted(rows, key=str)
    write(batch, 1)
    with sqlite3.connect(path) as db:
        assert db.execute("SELECT count(*) FROM t_station_log").fetchone() == (82,)
