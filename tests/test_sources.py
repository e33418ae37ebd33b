"""Raw text files as batch and stream sources."""

from __future__ import annotations

import os
import time

import pytest

from callstream.operators import tokenize, word_count
from callstream.plans.calls import ingest_files
from callstream.sources import read_numbered_lines, read_text_files, stream_text_files
from callstream.streaming import jobs


def test_text_files_batch_and_stream(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # A made-up text file: a CR line ending, an empty line, a line of spaces.
    (folder / "a.txt").write_bytes("hello spark\r\n\n  \nspark  core\n".encode("utf-8"))
    lines = read_text_files(spark, str(folder))
    assert [r.value for r in lines.collect()] == ["hello spark\r", "", "  ", "spark  core"]
    counts = {r.word: r.cnt for r in word_count(tokenize(lines, keep=())).collect()}
    assert counts == {"hello": 1, "spark\r": 1, "": 2, "spark": 1, "core": 1}
    stream = stream_text_files(spark, str(folder))
    q = jobs.start(stream, str(tmp_path / "ck"), path=str(tmp_path / "out"))
    jobs.run_to_end(q)
    got = sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == sorted(["hello spark\r", "", "  ", "spark  core"])


def test_call_records_keep_text(spark):
    from callstream.functions import render_station_log
    from callstream.sources import call_records
    # Calls made up for the test; one station id has leading zeros.
    rows = [("0070", "10155500017", "10199900001", "timeout", 1780300000000, 0),
            ("mast-7", "10155500028", "10199900002", "success", 1780300061500, 312)]
    df = call_records(spark, rows)
    assert [r.sid for r in df.collect()] == ["0070", "mast-7"]
    assert df.select(render_station_log()).first()[0] == (
        "StationLog(0070,10155500017,10199900001,timeout,1780300000000,0)")


def test_stream_reads_files_with_old_dates(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "new.txt").write_text("lamp\n")

    def run():
        q = jobs.start(stream_text_files(spark, str(folder)), str(tmp_path / "ck"),
                       path=str(tmp_path / "out"))
        jobs.run_to_end(q)
        return sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect())

    assert run() == ["lamp"]
    late = folder / "late.txt"
    late.write_text("moss\n")
    weeks_ago = time.time() - 30 * 86400
    os.utime(late, (weeks_ago, weeks_ago))
    assert run() == ["lamp", "moss"]


@pytest.fixture()
def small_splits(spark):
    """Makes Spark read files of a few hundred bytes in several splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_line_numbers_over_several_splits(spark, tmp_path, small_splits):
    folder = tmp_path / "in"
    folder.mkdir()
    # Made-up lines: many short ones, empty ones, one longer than a split, CR inside and at the end.
    long = [*[f"line {n}" for n in range(200)], "", "", "x" * 1000, "a\rb\r", "", "end"]
    texts = {"long.log": long, "one.log": ["only line"], "empty.log": [], "blank.log": [""]}
    for name, lines in texts.items():
        (folder / name).write_bytes("".join(line + "\n" for line in lines).encode())
    df = read_numbered_lines(spark, str(folder))
    assert spark.read.option("lineSep", "\n").text(str(folder)).rdd.getNumPartitions() > 4
    got = sorted((r.path.rsplit("/", 1)[1], r.line_no, r.value) for r in df.collect())
    assert got == sorted((name, n, line) for name, lines in texts.items()
                         for n, line in enumerate(lines, 1))


def test_ingest_of_raw_files(spark, tmp_path, small_splits):
    folder = tmp_path / "logs"
    folder.mkdir()
    # Made-up call-log lines; every seventh one does not parse.
    lines = [f"s,{n},b,fail,{n},0" if n % 7 else f"bad {n}" for n in range(1, 101)]
    (folder / "a.log").write_text("\n".join(lines) + "\n")
    calls, rejects = ingest_files(spark, str(folder), str(tmp_path / "out"))
    assert sorted((r.line_no, r.call_out, r.call_time) for r in calls.collect()) == [
        (n, str(n), n) for n in range(1, 101) if n % 7]
    assert sorted((r.line_no, r.value) for r in rejects.collect()) == [
        (n, f"bad {n}") for n in range(7, 101, 7)]
    with pytest.raises(Exception, match="unparseable call-log line: path=.*a.log line_no="):
        ingest_files(spark, str(folder), str(tmp_path / "strict"), strict=True)
