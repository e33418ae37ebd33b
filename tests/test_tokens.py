"""Tokenizer and word counts on small hand-made lines."""

from __future__ import annotations

import pytest

from callstream.functions import split_tokens
from callstream.operators import running_word_count, tokenize, word_count


@pytest.mark.parametrize("line,tokens,nonempty", [
    ("a  b", ["a", "", "b"], ["a", "b"]),
    (" a", ["", "a"], ["a"]),
    ("a  ", ["a"], ["a"]),
    ("", [""], []),
    (" ", [], []),
    ("a\tb", ["a\tb"], ["a\tb"]),
    ("a b 　c\r", ["a b", "　c\r"], ["a b", "　c\r"]),
])
def test_split_like_the_jvm(spark, line, tokens, nonempty):
    df = spark.createDataFrame([(1, line)], "line_id BIGINT, value STRING")
    assert df.select(split_tokens("value")).first()[0] == tokens
    kept = [r.word for r in tokenize(df, drop_empty=True).orderBy("pos").collect()]
    assert kept == nonempty


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(1, None)], "line_id BIGINT, value STRING")
    assert tokenize(df).count() == 0


LINES = ["copper kettle on copper stove", "moss", "kettle moss moss lamp"]


def test_word_count_and_running_counts(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id BIGINT, value STRING")
    counts = {r.word: r.cnt for r in word_count(tokenize(lines)).collect()}
    assert counts == {"copper": 2, "kettle": 2, "on": 1, "stove": 1, "moss": 3, "lamp": 1}
    running = running_word_count(tokenize(lines), rows_per_block=2).orderBy("line_id", "pos")
    assert [(r.word, r.cnt) for r in running.collect()] == [
        ("copper", 1), ("kettle", 1), ("on", 1), ("copper", 2), ("stove", 1),
        ("moss", 1), ("kettle", 2), ("moss", 2), ("moss", 3), ("lamp", 1)]


def test_empty_token_is_a_word(spark):
    lines = spark.createDataFrame([(0, ""), (1, "a  b"), (2, " ")], "line_id BIGINT, value STRING")
    counts = {r.word: r.cnt for r in word_count(tokenize(lines)).collect()}
    assert counts == {"": 2, "a": 1, "b": 1}
