"""Word tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.functions.text import split_tokens
from callstream.operators.ordered import running_total


def tokenize(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",),
             drop_empty: bool = False) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` and ``word``.

    ``pos`` is the 0-based position in the line's full token list (see
    :func:`callstream.functions.split_tokens`).  With ``drop_empty`` the
    empty tokens are removed afterwards and the other positions keep their
    numbers.
    """
    toks = lines.select(*keep, F.posexplode(split_tokens(value)).alias("pos", "word"))
    return toks.where(F.col("word") != "") if drop_empty else toks


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of every distinct token: ``word, cnt``.

    A grouped count, combined map-side before the shuffle, so frequent words
    cost one partial count per task rather than one row per occurrence.
    """
    return tokens.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(tokens: DataFrame, order: tuple[str, ...] = ("line_id", "pos"),
                       rows_per_block: int | None = None) -> DataFrame:
    """Each token with ``cnt``, its word's occurrences at or before it in
    ``order``; the word's last ``cnt`` is its total."""
    return running_total(tokens, "word", list(order), out="cnt", rows_per_block=rows_per_block)


def render_pair(word: str = "word", cnt: str = "cnt") -> F.Column:
    """``(word,cnt)``: a count rendered as a tuple, the word unescaped."""
    return F.concat(F.lit("("), F.col(word), F.lit(","), F.col(cnt).cast("string"), F.lit(")"))
