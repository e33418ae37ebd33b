"""Tokenizing text lines the way ``String.split(" ")`` does on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str) -> Column:
    """Split a line on the space character U+0020 only.

    Leading and inner empty tokens are kept and trailing ones dropped, so an
    empty line gives one empty token and a line of only spaces gives none.
    Tabs, CR and other space characters stay inside tokens; case,
    punctuation and Unicode form are untouched.  A null line gives null.
    """
    line = F.col(line) if isinstance(line, str) else line
    # rtrim with no trim string removes U+0020 only, which is exactly the set
    # of trailing empty tokens the JVM split drops.
    body = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(body == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )
