"""Parsing raw call-log lines into typed call records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.functions.calls import CALL_FIELDS, strict_long, trim_control

ACCEPTED = "_accepted"


def parse_call_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse every line and flag whether it is a valid call record.

    Adds the six typed fields and a boolean ``_accepted``; the input columns
    stay, so rejects can be routed with their path and line number.  Rule: split on
    ``,``; trailing empty fields are dropped and at least six fields must
    remain, later fields are ignored; each field is trimmed of U+0000 to
    U+0020; ``call_time`` and ``duration`` must be signed 64-bit decimal
    integers.  A null line is rejected.

    A line with six or more fields whose time and duration parse always has a
    non-empty sixth field, so counting fields of the unlimited split is the
    same as counting them after dropping trailing empties.
    """
    parts = F.split(F.col(value), ",", -1)
    fields = [trim_control(F.get(parts, i)) for i in range(len(CALL_FIELDS))]
    call_time = strict_long(fields[4])
    duration = strict_long(fields[5])
    ok = (F.size(parts) >= len(CALL_FIELDS)) & call_time.isNotNull() & duration.isNotNull()
    return lines.select(
        "*",
        *[f.alias(name) for f, name in zip(fields[:4], CALL_FIELDS[:4])],
        call_time.alias("call_time"),
        duration.alias("duration"),
        F.coalesce(ok, F.lit(False)).alias(ACCEPTED),
    )


def accepted_calls(parsed: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The valid records of :func:`parse_call_lines`: ``keep`` + six fields."""
    return parsed.where(F.col(ACCEPTED)).select(*keep, *CALL_FIELDS)


def rejected_lines(parsed: DataFrame, keep: tuple[str, ...] = ("seq", "path", "line_no", "value")
                   ) -> DataFrame:
    """The quarantine of :func:`parse_call_lines`: rejected lines unchanged."""
    return parsed.where(~F.col(ACCEPTED)).select(*keep)


def fail_on_reject(parsed: DataFrame, describe: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Strict mode: the query fails at the first rejected line it meets."""
    where = F.concat_ws(" ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string"))
                               for c in describe])
    return parsed.withColumn(
        ACCEPTED,
        F.when(F.col(ACCEPTED), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unparseable call-log line: "), where)).cast("boolean")),
    )
