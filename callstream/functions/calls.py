"""Expressions for call records: strict field parsing, rendering, buckets."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six fields of a call record, in file order.
CALL_FIELDS = ("sid", "call_out", "call_in", "call_type", "call_time", "duration")

# Characters removed from both ends of a field: U+0000 to U+0020, the set the
# JVM's String.trim removes (spaces, tabs, CR, LF and other controls).
_TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value.

    Integer fields accept digits of any script, as the JVM's Long.parseLong
    does, so they are mapped to ASCII before the cast.
    """
    src, dst = [], []
    for code in range(0x110000):
        ch = chr(code)
        if code > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def trim_control(text: Column | str) -> Column:
    """Trim characters U+0000 to U+0020 from both ends."""
    text = F.col(text) if isinstance(text, str) else text
    return F.btrim(text, F.lit(_TRIM_CHARS))


def strict_long(text: Column | str) -> Column:
    """Parse a decimal integer that fits in signed 64 bits, else null.

    Accepts an optional ``+`` or ``-`` followed by decimal digits of any
    script.  Fractions, exponents, empty text and overflow give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    ascii_digits = F.translate(text, _DIGITS_FROM, _DIGITS_TO)
    return F.when(ascii_digits.rlike(r"^[+-]?[0-9]+$"), ascii_digits.try_cast("bigint"))


def render_station_log(
    sid: Column | str = "sid",
    call_out: Column | str = "call_out",
    call_in: Column | str = "call_in",
    call_type: Column | str = "call_type",
    call_time: Column | str = "call_time",
    duration: Column | str = "duration",
) -> Column:
    """``StationLog(sid,call_out,call_in,call_type,call_time,duration)``.

    The record's default text form: fields unchanged, nulls as ``null`` and
    numbers in plain decimal.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in
            (sid, call_out, call_in, call_type, call_time, duration)]
    return F.format_string("StationLog(%s,%s,%s,%s,%s,%s)", *cols)


def wrapped_difference(a: Column | str, b: Column | str) -> Column:
    """``a - b`` of two 64-bit integers, wrapping around on overflow as the
    JVM's ``Long`` does."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    exact = a.cast("decimal(20,0)") - b.cast("decimal(20,0)")
    turn = F.lit(1 << 32).cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(20,0)")
    return F.coalesce(F.try_subtract(a, b),
                      F.when(exact > 0, exact - turn).otherwise(exact + turn).cast("bigint"))


_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000


def hour_bucket(epoch_ms: Column | str) -> Column:
    """UTC hour of an epoch-millisecond time, formatted ``yyyy-MM-dd--HH``.

    Computed with integer arithmetic on dates, so the result does not depend
    on the session time zone.  Time 0 is ``1970-01-01--00``; a time too far
    from 1970 for the calendar gives null.
    """
    ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    in_day = F.pmod(ms, F.lit(_MS_PER_DAY))
    # Times beyond the calendar's range give a null bucket instead of failing.
    days = ((ms - in_day) / F.lit(_MS_PER_DAY)).try_cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    hour = (in_day / F.lit(_MS_PER_HOUR)).cast("int")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("--"),
                    F.lpad(hour.cast("string"), 2, "0"))
