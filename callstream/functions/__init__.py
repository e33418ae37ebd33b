"""Column expressions used by the operators; all run inside the JVM."""

from callstream.functions.calls import (
    CALL_FIELDS,
    hour_bucket,
    render_station_log,
    strict_long,
    trim_control,
)
from callstream.functions.codec import decode_utf8, encode_utf8
from callstream.functions.text import split_tokens

__all__ = [
    "CALL_FIELDS",
    "decode_utf8",
    "encode_utf8",
    "hour_bucket",
    "render_station_log",
    "split_tokens",
    "strict_long",
    "trim_control",
]
