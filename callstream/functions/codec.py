"""UTF-8 codecs for message keys and payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(payload: Column | str) -> Column:
    """Bytes to text; each maximal invalid byte sequence becomes one U+FFFD.

    Null stays null and empty bytes give the empty string.  ``decode`` would
    fail on bad input, so the bytes are reinterpreted and then repaired.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.make_valid_utf8(payload.cast("string"))


def encode_utf8(text: Column | str) -> Column:
    """Text to its UTF-8 bytes; null stays null."""
    text = F.col(text) if isinstance(text, str) else text
    return text.cast("binary")
