"""Readers: tables, raw text files, call logs and message topics."""

from callstream.sources.messages import (
    MESSAGE_SCHEMA,
    read_topic,
    read_topic_table,
    stream_topic,
    stream_topic_table,
)
from callstream.sources.tables import (
    CALL_LOG_LINES_SCHEMA,
    CALL_RECORD_SCHEMA,
    SAVED_COUNTS_SCHEMA,
    STATION_LOGS_SCHEMA,
    TEXT_LINES_SCHEMA,
    WC_HASH_SCHEMA,
    call_records,
    read_table,
    stream_table,
    table_path,
)
from callstream.sources.text import (
    read_numbered_lines,
    read_text_files,
    stream_socket_lines,
    stream_text_files,
)

__all__ = [
    "CALL_LOG_LINES_SCHEMA",
    "MESSAGE_SCHEMA",
    "SAVED_COUNTS_SCHEMA",
    "STATION_LOGS_SCHEMA",
    "TEXT_LINES_SCHEMA",
    "WC_HASH_SCHEMA",
    "read_numbered_lines",
    "read_table",
    "read_text_files",
    "read_topic",
    "read_topic_table",
    "stream_socket_lines",
    "stream_table",
    "stream_text_files",
    "stream_topic",
    "stream_topic_table",
    "table_path",
    "call_records",
    "CALL_RECORD_SCHEMA",
]
