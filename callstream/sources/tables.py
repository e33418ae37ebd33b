"""Parquet tables of a data folder, read as batch frames or as file streams.

A folder holds one ``<name>.parquet`` per table.  Streams read the table's
files with the file stream source, which records which files it has consumed
in the query checkpoint, so a restarted query reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {"BIGINT": LongType(), "STRING": StringType(), "INT": IntegerType(),
          "BINARY": BinaryType(), "TIMESTAMP": TimestampType()}


def schema_of(spec: str) -> StructType:
    """``"a BIGINT, b STRING"`` as a StructType, without needing a session."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

STATION_LOGS_SCHEMA = schema_of(
    "seq BIGINT, sid STRING, call_out STRING, call_in STRING, call_type STRING, "
    "call_time BIGINT, duration BIGINT"
)
CALL_LOG_LINES_SCHEMA = schema_of(
    "seq BIGINT, path STRING, line_no BIGINT, value STRING"
)
TEXT_LINES_SCHEMA = schema_of(
    "line_id BIGINT, path STRING, line_no BIGINT, value STRING"
)
SAVED_COUNTS_SCHEMA = schema_of("word STRING, cnt BIGINT")
WC_HASH_SCHEMA = schema_of("field STRING, value STRING")


#: File streams skip files much older than the newest one unless told otherwise.
ANY_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one table as a file stream.

    The table may be a single file or a folder of part files; new files that
    appear later are picked up by later triggers.  ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    # The file stream source watches folders, so a single-file table is read
    # through its parent folder with a name filter.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


CALL_RECORD_SCHEMA = schema_of(
    "sid STRING, call_out STRING, call_in STRING, call_type STRING, call_time BIGINT, "
    "duration BIGINT"
)


def call_records(spark: SparkSession, rows) -> DataFrame:
    """Typed call records from an in-memory collection of six-field tuples.

    The schema is fixed, so text fields such as a zero-padded station id
    stay text.  Meant for small reference data and examples; tables and
    streams are read with :func:`read_table` and :func:`stream_table`.
    """
    return spark.createDataFrame(list(rows), CALL_RECORD_SCHEMA)
