"""Raw text files, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstream.sources.tables import ANY_AGE


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` with their file.

    Columns: ``path``, ``value``.  No header or quote handling; a line keeps
    any trailing CR.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.input_file_name().alias("path"), "value"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` with their number in the file, from 1.

    Columns: ``path``, ``line_no``, ``value``.  Lines end at LF only.  A large file
    is read in several splits at once: the lines of each split are counted first,
    and a line's number is its place in the split after the lines of the splits
    before.  Only these counts are shuffled, one row for each split.
    """
    # Lines of one split have consecutive ids, whatever task reads it.
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("path"), "value",
                     F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().alias("_id")))
    splits = lines.groupBy("path", "_split").agg(F.min("_id").alias("_first"),
                                                 F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    splits = splits.select("path", "_split", (before - F.col("_first") + 1).alias("_shift"))
    return (lines.join(splits, ["path", "_split"])
            .select("path", (F.col("_id") + F.col("_shift")).alias("line_no"), "value"))


def stream_text_files(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files appearing in the folder ``path``, as a stream."""
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.input_file_name().alias("path"), "value")


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a TCP socket, as an unbounded stream (``value``).

    Spark's socket source connects as a client, reads on the driver and
    cannot replay after a failure, so it suits demonstrations only; a folder
    read with :func:`stream_text_files` or a broker topic is the recoverable
    way to feed the same jobs.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .load())
