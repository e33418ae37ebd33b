"""Labelled text output for reading results by eye."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(value: Column | str, label: str) -> Column:
    """``<label>> <value>``: a record's text under an output label."""
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(f"{label}> "), value.cast("string"))


def print_labelled(df: DataFrame, label: str, value: Column | str) -> None:
    """Print every record of ``df`` under ``label`` on the console.

    Records reach the driver one partition at a time.  For delivery, write them to files.
    """
    for row in df.select(labelled(value, label).alias("line")).toLocalIterator():
        print(row.line)


def start_labelled_console(df: DataFrame, label: str, value: Column | str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Print every record of a stream under ``label`` on the console."""
    return (df.writeStream.foreachBatch(lambda batch, _: print_labelled(batch, label, value))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())
