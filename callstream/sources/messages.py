"""Message-broker topics in the broker's source schema.

``read_topic`` and ``stream_topic`` use Spark's Kafka source; it needs the
``spark-sql-kafka`` package on the classpath.  ``read_topic_table`` and
``stream_topic_table`` read a topic that was recorded into a Parquet table
with the same columns, which is how the jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.sources.tables import read_table, schema_of, stream_table

MESSAGE_SCHEMA = schema_of(
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestamp_type INT"
)

_KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic as an unbounded stream.

    Offsets are tracked in the query checkpoint, so a restarted query resumes
    where it stopped.  ``group_id`` is the exact name of the consumer group; no
    other query may read with the same one at that time.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*_KAFKA_COLUMNS, F.col("timestampType").alias("timestamp_type"))


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Batch read of everything currently in one topic."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .load()
            .select(*_KAFKA_COLUMNS, F.col("timestampType").alias("timestamp_type")))


def read_topic_table(spark: SparkSession, data_dir: str, topic: str,
                     table: str = "inbound_messages") -> DataFrame:
    """Batch read of one topic from a recorded message table."""
    return read_table(spark, data_dir, table).where(F.col("topic") == topic)


def stream_topic_table(spark: SparkSession, data_dir: str, topic: str,
                       table: str = "inbound_messages",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One topic of a recorded message table, read as a stream."""
    return (stream_table(spark, data_dir, table, MESSAGE_SCHEMA, max_files_per_trigger)
            .where(F.col("topic") == topic))
