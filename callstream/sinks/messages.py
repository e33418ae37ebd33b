"""Messages for a broker topic: building them and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callstream.functions.codec import encode_utf8


def token_messages(tokens: DataFrame, topic: str, keep: tuple[str, ...] = ("line_id", "pos")
                   ) -> DataFrame:
    """One unkeyed message per token: ``topic``, null ``key``, the token's bytes."""
    return tokens.select(*keep, F.lit(topic).alias("topic"),
                         F.lit(None).cast("binary").alias("key"),
                         encode_utf8("word").alias("value"))


def count_messages(counts: DataFrame, topic: str, keep: tuple[str, ...] = ("line_id", "pos"),
                   word: str = "word", cnt: str = "cnt") -> DataFrame:
    """One message per count: key = the word's bytes, value = the count as
    decimal text.  The count is cast to text before it becomes bytes."""
    return counts.select(*keep, F.lit(topic).alias("topic"), encode_utf8(word).alias("key"),
                         encode_utf8(F.col(cnt).cast("string")).alias("value"))


def start_publish(messages: DataFrame, bootstrap_servers: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of ``topic, key, value`` rows with Spark's Kafka sink.

    Delivery is at least once: a retried micro-batch may send a message again,
    so consumers should treat counts as absolute values (the last one wins).
    """
    writer = (messages.select("topic", "key", "value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()
