"""Exact deduplication with keyed streaming state on disk.

Documents are reduced to fingerprints, and a streaming aggregation folds these
into a RocksDB state without expiry: per digest the smallest document id, the
place of its content, and how often the digest came.  A digest that came more
than once is only a hit: the texts behind it are then compared in full, so
documents that merely share a digest are never taken for copies.

Later fingerprints can be folded into the same state by starting
:func:`update_state` on its checkpoint again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm.text import read_documents
from callstream.session import run_dir

#: RocksDB keeps the state on disk.  Without space reserved ahead, a state of
#: many small partitions takes only the disk that it fills.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column | str) -> Column:
    """Text with every run of white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_file`` and ``_place``, which locate each row.

    For a table read from files this is the file and the row in it.  Other
    frames get a number per row, which holds for as long as the frame is
    evaluated over the same partitions.
    """
    try:
        return docs.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        return docs.select("*", F.lit("").alias("_file"),
                           F.monotonically_increasing_id().alias("_place"))


def fingerprints(docs: DataFrame, digest=F.xxhash64) -> DataFrame:
    """``doc_id, digest, text_sha256, file, place`` of every row of ``docs``."""
    text = located(docs).select("doc_id", "_file", "_place", normalised("text").alias("_text"))
    return text.select("doc_id", digest("_text").alias("digest"),
                       F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"),
                       F.col("_file").alias("file"), F.col("_place").alias("place"))


def _first_row() -> Column:
    """The row that stays of a group: smallest id, nulls last, then place."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "place"))


def update_state(spark: SparkSession, stored: str, checkpoint: str) -> None:
    """Fold all fingerprints stored in the folder ``stored`` that ``checkpoint``
    has not seen into its state.  Stops when there are none left."""
    schema = spark.read.parquet(stored).schema
    seen = (spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(stored)
            .groupBy("digest").agg(_first_row().alias("first"), F.count(F.lit(1)).alias("rows")))
    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (seen.writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    query.awaitTermination()


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``digest, first, rows`` as the state holds them after its last update."""
    state = spark.read.format("statestore").load(checkpoint)
    first, rows = state.schema["value"].dataType.names
    return state.select("key.digest", F.col("value")[first].alias("first"),
                        F.col("value")[rows].alias("rows"))


def mark_copies(docs: DataFrame, digest=F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256, file, place``.

    Rows whose normalised texts are the same bytes form a group; the one with
    the smallest id stays (of rows that share that id, one).  ``file`` and
    ``place`` tell rows apart that have the same id.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-dedup")
    fingerprints(docs, digest).write.parquet(f"{folder}/fingerprints")
    update_state(spark, f"{folder}/fingerprints", f"{folder}/state")
    rows = spark.read.parquet(f"{folder}/fingerprints")
    hits = read_state(spark, f"{folder}/state").where("rows > 1").select("digest")
    # Grouping by the text itself compares all bytes.  Copies are combined
    # before the shuffle, so a large group is a few rows.
    texts = docs.select(normalised("text").alias("_text")).withColumn("digest", digest("_text"))
    groups = (texts.join(hits, "digest").groupBy("digest", "_text").count()
              .select("digest", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"),
                      F.col("count").alias("group_size")))
    firsts = rows.join(hits, "digest").groupBy("digest", "text_sha256").agg(
        _first_row().alias("first"))
    found = groups.join(firsts, ["digest", "text_sha256"])
    return rows.join(found, ["digest", "text_sha256"], "left").select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id"))
        .otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce((F.col("first.place") == F.col("place"))
                   & (F.col("first.file") == F.col("file")), F.lit(True)).alias("kept"),
        "text_sha256", "file", "place")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents: ``doc_id, keep_id, group_size, kept,
    text_sha256``."""
    return mark_copies(read_documents(spark, data_dir)).drop("file", "place")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies of a document: one row of each group stays,
    with all its columns."""
    gone = mark_copies(docs).where(~F.col("kept")).select(
        F.col("file").alias("_file"), F.col("place").alias("_place"))
    return (located(docs).join(gone, ["_file", "_place"], "left_anti")
            .select(*docs.columns))


#: The same result in SQL over a view ``documents``, for ids without repeats.
DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t
    FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY t) AS keep_id,
       count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY t) AS kept,
       sha256(t) AS text_sha256
FROM texts
"""
