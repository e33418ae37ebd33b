"""Word-count jobs over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstream.operators.words import running_word_count, tokenize
from callstream.operators.words import word_count as count_words
from callstream.sources.tables import read_table

# Tokens of every line, split as the JVM's String.split(" ") does:
# an empty line gives one empty token, trailing empty tokens are dropped.
TOKENS_SQL = """
SELECT line_id, pos, word FROM (
  SELECT line_id,
         unnest(toks) AS word,
         generate_subscripts(toks, 1) - 1 AS pos
  FROM (SELECT line_id,
               CASE WHEN value = '' THEN ['']
                    WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(value, ' '), ' ') END AS toks
        FROM text_lines))
"""

LINE_TOKENS_SQL = TOKENS_SQL

NONEMPTY_TOKENS_SQL = f"""
SELECT line_id, pos, word, 1 AS one FROM ({TOKENS_SQL}) WHERE word <> ''
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY word
"""

NONEMPTY_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM ({TOKENS_SQL}) WHERE word <> '' GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM ({TOKENS_SQL}) WHERE word <> ''
"""

RUNNING_WORD_COUNT_WITH_EMPTY_SQL = f"""
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM ({TOKENS_SQL})
"""

WORD_COUNT_TEXT_SQL = f"""
SELECT '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS value FROM ({WORD_COUNT_SQL})
"""

RESUMED_WORD_COUNT_SQL = f"""
SELECT coalesce(s.word, c.word) AS word, coalesce(s.cnt, 0) + coalesce(c.cnt, 0) AS cnt
FROM saved_counts s FULL OUTER JOIN ({NONEMPTY_WORD_COUNT_SQL}) c ON s.word = c.word
"""

FILE_KEYWORDS_SQL = """
WITH t AS (SELECT path, unnest(string_split(value, ' ')) AS word FROM text_lines),
c AS (SELECT path, word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY path, word),
w AS (SELECT *, round(cnt * ln((SELECT count(DISTINCT path) FROM text_lines)
                               / count(*) OVER (PARTITION BY word)), 6) AS weight FROM c),
r AS (SELECT path, row_number() OVER (PARTITION BY path ORDER BY weight DESC, word)::INT AS rank,
             word, cnt, weight FROM w WHERE weight > 0)
SELECT * FROM r WHERE rank <= 10
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select("line_id", "value")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    return tokenize(_lines(spark, data_dir))


def nonempty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty tokens with their original positions and the weight 1."""
    return (tokenize(_lines(spark, data_dir), drop_empty=True)
            .withColumn("one", F.lit(1)))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of every token, the empty token included."""
    return word_count_of(_lines(spark, data_dir))


def word_count_of(lines: DataFrame) -> DataFrame:
    return count_words(tokenize(lines, keep=()))


def running_word_count_batch(spark: SparkSession, data_dir: str,
                             drop_empty: bool = True) -> DataFrame:
    """Running count per word in (line_id, pos) order, computed in batch."""
    toks = tokenize(_lines(spark, data_dir), drop_empty=drop_empty)
    return running_word_count(toks).select("line_id", "pos", "word", "cnt")

TOKEN_PUBLISH_SQL = f"""
SELECT line_id, pos, 'topic_tst' AS topic, NULL::BLOB AS key, encode(word) AS value
FROM ({TOKENS_SQL})
"""

RUNNING_COUNT_PUBLISH_SQL = f"""
SELECT line_id, pos, 'topic_tst' AS topic, encode(word) AS key, encode(CAST(cnt AS VARCHAR)) AS value
FROM ({RUNNING_WORD_COUNT_WITH_EMPTY_SQL})
"""

HASH_AFTER_UPSERT_SQL = f"""
SELECT coalesce(c.word, h.field) AS field,
       CASE WHEN c.word IS NOT NULL THEN CAST(c.cnt AS VARCHAR) ELSE h.value END AS value
FROM wc_hash h FULL OUTER JOIN ({WORD_COUNT_SQL}) c ON h.field = c.word
"""


def keywords(tokens: DataFrame, files: int, top: int = 10) -> DataFrame:
    """The ``top`` words of each file that set it apart most: ``path, rank,
    word, cnt, weight``.

    ``tokens`` has ``path, word``.  A word weighs its count in the file times
    the logarithm of all ``files`` over those that hold it, so a word of every
    file never counts.  Equal weights rank by word in code point order.
    """
    counts = tokens.groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    weight = F.round(F.col("cnt") * F.log(F.lit(files) / F.col("held")), 6)
    weighed = (counts.join(spread.where(F.col("held") < files), "word")
               .withColumn("weight", weight).where("weight > 0"))
    # Spark cuts each task's rows to the first ranks before they are shuffled by file.
    rank = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("weight"), "word"))
    return weighed.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "path", "rank", "word", "cnt", "weight")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that describe each text file best."""
    lines = read_table(spark, data_dir, "text_lines")
    files = lines.agg(F.count_distinct("path")).first()[0]
    return keywords(tokenize(lines, keep=("path",), drop_empty=True), files)
