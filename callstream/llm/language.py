"""Language identification by compression.

Each language has a dictionary: raw text of that language, handed to the
Zstandard compressor as content that precedes every message.  A text is
compressed once with each dictionary, and the language whose dictionary gives
the smallest output wins.  When the best two outputs are nearly the same size
the guess is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstream.llm.text import fold, read_documents

#: Documents of each language that the dictionaries are cut from, at most.
DOCS_PER_LANGUAGE = 150
#: Bytes of a dictionary, at most; each document gives an equal share.
DICTIONARY_BYTES = 96_000
#: Texts are compressed in pieces of so many bytes, so that the dictionary
#: counts to their end.
PIECE = 4096
#: Saving of the best language over the second, as a share of the text's
#: bytes, below which a guess is rejected.
NARROW = 0.004
#: Language of a text without letters.
UNKNOWN = "und"


def dictionaries(docs: DataFrame, usable: Column,
                 per_language: int = DOCS_PER_LANGUAGE) -> dict[str, bytes]:
    """Raw-content dictionary of every non-null ``lang`` among the ``usable`` rows.

    The documents of a language are those with the smallest hash of their id,
    so the choice is the same in every run.  Spark cuts each task's rows to the first
    ranks before they are shuffled.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
            # A document never fills more than a whole dictionary.
            .select("doc_id", "lang", F.substring("text", 1, DICTIONARY_BYTES).alias("text"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
            .collect())
    share = DICTIONARY_BYTES // per_language
    out: dict[str, bytes] = {}
    for lang in sorted({r["lang"] for r in rows}):
        own = sorted((r["doc_id"], r["text"].lower().encode()) for r in rows if r["lang"] == lang)
        # What short documents leave of their share goes to the longer ones.
        spare = sum(max(0, share - len(text)) for _, text in own)
        longer = max(1, sum(len(text) > share for _, text in own))
        out[lang] = b"".join(text[:share + spare // longer] for _, text in own)
    return out


def _compressors(books: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for book in books.values():
        content = zstandard.ZstdCompressionDict(book, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        params = zstandard.ZstdCompressionParameters.from_level(
            3, min_match=3, write_content_size=False, write_checksum=False, write_dict_id=False)
        content.precompute_compress(compression_params=params)
        made.append(zstandard.ZstdCompressor(dict_data=content, compression_params=params))
    return made


def identify(docs: DataFrame, books: dict[str, bytes], keep: list[str],
             narrow: float = NARROW) -> DataFrame:
    """``keep`` and ``lang_pred, score, rejected`` for every row of ``docs``.

    ``score`` is between 0 and 1 and grows with the margin to the second-best
    language.  A null text, a text without letters, and every text when there
    is no dictionary, get ``und`` with score 0, rejected.
    """
    kept = docs.select(*keep, F.col("text").alias("_text"))
    langs = list(books)

    def guess(text: str | None, tools) -> tuple[str, float, bool]:
        if not text or not langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        data = text.lower().encode()
        sizes = np.array([sum(len(tool.compress(data[k:k + PIECE])) for k in range(0, len(data), PIECE))
                          for tool in tools], float)
        best = int(sizes.argmin())
        odds = np.exp(-np.minimum((sizes - sizes[best]) / 4.0, 60.0))
        rest = np.delete(sizes, best)
        margin = (rest.min() - sizes[best]) / len(data) if len(rest) else 1.0
        return langs[best], float(1.0 / odds.sum()), bool(margin < narrow)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _compressors(books)
        for batch in batches:
            found = [guess(text.as_py(), tools) for text in batch.column(batch.num_columns - 1)]
            lang, score, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected, pa.bool_())],
                [*batch.schema.names[:-1], "lang_pred", "score", "rejected"])

    schema = (kept.drop("_text").schema.add("lang_pred", "string").add("score", "double")
              .add("rejected", "boolean"))
    return kept.mapInArrow(rows, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score, rejected``.

    A fifth of the documents (fold 0 of 5 by id) is held out: no dictionary
    holds text of theirs.
    """
    docs = read_documents(spark, data_dir)
    books = dictionaries(docs, fold("doc_id", 5) != 0)
    held = docs.select("doc_id", "text", F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
                       .alias("held_out"))
    return identify(held, books, ["doc_id", "held_out"])
