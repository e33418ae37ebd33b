"""Benchmark texts inside documents, found with one Aho-Corasick automaton.

Texts are normalised to lower-case words of letters and digits.  Every window of
consecutive words of a benchmark item is a pattern, so one pass over a document
finds all windows of all items at once.  Hits are given as words and as byte
offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm.graph import store
from callstream.llm.text import read_documents
from callstream.session import run_dir

#: Words of a window; an item with fewer is one window.
WINDOW = 10
#: Bytes of item texts in one automaton, about (it takes some 300 times as much memory).
PART_BYTES = 500_000

#: A-Z as a-z, and every ASCII character but letters and digits as a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32
               for c in range(256))
_WORD = re.compile(rb"[^ ]+")

HITS = ("ARRAY<STRUCT<item_id: STRING, first_word: BIGINT, end_word: BIGINT, "
        "first_byte: BIGINT, end_byte: BIGINT>>")


def build_automaton(items: Iterable[tuple[str | None, str | None]],
                    window: int = WINDOW) -> ahocorasick.Automaton | None:
    """Automaton of the windows of ``items`` (id, text); None without any word.

    The value of a window is its number of words and the ids of its items.
    """
    automaton = ahocorasick.Automaton()
    for item_id, text in items:
        found = (text or "").encode().translate(_PLAIN).split()
        for first in range(max(len(found) - window, 0) + 1 if found else 0):
            part = found[first:first + window]
            # Bytes stand as characters of the same number; spaces keep words whole.
            pattern = (b" %s " % b" ".join(part)).decode("latin-1")
            automaton.get(pattern, None) or automaton.add_word(pattern, (len(part), set()))
            automaton.get(pattern)[1].add(item_id)
    if not len(automaton):
        return None
    automaton.make_automaton()
    return automaton


def find_windows(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[dict]]:
    """Number of words of ``text``, and the stretches of words that windows of
    an item cover, by item and place."""
    plain = text.translate(_PLAIN)
    found = plain.split()
    joined = (b" %s " % b" ".join(found)).decode("latin-1")
    hits = [(end, *value) for end, value in automaton.iter(joined)] if found else []
    if not hits:
        return len(found), []
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    last = np.searchsorted(ends, [h[0] for h in hits]) + 1
    stretches: dict[str | None, list[list[int]]] = {}
    for end, (_, size, items) in zip(last.tolist(), hits):  # ends ascend
        for item in items:
            known = stretches.setdefault(item, [])
            if known and end - size <= known[-1][1]:
                known[-1] = [min(known[-1][0], end - size), end]
            else:
                known.append([end - size, end])
    places = [m.span() for m in _WORD.finditer(plain)]
    return len(found), [
        {"item_id": item, "first_word": a, "end_word": b,
         "first_byte": places[a][0], "end_byte": places[b - 1][1]}
        for item in sorted(stretches, key=lambda i: (i is None, i)) for a, b in stretches[item]]


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id, n_words, hits`` for every row of ``docs`` (``doc_id, text``).

    ``items`` has ``item_id, text``.  Each hit is a stretch of words that
    windows of one item cover: ``item_id`` as text, ``first_word, end_word``
    (from 0, end exclusive) and the same as bytes of the UTF-8 text.  A null
    text has no words.  Rows that share an ``item_id`` are one item; a row
    without one gives hits whose ``item_id`` is null.

    The items of an automaton are sent to every task, so a set of more than
    ``part_bytes`` is divided, and the documents are scanned once for each part.
    """
    items = items.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    kept = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                       F.lit(None).cast(HITS).alias("hits"))
    folder = run_dir(docs.sparkSession, "benchmark") if parts > 1 else ""
    for part in range(parts):
        some = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
                .collect()]

        def rows(batches: Iterator[pa.RecordBatch], some: list = some) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(some, window)
            for batch in batches:
                counts, found = [], []
                for text, before in zip(batch.column("text").cast(pa.large_binary()),
                                        batch.column("hits")):
                    text = text.as_py() or b""
                    n, hits = find_windows(text, automaton) if automaton else (
                        len(text.translate(_PLAIN).split()), [])
                    counts.append(n)
                    found.append((before.as_py() or []) + hits)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()),
                     pa.array(found, batch.schema.field("hits").type)], batch.schema.names)

        kept = kept.mapInArrow(rows, kept.schema)
        if part < parts - 1:
            kept = store(kept, folder, str(part))
    return kept.drop("text")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stems from ``benchmark`` items.

    ``n_words`` of the document, ``n_hit`` of them inside a window of an item,
    ``n_items`` found, the SHA-256 of their sorted, comma-joined ids, and
    whether anything was found.
    """
    found = benchmark_hits(read_documents(spark, data_dir),
                           spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
    # Stretches of different items may overlap: count each word once.
    covered = F.aggregate(
        F.array_sort(F.transform("hits", lambda h: F.struct(h["first_word"], h["end_word"]))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda seen, h: F.struct(
            (seen["n"] + F.greatest(h["end_word"] - F.greatest(h["first_word"], seen["reach"]),
                                    F.lit(0))).alias("n"),
            F.greatest(seen["reach"], h["end_word"]).alias("reach")),
        lambda seen: seen["n"])
    ids = F.array_sort(F.array_distinct(F.filter(F.col("hits")["item_id"], lambda i: i.isNotNull())))
    return (found.select("doc_id", "n_words", covered.alias("n_hit"), ids.alias("ids"))
            .select("doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
