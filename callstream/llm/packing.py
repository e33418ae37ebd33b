"""Packing of tokenized documents into training sequences of a fixed length.

The plan is made on the histogram of piece lengths, which has at most one
entry per length however many documents there are:

1. Patterns of a few lengths that fill a sequence exactly are enumerated.
2. Non-negative least squares finds how often to repeat each pattern so that
   together they use up the histogram; the counts are rounded.
3. What is left over is packed by decreasing best fit, again by counts.

Pieces of one length are interchangeable, so each is numbered within its
length and looks its place up in the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callstream.llm.text import read_documents
from callstream.session import run_dir

#: Tokens of a sequence.
SEQUENCE = 4096
#: Id after the last token of every document.
END_ID = 1
#: Words a task remembers the ids of, at most; then it starts afresh.
REMEMBERED = 500_000
#: Groups that the pieces of one length are numbered in.
GROUPS = 256

_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,]?)")


class WordIds(dict):
    """Ids of words by a tokenizer that drops white space and ignores case.

    The tokenizer never joins what white space separates, so a text has the
    ids of its words one after the other.  A word of ASCII letters goes to the
    tokenizer's model directly, others through the whole tokenizer.
    """

    def __init__(self, content: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain and (plain[2] or word != word.lower()):
            found = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            ids = ([token.id for token in self.model.tokenize(word)] if plain else
                   self.tokenizer.encode(word, add_special_tokens=False).ids)
            found = np.array(ids, "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_WORDS: dict[int, WordIds] = {}


def _words(content: str) -> WordIds:
    """The tokenizer with its known words, kept by the worker process between tasks."""
    name = zlib.crc32(content.encode())
    if name not in _WORDS:
        _WORDS.clear()
        _WORDS[name] = WordIds(content)
    return _WORDS[name]


PIECE_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, ids_crc32 LONG"


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE) -> DataFrame:
    """Tokenize ``text`` and cut each document into pieces of ``most`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``.  Every document ends
    in id 1, so an empty or null text gives one piece of one token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _words(content.value), np.array(END_ID, "<u4").tobytes()
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                found += [(doc_id, n, at // 4, len(part) // 4, zlib.crc32(part))
                          for n, at in enumerate(range(0, len(ids), 4 * most))
                          for part in (ids[at:at + 4 * most],)]
            columns = list(zip(*found)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, PIECE_SCHEMA)


def patterns(lengths: np.ndarray, full: int) -> list[tuple[int, ...]]:
    """Patterns of two to four of the given lengths that add up to ``full``."""
    present = np.zeros(full + 1, bool)
    present[lengths] = True
    found = set()
    for longest in lengths[lengths < full]:
        rest = full - int(longest)
        if present[rest]:
            found.add((int(longest), rest))
        for share in (0.5, 0.62, 0.75, 0.88):
            near = lengths[np.searchsorted(lengths, [int(rest * share) - 3, int(rest * share)])
                           .clip(0, len(lengths) - 1)]
            for second in map(int, near):
                third = rest - second
                if third > 0 and present[third]:
                    found.add((int(longest), second, third))
                for part in (third // 2, third // 3):
                    if part > 0 and present[part] and present[third - part]:
                        found.add((int(longest), second, third - part, part))
    return sorted({tuple(sorted(p, reverse=True)) for p in found}, reverse=True)


def fit_counts(found: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares against
    the histogram by multiplicative steps, which keep every count positive."""
    if not found:
        return np.zeros(0)
    column = np.repeat(np.arange(len(found)), [len(p) for p in found])
    row = np.concatenate([np.array(p) for p in found])
    wanted = np.bincount(column, histogram[row].astype(float))
    x = np.array([min(histogram[list(p)]) for p in found], float) / 8 + 1e-6
    for _ in range(steps):
        used = np.bincount(row, x[column], len(histogram))
        x *= wanted / np.maximum(np.bincount(column, used[row]), 1e-12)
    return x


def pack_counts(histogram: np.ndarray, full: int) -> list[tuple[tuple[int, ...], int]]:
    """Plan for all pieces of a histogram of lengths: patterns and repeats."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[full]:
        plan.append(((full,), int(left[full])))
        left[full] = 0
    found = patterns(np.flatnonzero(left), full)
    wanted = np.rint(fit_counts(found, left))
    for at in np.argsort(-wanted, kind="stable"):
        need = Counter(found[at])
        times = int(min([wanted[at], *(left[n] // k for n, k in need.items())]))
        if times > 0:
            plan.append((found[at], times))
            for n, k in need.items():
                left[n] -= k * times
    # Decreasing best fit of the rest; equal sequences are handled together.
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    spaces: list[int] = []

    def put(space: int, pattern: tuple[int, ...], times: int) -> None:
        if space not in room:
            room[space] = []
            insort(spaces, space)
        room[space].append((pattern, times))

    for n in map(int, np.flatnonzero(left)[::-1]):
        count = int(left[n])
        while count:
            at = bisect_left(spaces, n)
            if at == len(spaces):
                each = min(full // n, count)
                put(full - each * n, (n,) * each, count // each)
                count %= each
                continue
            space = spaces[at]
            pattern, times = room[space].pop()
            if not room[space]:
                del room[space]
                spaces.pop(at)
            used = min(times, count)
            put(space - n, (*pattern, n), used)
            if times > used:
                put(space, pattern, times - used)
            count -= used
    return plan + [entry for entries in room.values() for entry in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Lookup table of a plan.  A row says where the pieces of one length from
    a given number on go: length, number, first sequence, pieces of that
    length in a sequence, offset of the first of them."""
    rows, sequence, numbered = [], 0, Counter()
    for pattern, times in plan:
        offset = 0
        for length, each in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, numbered[length], sequence, each, offset))
            numbered[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, full: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``full``.

    ``pieces`` is read three times, so it should be a stored table.  Each
    length is numbered in groups by the hash of the rows, so copies of one
    length never meet in a single task.
    """
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(GROUPS)))
    sizes = grouped.groupBy("length", "_group").count()
    histogram = np.zeros(full + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    places = _places(pack_counts(histogram, full))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group",
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_group").orderBy(*pieces.columns)
    numbered = (grouped.join(firsts, ["length", "_group"])
                .withColumn("_number", F.col("_first") + F.row_number().over(within) - 1)
                .select(*pieces.columns, "_number"))
    starts = places[:, 0] << 44 | places[:, 1] if len(places) else np.zeros(0, np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("_number").to_numpy()
            place = places[np.searchsorted(starts, length << 44 | number, side="right") - 1]
            nth = number - place[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(place[:, 2] + nth // place[:, 3]),
                 pa.array(place[:, 4] + nth % place[:, 3] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.select("*").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(rows, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, one row per piece.

    The pieces are stored below ``spark.checkpoint.dir`` before they are
    packed, so the texts are tokenized once.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    stored = run_dir(spark, "pieces") + "/pieces"
    token_pieces(docs, os.path.join(folder, "word_bpe_49k.json")).write.parquet(stored)
    return pack(spark.read.parquet(stored))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, data_dir))
