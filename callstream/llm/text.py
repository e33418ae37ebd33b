"""Helpers shared by the corpus operators: tables, folds, byte buffers, hashes.

Text is handled as UTF-8 bytes.  Inside a task the Arrow buffers of a text
column are viewed as NumPy arrays, so per-byte and per-word work is vectorised
and no Python string is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text looked at together inside a task; arrays over them take up to
#: eighty times as much memory.
SLICE_BYTES = 256 << 10

#: The white space that separates words: space and the controls 9 to 13.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``limit`` labelled documents.

    The sample is the labelled ids with the smallest hash, so it is the same
    in every run.  A repeated id counts once, with its largest label.  Only
    the ids are sampled and joined (``limit`` rows, hence broadcast); the text
    is read in place.
    """
    ids = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
           .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(ids), "doc_id"))


def text_slices(column: pa.Array | pa.ChunkedArray,
                most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``most`` bytes.

    Yields ``first row, row after the last, bytes, offsets``; a row longer
    than ``most`` is a run of its own and a null counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offs, offs[first] + most, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last, data[offs[first]:offs[last]], offs[first:last + 1] - offs[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def keys(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit integers."""
    start = np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start) | np.uint64(1)


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True):
    """Words of a run of texts: ``starts, ends, row of each word, 64-bit hash``.

    A word is a run of bytes other than white space; with ``lower`` A-Z count
    as a-z.  Two different words share a hash with a probability of about
    2^-56 (a multilinear hash over the bytes).
    """
    solid = np.zeros(len(data) + 1, bool)
    np.logical_not(WHITE[data], out=solid[:-1])
    opens = solid[:-1].copy()
    opens[1:] &= ~solid[:-2]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = solid[inner]
    starts = np.flatnonzero(opens)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    word = np.cumsum(opens) - 1
    place = np.arange(len(data)) - starts[np.maximum(word, 0)]
    lengths = np.add.reduceat(solid[:-1].astype(np.int64), starts)
    factor = keys(int(lengths.max()), 11)
    value = ((_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)) \
        * factor[np.where(solid[:-1], np.maximum(place, 0), 0)]
    value[~solid[:-1]] = 0
    hashes = mix(np.add.reduceat(value, starts))
    return starts, starts + lengths, np.searchsorted(offsets, starts, side="right") - 1, hashes


def shingles(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """Hash of every ``width`` consecutive word hashes (rows not respected)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(keys(width, 23)):
        total += hashes[k:k + n] * factor
    return mix(total)


def window_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions that are the minimum of some window of ``width`` positions.

    Zeros are borders that no window crosses.  Equal minima all count.  Also
    returns the minima over windows of 1, 2, 4 ... positions.
    """
    levels = [np.concatenate([values, np.zeros(1, np.uint64)])]
    if len(values) < width:
        return np.zeros(0, np.int64), levels
    while 2 ** len(levels) <= width:
        step = 2 ** (len(levels) - 1)
        below = levels[-1]
        levels.append(np.minimum(below[:-step], below[step:]))
    span = 2 ** (len(levels) - 1)
    lowest = np.minimum(levels[-1][:len(values) - width + 1],
                        levels[-1][width - span:len(values) - span + 1])
    # A position qualifies if the largest minimum of the windows around it is
    # its own value.
    around = np.zeros(len(values) + width - 1, np.uint64)
    around[width - 1:width - 1 + len(lowest)] = lowest
    size = 1
    while 2 * size <= width:
        around[:-size] = np.maximum(around[:-size], around[size:])
        size *= 2
    most = np.maximum(around[:len(values)], around[width - size:width - size + len(values)])
    return np.flatnonzero((most == values) & (values > 0)), levels


def positive_odds(score: np.ndarray) -> np.ndarray:
    """Logistic function, safe for large values."""
    return 1.0 / (1.0 + np.exp(-np.clip(score, -40.0, 40.0)))
