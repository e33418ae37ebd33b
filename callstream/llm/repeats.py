"""Removal of long repeated byte strings with a sparse suffix array.

A byte is removed if it lies in a string of 200 bytes that also starts
somewhere else in the corpus.  Storing a suffix for every byte would take many
times the corpus, so suffixes start only at anchors: the positions whose hashed
64-byte string is the smallest among neighbouring ones.  Every string of 200
bytes holds an anchor, and equal strings hold it at the same place.

What stands around an anchor is known by its digest, and its bytes are only read
again, once for all equal surroundings, where an anchor has different ones.  The
suffixes at these anchors are sorted by Spark.  A scan
over neighbours with a stack then walks the tree of common-prefix intervals:
the suffixes of an interval share a prefix, and their left contexts show which
of them extend to the left alike.  Each group that is long enough together is a
maximal repeat, reported with all its occurrences.

An anchor with very many different surroundings would bring too many suffixes into
one task.  There, the strings of 200 bytes around it are counted by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm.graph import store
from callstream.llm.text import keys, mix, read_documents, text_slices, window_minima
from callstream.session import run_dir

#: Bytes of a repeated string, and of the string that is hashed at an anchor.
LENGTH = 200
ANCHOR = 64
#: Different surroundings of an anchor whose suffixes one task sorts.
MANY = 1000
#: Neighbouring strings that are first counted as one.
STEP = 16


def anchors(data: np.ndarray, offsets: np.ndarray,
            length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of a run of texts: positions and hashes.  ``anchor`` is a power
    of two and no anchor reaches over the end of its text."""
    if len(data) < anchor:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = keys(256, 41)[data]
    size, factor = 1, keys(1, 43)
    while size < anchor:
        value = value[:-size] * factor + value[size:]
        size, factor = 2 * size, factor * factor
    value = mix(value) | np.uint64(1)
    for end in offsets[1:]:
        value[max(0, end - anchor + 1):end] = 0
    at, _ = window_minima(value, length - anchor + 1)
    return at, value[at]


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def maximal_repeats(suffixes: list[bytes], lefts: list[bytes], copies: list[int],
                    length: int = LENGTH) -> tuple[list[int], list[int]]:
    """How far each suffix is part of a repeat: bytes to the left and right.

    ``suffixes`` are sorted and ``lefts`` hold what stands before them, read
    backwards; ``copies`` counts the occurrences of the same pair.  An interval
    of suffixes with a common prefix is visited when the scan leaves it.  Its
    members are sorted by their left contexts, so those that extend alike stand
    together; where the two parts reach ``length`` bytes, both are kept.
    """
    n = len(suffixes)
    left, right = [0] * n, [0] * n
    for k in range(n):
        if copies[k] > 1 and len(lefts[k]) + len(suffixes[k]) >= length:
            left[k], right[k] = len(lefts[k]), len(suffixes[k])
    stack: list[tuple[int, int]] = []  # common prefix and first member of the open intervals
    for k in range(1, n + 1):
        prefix = _common(suffixes[k - 1], suffixes[k]) if k < n else 0
        first = k - 1
        while stack and stack[-1][0] > prefix:
            shared, first = stack.pop()
            members = sorted(range(first, k), key=lefts.__getitem__)
            for a, b in zip(members, members[1:]):
                same = _common(lefts[a], lefts[b])
                if same + shared >= length:
                    for m in (a, b):
                        left[m], right[m] = max(left[m], same), max(right[m], shared)
        if prefix and (not stack or stack[-1][0] < prefix):
            stack.append((prefix, first))
    return left, right


def _with_bytes(contexts: DataFrame, texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Add ``before`` (backwards) and ``after``, the text around ``doc_id, at``."""
    names = ["anchor", "context", "copies", "busy"]
    wide = contexts.groupBy("doc_id").agg(F.collect_list(F.struct("at", *names)).alias("places")).join(
        texts, "doc_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("text").cast(pa.large_binary()), batch.column("places")):
                data = text.as_py()
                own = places.values.flatten()
                yield pa.RecordBatch.from_arrays(
                    [*own[1:], pa.array([data[max(0, p - length + anchor):p][::-1] for p in own[0].to_pylist()]),
                     pa.array([data[p:p + length] for p in own[0].to_pylist()])],
                    [*names, "before", "after"])

    return wide.select("text", "places").mapInArrow(
        rows, "anchor LONG, context BINARY, copies LONG, busy BOOLEAN, before BINARY, after BINARY")


def string_hashes(data: np.ndarray, size: int, seed: int) -> np.ndarray:
    """64-bit hash of every string of ``size`` bytes in ``data``, by where it starts."""
    factor = keys(1, seed)[0]
    down = np.cumprod(np.full(len(data), pow(int(factor), -1, 2**64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(keys(256, seed + 1)[data] * down)])
    return (total[size:] - total[:-size]) * np.cumprod(np.full(len(total) - size, factor))


def _repeated_strings(contexts: DataFrame, length: int, step: int) -> DataFrame:
    """``context, left`` of the repeated strings of ``length`` bytes around an anchor.

    Strings that start ``left`` to ``left + step - 1`` bytes before the anchor give one
    row, by the hashes of what they all hold.  If ``contexts`` has a list ``near``, only
    strings that start there or less than ``STEP`` bytes further left are taken.
    """
    size = length - step + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after = batch.column("before").to_pylist(), batch.column("after").to_pylist()
            texts = pa.array([x[::-1] + y for x, y in zip(before, after)], pa.binary())
            for first, last, data, offsets in text_slices(texts):
                if len(data) < size:
                    continue
                left = []
                for k in range(first, last):
                    least, most = max(0, length - len(after[k])), len(before[k])
                    if "near" in batch.schema.names:
                        places = (np.array(batch.column("near")[k].as_py())[:, None] + np.arange(STEP)).ravel()
                        left.append(places[(places >= least) & (places <= most)])
                    else:
                        left.append(np.arange(least // step * step, most + 1 if least <= most else 0, step))
                row = np.repeat(np.arange(last - first), [len(x) for x in left])
                left = np.concatenate(left)
                at = offsets[row] + np.array([len(x) for x in before[first:last]])[row] - left
                found = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("context").take(found), pa.array(left.astype(np.int32)),
                     *[pa.array(string_hashes(data, size, seed)[at].view(np.int64)) for seed in (51, 53)],
                     batch.column("copies").take(found)],
                    ["context", "left", "one", "two", "copies"])

    names = ["context", "before", "after", "copies", *(["near"] if "near" in contexts.columns else [])]
    found = contexts.select(*names).mapInArrow(
        rows, "context BINARY, left INT, one LONG, two LONG, copies LONG")
    repeated = found.groupBy("one", "two", "left").agg(F.sum("copies").alias("n")).where("n > 1")
    return found.join(repeated, ["one", "two", "left"], "left_semi")


def counted_repeats(contexts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``context, left, right`` like :func:`maximal_repeats`, for any number of
    ``contexts`` (``context, before, after, copies``) of an anchor.

    Strings are equal if their hashes of 128 bits are and they hold the anchor
    at the same place.  What neighbouring strings have in common is counted first:
    where that occurs once, none of them is repeated.
    """
    near = _repeated_strings(contexts, length, STEP).groupBy("context").agg(F.collect_set("left").alias("near"))
    return _repeated_strings(contexts.join(near, "context"), length, 1).groupBy("context").agg(
        F.max("left").alias("left"), (F.lit(length) - F.min("left")).alias("right"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, anchor: int = ANCHOR,
                   many: int = MANY) -> DataFrame:
    """``doc_id, first, last``: bytes of ``texts`` (``doc_id, text``) that lie
    in a string of ``length`` bytes which occurs more than once.  The spans of
    a document may overlap."""
    folder = run_dir(texts.sparkSession, "repeats")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, data, offsets in text_slices(batch.column(1)):
                at, value = anchors(data, offsets, length, anchor)
                row = np.searchsorted(offsets, at, side="right") - 1
                left = np.minimum(at - offsets[row], length - anchor)
                right = np.minimum(offsets[row + 1] - at, length)
                text = data.tobytes()
                context = [blake2b(text[p - x:p + y], digest_size=16, salt=bytes([x])).digest()
                           for p, x, y in zip(at.tolist(), left.tolist(), right.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:last][row]), pa.array((at - offsets[row]).astype(np.int32)),
                     pa.array(value.view(np.int64)), pa.array(context, pa.binary()),
                     pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32))],
                    ["doc_id", "at", "anchor", "context", "left", "right"])

    found = texts.mapInArrow(find, "doc_id LONG, at INT, anchor LONG, context BINARY, left INT, right INT")
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    hits = store(found.join(shared, "anchor"), folder, "hits")
    # Equal surroundings are compared as one, which stands where the first was met.
    contexts = store(hits.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("doc_id", "at", "left", "right")]),
        folder, "contexts")
    several = contexts.groupBy("anchor").count().where("count > 1").select(
        "anchor", (F.col("count") > many).alias("busy"))
    copied = (contexts.where((F.col("copies") > 1) & (F.col("left") + F.col("right") >= length))
              .select("context", "left", "right"))
    different = store(_with_bytes(contexts.join(several, "anchor"), texts, length, anchor), folder, "different")
    suffixes = (different.where("NOT busy").select("anchor", "after", "before", "copies", "context")
                .repartition("anchor").sortWithinPartitions("anchor", "after"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []

        def done() -> pa.RecordBatch:
            _, after, before, copies, context = zip(*group)
            left, right = maximal_repeats(after, before, copies, length)
            keep = [(c, x, y) for c, x, y in zip(context, left, right) if x + y >= length]
            columns = list(zip(*keep)) or [[]] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(columns, (pa.binary(), pa.int32(), pa.int32()))],
                ["context", "left", "right"])

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if group and group[0][0] != row[0]:
                    yield done()
                    group = []
                group.append(row)
        if group:
            yield done()

    repeats = (suffixes.mapInArrow(scan, "context BINARY, left INT, right INT")
               .union(counted_repeats(different.where("busy"), length)).union(copied)
               .groupBy("context").agg(F.max("left").alias("left"), F.max("right").alias("right")))
    return hits.select("doc_id", "at", "context").join(repeats, "context").select(
        "doc_id", (F.col("at") - F.col("left")).alias("first"),
        (F.col("at") + F.col("right")).alias("last"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut out all bytes that :func:`repeated_spans` finds.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (the other bytes) for
    every document.  Every occurrence of a repeat goes, the first one too.
    Ids should be distinct; a null text counts as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spans = store(repeated_spans(texts, length).groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "last")).alias("spans")),
        run_dir(docs.sparkSession, "repeats"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = text.as_py().encode()
                edge = np.zeros(len(data) + 1, np.int64)
                for span in spans or ():
                    edge[span["first"]] += 1
                    edge[span["last"]] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), len(data) - len(kept), runs, kept))
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(v, k) for v, k in zip(columns, kinds)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id LONG, n_bytes LONG, n_removed LONG, n_spans LONG, kept BINARY")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes:
    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    return (remove_repeats(read_documents(spark, data_dir))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
