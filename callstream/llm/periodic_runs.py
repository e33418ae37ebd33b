"""Periodic runs of words: stretches that repeat one phrase over and over.

Suffixes of a text that share their first words form classes.  As in Kruskal's
algorithm, classes are united in the order of decreasing common prefix, and each
class keeps its positions sorted.  When two positions become neighbours in a
class and lie no further apart than their common prefix is long, the text repeats
itself from the first one on, with their distance as its smallest period.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least length of a run in words, and how often its period must fit into it.
LEAST = 6
TIMES = 4
#: Words of several texts that are looked at together, about.
SLICE_WORDS = 50_000

RUNS = "ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>"


def common_prefixes(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the suffix array of ``ids`` with their common prefix.

    Returns two positions and the length of the prefix, where that is at
    least ``least``.  Ranks are doubled in length until no two suffixes share
    one; a suffix that is alone in its rank is not sorted again.
    """
    n = len(ids)
    rank = np.zeros(n, np.int64)
    active, key, levels = np.arange(n), np.asarray(ids, np.int64), []
    while len(active):
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old = rank[active]
        opens = np.concatenate([[True], key[1:] != key[:-1]])
        before = np.concatenate([[True], old[1:] != old[:-1]])
        place = np.arange(len(active))
        # A rank is the place of the first suffix that has it among all suffixes.
        rank[active] = (old + np.maximum.accumulate(np.where(opens, place, 0))
                        - np.maximum.accumulate(np.where(before, place, 0)))
        levels.append(rank.astype(np.int32))
        alone = opens & np.concatenate([opens[1:], [True]])
        active = active[~alone]
        after = active + 2 ** (len(levels) - 1)
        key = rank[active] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    start = max(k for k in range(len(levels)) if 2 ** k <= least) if levels else 0
    some = levels[start][a] == levels[start][b] if levels else np.zeros(0, bool)
    a, b = a[some], b[some]
    shared = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x < n) & (y < n)
        same = inside & (levels[level][np.where(inside, x, 0)] == levels[level][np.where(inside, y, 0)])
        shared += same * 2 ** level
    long = shared >= least
    return a[long], b[long], shared[long]


def find_runs(ids: np.ndarray, least: int = LEAST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """All runs of ``ids`` as ``(start, length, period)``, sorted.

    A run has at least ``least`` words and ``times`` (2 or more) periods.
    """
    bound = min(max(least - d, (times - 1) * d) for d in range(1, max(least, 2)))
    a, b, shared = common_prefixes(ids, bound)
    order = np.argsort(-shared, kind="stable")
    runs = []
    group: dict[int, list[int]] = {}
    for size, i, j in zip(shared[order].tolist(), a[order].tolist(), b[order].tolist()):
        large, small = group.get(i) or [i], group.get(j) or [j]
        if len(large) < len(small):
            large, small = small, large
        if len(large) == 1:
            group[large[0]] = large
        before = -1
        for number, x in enumerate(small):
            k = bisect(large, x)
            pairs = []
            if k and large[k - 1] != before:
                pairs.append((large[k - 1], x))
            if k < len(large) and (number + 1 == len(small) or small[number + 1] > large[k]):
                pairs.append((x, large[k]))
            for p, q in pairs:
                period = q - p
                if (size + period >= least and size >= (times - 1) * period
                        and (p == 0 or ids[p - 1] != ids[q - 1])):  # else the run starts earlier
                    runs.append((p, size + period, period))
            large.insert(k, x)
            group[x] = large
            before = x
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, in slices of about ``SLICE_WORDS`` words."""
    some, size = [], 0
    for text in texts.cast(pa.large_binary()):
        some.append((text.as_py() or b"").split())  # at space and the controls 9 to 13
        size += len(some[-1])
        if size >= SLICE_WORDS:
            yield some
            some, size = [], 0
    yield some


def collapse_runs(docs: DataFrame, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` are all stretches of at least ``least`` words that hold their
    smallest period ``times`` times or more and can't be extended: ``start``
    (word number from 0), ``length`` and ``period`` in words, sorted.
    ``collapsed`` has the words joined by one space, without those that any run
    holds after its first period.  A null or empty text has no runs and an
    empty ``collapsed``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in _slices(batch.column("text")):
                ids: list[int] = []
                begins = [0]
                for words in texts:  # no two texts share a number, so no prefix spans two
                    numbers: dict[bytes, int] = {}
                    base = begins[-1]
                    ids += [base + numbers.setdefault(w, len(numbers)) for w in words]
                    begins.append(len(ids))
                found: list[list[dict]] = [[] for _ in texts]
                owner = 0
                for start, length, period in find_runs(np.array(ids, np.int64), least, times):
                    while begins[owner + 1] <= start:
                        owner += 1
                    found[owner].append({"start": start - begins[owner], "length": length,
                                         "period": period})
                for words, runs in zip(texts, found):
                    if runs:
                        keep = np.ones(len(words), bool)
                        for r in runs:
                            keep[r["start"] + r["period"]:r["start"] + r["length"]] = False
                        words[:] = [words[k] for k in np.flatnonzero(keep).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(found, runs_type),
                     pa.array([b" ".join(w) for w in texts], pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])
                first += len(texts)

    runs_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    kept = docs.select("doc_id", "text")
    schema = (kept.select("doc_id", F.lit(None).cast(RUNS).alias("runs"),
                          F.col("text").alias("collapsed")).schema)
    return kept.mapInArrow(rows, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Runs of every document as counts and digests.

    ``n_runs``; of the longest run (of equal ones the first, then the one with
    the smallest period) ``start, length, period`` and ``exponent_milli``, the
    number of periods times 1000; ``runs_sha256`` over a line
    ``start,length,period`` for each run; ``collapsed_sha256`` over the
    collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("longest.start")).alias("start"), F.col("longest.length"),
                    (-F.col("longest.period")).alias("period"),
                    F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
