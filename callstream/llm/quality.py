"""Quality classifier: Bradley-Terry ranking of documents by surface features.

Training compares pairs of documents, one labelled good and one labelled bad;
every labelled document is in some of them.
The chance that the good one wins is the logistic function of the difference
of their scores, and a score is linear in the features, so the model is a
logistic regression on feature differences.  A document is then rejected when
its score lies below a quantile of the training scores: the share of bad
documents among the labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm.graph import store
from callstream.llm.text import (
    fold,
    positive_odds,
    read_documents,
    text_slices,
    words,
)
from callstream.session import run_dir

#: Documents of the commoner label in a group, about.
GROUP = 4096
#: Preference pairs, at least; each document of the commoner label is in two or more.
PAIRS = 60_000
#: Score from which a document counts as good.
ACCEPT = 0.3

_KINDS = 11


def _byte_kinds() -> np.ndarray:
    """Kind of each byte: lower, upper, digit, space, line end, full stop,
    comma, mark inside words, other ASCII mark, part of a non-ASCII character,
    control."""
    kinds = np.full(256, 8)
    kinds[:32] = 10
    kinds[127] = 10
    kinds[128:] = 9
    for code, which in ((0, range(97, 123)), (1, range(65, 91)), (2, range(48, 58)),
                        (3, (32, 9)), (4, (10, 13)), (5, b".?"), (6, b",;:"), (7, b"'-\"()")):
        kinds[list(which)] = code
    return kinds


_KIND = _byte_kinds().astype(np.int64)
N_FEATURES = _KINDS * _KINDS + 4


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text: the shares of the pairs of neighbouring
    byte kinds (as square roots, which evens out their spread), the shares of
    words that repeat the word before and the one two before, the mean word
    length and the logarithm of the length.  An empty text gives zeros."""
    out = np.zeros((len(texts), N_FEATURES))
    for first, last, data, offsets in text_slices(texts):
        if not len(data):
            continue
        rows = last - first
        kind = _KIND[data]
        row = np.repeat(np.arange(rows), np.diff(offsets))
        code = (row[:-1] * _KINDS + kind[:-1]) * _KINDS + kind[1:]
        pairs = np.bincount(code[row[:-1] == row[1:]], minlength=rows * _KINDS**2)
        size = np.maximum(np.diff(offsets), 1)[:, None]
        out[first:last, :_KINDS**2] = np.sqrt(pairs.reshape(rows, -1) / size)
        starts, ends, owner, hashed = words(data, offsets)
        count = np.maximum(np.bincount(owner, minlength=rows), 1)
        for k in (1, 2):
            same = (hashed[k:] == hashed[:-k]) & (owner[k:] == owner[:-k])
            out[first:last, -5 + k] = np.bincount(owner[k:][same], minlength=rows) / count
        out[first:last, -2] = np.bincount(owner, ends - starts, minlength=rows) / count / 10
        out[first:last, -1] = np.log1p(np.diff(offsets)) / 10
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    """Feature rows from their bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, N_FEATURES).astype(float)


def _summed(df: DataFrame, parts: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum of ``parts`` over the batches of ``df``; each task sends one array."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = parts(batch) if total is None else total + parts(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    found = df.mapInArrow(rows, "total BINARY").collect()
    return sum(np.frombuffer(r.total) for r in found) if found else None


def labelled_features(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """``doc_id, x, good`` of every labelled document, ``x`` as bytes.

    A repeated id in ``labels`` counts once, with its largest label.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([row.tobytes() for row in x], pa.binary())],
                ["doc_id", "x"])

    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg((F.max(label) > 0).alias("good")))
    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(rows, texts.select("doc_id").schema.add("x", "binary")).join(known, "doc_id")


def comparison_groups(found: DataFrame, good: int, bad: int, size: int = GROUP) -> DataFrame:
    """Deal documents (``doc_id, x, good``) into groups with both labels: ``good, bad``,
    the features of each as bytes.

    A document of the commoner label is in one group.  If the other label is rare, its
    documents are in several, so that no group lacks them.
    """
    groups = -(-max(good, bad) // size)
    copies = min(groups, -(-groups * size // (4 * min(good, bad))))
    times = F.when(F.col("good") == (good < bad), copies).otherwise(1)
    dealt = found.select("x", "good", F.xxhash64("doc_id").alias("hash"),
                         F.explode(F.sequence(F.lit(0), times - 1)).alias("copy"))
    dealt = dealt.withColumn("group", F.pmod(F.pmod("hash", F.lit(groups)) + F.col("copy"), F.lit(groups)))

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by([("hash", "ascending"), ("x", "ascending")])
        which = table.column("good")
        both = [b"".join(table.filter(keep).column("x").to_pylist())
                for keep in (which, pa.compute.invert(which))]
        return pa.table({"good": pa.array([both[0]], pa.binary()), "bad": pa.array([both[1]], pa.binary())})

    return dealt.groupBy("group").applyInArrow(gather, "good BINARY, bad BINARY")


def _newton_parts(w: np.ndarray, spread: np.ndarray, turns: int) -> Callable:
    """Number of pairs, gradient and curvature of the logistic loss over groups.

    Pairs are formed ``turns`` times, each time with other partners."""

    def parts(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(1 + len(w) + len(w) ** 2)
        for good, bad in zip(batch.column("good"), batch.column("bad")):
            a, b = (_matrix(pa.array([v.as_py()], pa.binary())) / spread for v in (good, bad))
            if not len(a) or not len(b):
                continue
            at = np.arange(max(len(a), len(b)))
            for turn in range(min(turns, len(a), len(b))):
                one, other = (at, at + turn) if len(a) >= len(b) else (at + turn, at)
                gap = a[one % len(a)] - b[other % len(b)]
                p = positive_odds(gap @ w)
                total[0] += len(gap)
                total[1:1 + len(w)] += gap.T @ (p - 1)
                total[1 + len(w):] += ((gap * (p * (1 - p))[:, None]).T @ gap).ravel()
        return total

    return parts


def train(docs: DataFrame, labels: DataFrame, usable: Column, accept: float = ACCEPT,
          ridge: float = 1.0 / PAIRS) -> dict:
    """Fit the ranking on all labelled documents for which ``usable`` (a condition
    on ``doc_id``) holds.

    Returns ``weights`` and ``bias``; the logistic function of the weighted
    sum is ``accept`` at the quantile of the training scores that equals the
    share of bad documents.  Without both labels nothing can be compared, so
    every document gets the share of good ones as its score.
    """
    folder = run_dir(docs.sparkSession, "quality")
    found = store(labelled_features(docs.where(usable), labels.where(usable)), folder, "features")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x, good = _matrix(batch.column("x")), batch.column("good").to_numpy(zero_copy_only=False)
        return np.concatenate([[len(x), good.sum()], x.sum(axis=0), (x * x).sum(axis=0)])

    total = _summed(found, moments)
    n, good = (0, 0) if total is None else (int(total[0]), int(total[1]))
    if good in (0, n):
        share = 0.5 if not n else min(max(good / n, 0.01), 0.99)
        return {"weights": np.zeros(N_FEATURES), "bias": float(np.log(share / (1 - share)))}
    mean, square = total[2:].reshape(2, -1) / n
    spread = np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-3
    groups = store(comparison_groups(found, good, n - good), folder, "groups")
    turns = max(2, -(-PAIRS // max(good, n - good)))
    w = np.zeros(N_FEATURES)
    for _ in range(25):  # Newton steps of the penalised logistic loss
        sums = _summed(groups, _newton_parts(w, spread, turns))
        penalty = ridge * sums[0]
        curvature = sums[1 + len(w):].reshape(len(w), -1) + penalty * np.eye(len(w))
        step = np.linalg.solve(curvature, sums[1:1 + len(w)] + penalty * w)
        w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    weights = w / spread

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_matrix(batch.column("x")) @ weights)], ["score"])

    # The cut lies between the two scores next to the quantile, over all documents.
    bad = n - good
    low, high = found.select("x").mapInArrow(rank, "score DOUBLE").agg(F.percentile_approx(
        "score", [(bad - 0.5) / n, (bad + 0.5) / n], 1_000_000)).first()[0]
    cut = low + (high - low) * good / n
    return {"weights": weights, "bias": float(np.log(accept / (1 - accept)) - cut)}


def _scorer(model: dict, text: Callable[[pa.RecordBatch], pa.Array], keep: list[str], out: str):
    """Function from Arrow batches to their columns ``keep`` and the score of ``text``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = positive_odds(features(text(batch)) @ model["weights"] + model["bias"])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(value)],
                                             [*keep, out])

    return rows


def score(docs: DataFrame, model: dict, keep: list[str], out: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the score of ``text``, 0 to 1.

    A null text is scored as an empty one.
    """
    kept = docs.select(*keep, F.col("text").alias("_text"))
    return kept.mapInArrow(_scorer(model, lambda batch: batch.column("_text"), keep, out),
                           kept.select(*keep).schema.add(out, "double"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the documents (fold 0 of 5 by id) is held out of training.
    ``predicted`` is 1 from a score of 0.3.  Empty and null texts are scored
    like any other.
    """
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = train(docs, labels, fold("doc_id", 5) != 0)
    held = docs.select("doc_id", "text", F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
                       .alias("held_out"))
    return (score(held, model, ["doc_id", "held_out"])
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns.

    The model is fitted on the labelled documents outside the held-out fold.
    """
    model = train(docs, labels, fold("doc_id", 5) != 0)
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    scored = whole.mapInArrow(
        _scorer(model, lambda batch: batch.column("doc").field("text"), ["doc"], "score"),
        whole.select("*").schema.add("score", "double"))
    return scored.where(F.col("score") >= ACCEPT).select("doc.*")
