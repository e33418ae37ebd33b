"""Near duplicates among embeddings by NN-descent.

Vectors are dealt into cells: by label, and for labels that do not fit into one
cell by the sides of random hyperplanes on which they lie, several times over
with other hyperplanes, so that close vectors meet in at least one.  In a cell a
graph of nearest neighbours is refined by looking at the neighbours of
neighbours.  A list whose last entry still is a link is saturated, so it is
enlarged until it is not.  Every cell audits its recall on a few rows against
all others and goes on with longer lists if links are missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from callstream.llm.graph import components, store
from callstream.session import run_dir

#: Cosine from which two vectors link.
LINK = 0.98
#: Vectors of a cell, about.
CELL = 8192
#: Times that a label of several cells is dealt out.
DEALS = 6
#: Length of the neighbour lists at first.
NEIGHBOURS = 12
#: Share of the links of the audited rows that must be found.
RECALL = 0.99


def _best(x: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` most similar distinct vectors of each row of candidates."""
    n = len(x)
    near, score = np.empty((n, k), np.int64), np.empty((n, k))
    step = max(1, 4_000_000 // (lists.shape[1] * x.shape[1]))
    for first in range(0, n, step):
        some = np.sort(lists[first:first + step], axis=1)
        own = np.arange(first, first + len(some))[:, None]
        value = np.einsum("nd,nkd->nk", x[first:first + step], x[some])
        value[:, 1:][some[:, 1:] == some[:, :-1]] = -2
        value[some == own] = -2
        top = np.argpartition(-value, k - 1, axis=1)[:, :k]
        near[first:first + step] = np.take_along_axis(some, top, 1)
        score[first:first + step] = np.take_along_axis(value, top, 1)
    return near, score


def descend(x: np.ndarray, k: int, rng: np.random.Generator,
            rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists of unit vectors and their cosines by NN-descent.

    The first lists are neighbours in the order of random projections.  Each
    round adds, for every vector, the lists of its neighbours and of some
    vectors that have it in theirs, until few lists change.
    """
    n = len(x)
    start = []
    for _ in range(k):
        order = np.argsort(x @ rng.standard_normal(x.shape[1]), kind="stable")
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        start += [order[(place + 1) % n], order[(place - 1) % n]]
    near, score = _best(x, np.stack(start, 1), k)
    for _ in range(rounds):
        back = np.repeat(np.arange(n)[:, None], k, 1)
        shuffled = rng.permutation(n * k)
        back[near.ravel()[shuffled], rng.integers(0, k, n * k)] = shuffled // k
        around = np.concatenate([near, back], 1)
        picked = around[:, rng.permutation(2 * k)[:k]]
        wider = np.concatenate([around, near[picked].reshape(n, -1)], 1)
        before = score.sum()
        near, score = _best(x, wider, k)
        if score.sum() - before < 1e-4 * n * k:
            break
    return near, score


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` with one root, the smallest, for all that the links ``a, b`` connect."""
    while (root[a] != root[b]).any():
        to = np.arange(len(root))
        low = np.minimum(root[a], root[b])
        np.minimum.at(to, root[a], low)
        np.minimum.at(to, root[b], low)
        while (to[to] != to).any():
            to = to[to]
        root = to[root]
    return root


def cell_links(x: np.ndarray, copies: np.ndarray, met: np.ndarray, link: float = LINK,
               k: int = NEIGHBOURS, recall: float = RECALL) -> tuple[np.ndarray, np.ndarray]:
    """Links of the unit vectors of a cell: how many each has, and its root, the
    first vector that it reaches.

    A link counts as often as the other vector has ``copies``, and not at all
    if the rows of ``met`` agree in a column: that pair is counted in another
    cell.  Rows with very many links are never listed, only counted.
    """
    n = len(x)
    rng = np.random.default_rng(5)
    audit = rng.permutation(n)[:200]
    truth = x[audit] @ x.T >= link
    truth[np.arange(len(audit)), audit] = False
    while True:
        if 4 * k >= n:  # lists as long as the cell
            near, score = np.zeros((n, 0), np.int64), np.zeros((n, 0))
            full = np.ones(n, bool)
        else:
            near, score = descend(x, k, rng)
            full = score.min(axis=1) >= link
        heads, place = np.nonzero((score >= link) & ~full[:, None])
        tails = near[heads, place]
        heads, tails = heads[~full[tails]], tails[~full[tails]]
        both = np.unique(np.concatenate([heads * n + tails, tails * n + heads]))
        heads, tails = both // n, both % n
        # Saturated rows are compared with all others below, so they miss nothing.
        sure = truth[full[audit]].sum() + truth[~full[audit]][:, full].sum()
        if sure + np.bincount(heads, minlength=n)[audit].sum() >= recall * truth.sum():
            break
        k *= 2
    root = _merge(np.arange(n), heads, tails)
    fresh = ~(met[heads] == met[tails]).any(axis=1)
    count = np.bincount(heads[fresh], copies[tails[fresh]], n).astype(float)
    saturated = np.flatnonzero(full)
    for first in range(0, len(saturated), 500):
        rows = saturated[first:first + 500]
        close = x[rows] @ x.T >= link
        close[np.arange(len(rows)), rows] = True
        for others in close:
            reached = root[others]
            if (reached != reached[0]).any():
                to = np.arange(n)
                to[reached] = reached.min()
                root = to[root]
        close[np.arange(len(rows)), rows] = False
        for column in met.T:
            close &= column[rows][:, None] != column
        close = close.astype(float)
        count[rows] += close @ copies
        count += np.where(full, 0, copies[rows] @ close)
    return count.astype(np.int64), root


def link_vectors(vectors: DataFrame, link: float = LINK, cell: int = CELL,
                 deals: int = DEALS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``
    (``vec_id, embedding, label``).

    Only vectors with equal, non-null labels are compared.  A vector that is
    null, zero or has a null or non-finite component links with nothing.
    Copies of a vector are compared as one, which counts as many.  Vectors of
    different length never link.  An id with several vectors is one node with
    the links of all of them, and each of its rows returns that node.
    """
    folder = run_dir(vectors.sparkSession, "vectors")
    usable = vectors.where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL "
        "AND forall(embedding, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('inf')) "
        "AND exists(embedding, v -> v <> 0)").select(
            "vec_id", F.struct("label", F.size("embedding").alias("length")).alias("label"), "embedding")
    members = store(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), folder, "members")
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    cuts = F.greatest(F.lit(0), F.ceil(F.log2(F.col("size") / cell))).cast("int")
    names = ["first_id", "copies", "label", "embedding"]

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for v, cuts in zip(*[batch.column(c).to_pylist() for c in ("embedding", "cuts")]):
                found.append([])
                for deal in range(deals if cuts else 1):
                    planes = np.random.default_rng(deal).standard_normal((cuts, len(v)))
                    found[-1].append(sum(1 << b for b, up in enumerate(planes @ np.array(v) > 0) if up))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(found, pa.list_(pa.int64()))],
                [*names, "sides"])

    cells = (members.join(sizes, "label").withColumn("cuts", cuts).select(*names, "cuts")
             .mapInArrow(sides, members.select(*names).schema.add("sides", ArrayType(LongType())))
             .select("*", F.posexplode("sides").alias("deal", "side")))
    # A cell that hyperplanes cannot divide, as of near copies, is cut into blocks,
    # and every two blocks are compared.
    key = ["label", "deal", "side"]
    blocks = cells.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / (2 * cell)).alias("blocks"))
    placed = (cells.join(blocks, key)
              .withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other"))
              .withColumn("high", F.greatest("block", "other"))
              # A pair counts in the first deal that brings it together, and there
              # two vectors of one block count where that block is alone.
              .withColumn("met", F.concat(
                  F.expr("slice(sides, 1, deal)"),
                  F.when(F.col("low") < F.col("high"), F.array("block"))
                  .otherwise(F.array().cast("array<bigint>")))))

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("first_id")
        ids = table.column("first_id").to_numpy()
        x = np.array(table.column("embedding").to_pylist(), float)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
        met = np.array(table.column("met").to_pylist(), np.int64).reshape(len(x), -1)
        count, root = cell_links(x, table.column("copies").to_numpy().astype(float), met, link)
        some = (count > 0) | (root != np.arange(len(x)))
        return pa.table({"first_id": ids[some], "count": count[some], "root": ids[root][some]})

    found = store(placed.select("first_id", "copies", "embedding", "met", *key, "low", "high")
                  .groupBy(*key, "low", "high")
                  .applyInArrow(links, "first_id LONG, count LONG, root LONG"), folder, "links")
    counts = found.groupBy("first_id").agg(F.sum("count").alias("count"))
    groups = components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b"))
                        .where("a <> b")).withColumnRenamed("id", "first_id")
    nodes = members.groupBy("first_id").agg(F.sum(F.col("copies") - 1).alias("others"))
    linked = (nodes.join(counts, "first_id", "left")
              .join(groups, "first_id", "left")
              .select("first_id", (F.col("others") + F.coalesce("count", F.lit(0))).alias("n_links"),
                      "component"))
    copied = members.where("copies > 1").select("label.label", "embedding", "first_id")
    return (vectors.join(copied, ["label", "embedding"], "left")
            .select("vec_id", F.expr("if(vec_id IS NULL, NULL, coalesce(first_id, vec_id))").alias("first_id"))
            .join(linked, "first_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "first_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings of equal label."""
    return link_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
