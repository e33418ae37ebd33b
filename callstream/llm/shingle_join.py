"""Exact Jaccard self-join of documents on sets of word shingles.

Two sets can only reach the threshold if they share one of their rarest
shingles (the prefix filter) and have similar sizes.  Documents that share such
a shingle form a tile of one size band, and are tested in three steps: by size and
by what stands after the shared shingle, by the bits in which hashed bitmaps of the
sets differ, which also bounds the overlap from above, and at last by intersecting
the sorted sets.

A tile is not expanded into all pairs.  Its members are first compared with its
first document; what that links needs no further comparison among itself, and
only members of different components are compared after that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm.graph import components, store
from callstream.llm.text import mix, read_documents, shingles, text_slices, words
from callstream.session import run_dir

#: Words of a shingle, and the least similarity in per cent.
WIDTH = 5
PERCENT = 80
#: Shingles that are ranked by how common they are, about.  Their choice changes
#: only which documents meet in a tile, never the result.
COMMON = 500_000
#: Bits of the smallest bitmap; larger sets get two to four bits a shingle.
BITS = 2048


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text.

    A text with fewer than ``width`` words is one shingle; without words the
    set is empty.
    """
    found: list[np.ndarray] = []
    for first, last, data, offsets in text_slices(texts):
        _, _, owner, hashed = words(data, offsets)
        runs = shingles(hashed, width)
        bounds = np.searchsorted(owner, np.arange(last - first + 1))
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= width:
                found.append(np.unique(runs[begin:end - width + 1]))
            elif end > begin:
                few = np.zeros(width, np.uint64)
                few[:end - begin] = hashed[begin:end]
                found.append(shingles(few, width))
            else:
                found.append(np.zeros(0, np.uint64))
    return found


def bitmap(values: np.ndarray) -> bytes:
    """Hashed bitmap of a set.  Its size is a power of two that grows with the
    set, so that the bitmaps of long documents do not fill up."""
    size = max(BITS, 1 << (2 * len(values)).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(values % np.uint64(size)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two bitmaps differ; a larger one is folded to the size of
    the other first.  Never more than the elements in only one of the sets."""
    size = min(len(a), len(b))
    x, y = (np.bitwise_or.reduce(np.frombuffer(v, np.uint64).reshape(-1, size // 8), axis=0)
            for v in (a, b))
    return int(np.bitwise_count(x ^ y).sum())


def common_shingles(docs: DataFrame, most: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several different documents hold, sorted, and in how many they
    were seen; about the ``most`` common ones.

    Each task counts over 2000 documents at a time and passes on what it met more
    than once, so a shingle of few documents may go unseen.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 2000) for b in batches for k in range(0, b.num_rows, 2000)):
            sets = {values.tobytes(): values for values in shingle_sets(batch.column(0))}
            value, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]),
                                     return_counts=True)
            often = count > 1
            yield pa.RecordBatch.from_arrays([pa.array(value[often].view(np.int64)),
                                              pa.array(count[often])], ["shingle", "n"])

    counts = store(docs.select("text").mapInArrow(rows, "shingle LONG, n LONG").groupBy("shingle")
                   .agg(F.sum("n").alias("n")), run_dir(docs.sparkSession, "shingle-counts"), "counts")
    # Few counts are large, so one row for each power of two tells where to cut.
    power = F.floor(F.log2("n"))
    least, total = 0, 0
    for r in counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        total += r["count"]
        if total > most:
            least = r["power"] + 1
            break
    top = counts.where(power >= least).toArrow()
    value = top["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(value)
    return value[order], top["n"].to_numpy()[order]


def profiles(docs: DataFrame, percent: int = PERCENT, most: int = COMMON) -> DataFrame:
    """What the join needs of each document: ``doc_id, n_shingles``, a
    fingerprint of the whole set, the rarest shingles and the bitmap."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, most))

    def rarest_first(values: np.ndarray) -> np.ndarray:
        known, counts = common.value
        if not len(known):
            return values
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        return values[np.argsort(np.where(known[at] == values, counts[at], 0), kind="stable")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, rarest, bitmaps, sizes = [], [], [], []
            for values in shingle_sets(batch.column(1)):
                size = len(values)
                sizes.append(size)
                mixed = mix(values)
                whole.append(int(mixed.sum(dtype=np.uint64).view(np.int64)) if size else 0)
                # One more than may be missing from a set that is similar enough.
                need = size - math.ceil(size * percent / 100) + 1 if size else 0
                rarest.append(rarest_first(values)[:need].view(np.int64))
                bitmaps.append(bitmap(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(whole, pa.int64()),
                 pa.array(rarest, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                ["doc_id", "n_shingles", "whole", "rarest", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id LONG, n_shingles LONG, whole LONG, rarest ARRAY<LONG>, bits BINARY")


def _can_link(size: str, after: str, other_size: str, other_after: str, percent: int) -> Column:
    """Whether two sets can be similar whose first common shingle is this one.

    All sets are in the same order, rarest first.  So what two sets share stands from
    their first common shingle on, and ``after`` counts those shingles of a set.  Every
    similar pair passes at its first common shingle, if not at others.
    """
    return F.least(after, other_after) * (100 + percent) >= (F.col(size) + F.col(other_size)) * percent


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of documents that reach the threshold."""
    side = sets.select("doc_id", "n_shingles", "bits")
    left, right = (side.select(*[F.col(c).alias(f"{c}_{x}") for c in side.columns]) for x in "ab")
    wide = (pairs.join(left, F.col("a") == F.col("doc_id_a"))
            .join(right, F.col("b") == F.col("doc_id_b")))

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([differing_bits(x.as_py(), y.as_py()) for x, y in
                               zip(batch.column("bits_a"), batch.column("bits_b"))], np.int64)
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            overlap = (total - differ) // 2
            keep = pa.array(100 * overlap >= percent * (total - overlap))
            yield batch.select(["a", "b"]).filter(keep)

    close = wide.select("a", "b", F.col("n_shingles_a").alias("n_a"),
                        F.col("n_shingles_b").alias("n_b"), "bits_a", "bits_b").mapInArrow(
        bounded, "a LONG, b LONG")
    close = store(close, run_dir(pairs.sparkSession, "shingle-pairs"), "close")

    needed = close.select(F.col("a").alias("doc_id")).union(close.select("b")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(needed, "doc_id", "left_semi")

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            # Texts take less room in a shuffle than the hashes of their shingles.
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                for x, y in zip(shingle_sets(part.column("x")), shingle_sets(part.column("y"))):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (close.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
            .mapInArrow(intersect, "a LONG, b LONG"))


def similar_groups(docs: DataFrame, percent: int = PERCENT, most: int = COMMON) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that is reachable over links, where two
    documents link when 100 * intersection >= ``percent`` * union.  Documents
    without words link with nothing.  Ids should be distinct; rows without an
    id are returned with a null component.
    """
    folder = run_dir(docs.sparkSession, "shingle-join")
    sets = store(profiles(docs, percent, most), folder, "sets")
    # Equal sets are one member of the join, under their smallest id.
    member = (sets.where("n_shingles > 0").groupBy("n_shingles", "whole")
              .agg(F.min("doc_id").alias("member")))
    first = sets.join(member.select(F.col("member").alias("doc_id")), "doc_id", "left_semi")
    band = F.floor(F.log(F.col("n_shingles")) / math.log(100 / percent)).alias("band")
    entries = first.select("doc_id", F.posexplode("rarest").alias("place", "shingle"))
    shared = entries.groupBy("shingle").count().where("count > 1").select("shingle")
    tiles = store(entries.join(shared, "shingle").join(
        first.select("doc_id", "n_shingles", band), "doc_id")
        .withColumn("after", F.col("n_shingles") - F.col("place")).drop("place"), folder, "tiles")

    heads = tiles.groupBy("shingle", "band").agg(
        F.min(F.struct("doc_id", "n_shingles", "after")).alias("head")).select(
        "shingle", "band", F.col("head.doc_id").alias("a"), F.col("head.n_shingles").alias("n_a"),
        F.col("head.after").alias("after_a"))
    starts = (tiles.join(heads, ["shingle", "band"]).where("a < doc_id")
              .where(_can_link("n_shingles", "after", "n_a", "after_a", percent))
              .select("a", F.col("doc_id").alias("b")).distinct())
    links = store(_similar(starts, first, docs, percent), folder, "links")
    known = components(links)

    # What is left to compare: members of a tile in different components.
    placed = tiles.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "shingle", "doc_id", "n_shingles", "after", "band",
        F.coalesce("component", "doc_id").alias("component"))
    mixed = (placed.groupBy("shingle").agg(F.min("component").alias("low"),
                                           F.max("component").alias("high"))
             .where("low < high").select("shingle"))
    placed = placed.join(mixed, "shingle")
    other = placed.select("shingle", *[F.col(c).alias(f"{c}_b") for c in placed.columns[1:]])
    rest = (placed.withColumn("band_b", F.explode(F.array(F.col("band"), F.col("band") + 1)))
            .join(other, ["shingle", "band_b"])
            .where((F.col("component") != F.col("component_b"))
                   & ((F.col("band") < F.col("band_b")) | (F.col("doc_id") < F.col("doc_id_b")))
                   & (F.least("n_shingles", "n_shingles_b") * 100
                      >= F.greatest("n_shingles", "n_shingles_b") * percent)
                   & _can_link("n_shingles", "after", "n_shingles_b", "after_b", percent))
            .select(F.least("doc_id", "doc_id_b").alias("a"),
                    F.greatest("doc_id", "doc_id_b").alias("b")).distinct()
            .join(starts, ["a", "b"], "left_anti"))
    more = _similar(rest, first, docs, percent)
    whole = store(links.union(more), folder, "all-links")
    final = components(whole).withColumnRenamed("id", "member")
    return (sets.select("doc_id", "n_shingles", "whole")
            .join(member, ["n_shingles", "whole"], "left").join(final, "member", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "member", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id``."""
    return similar_groups(read_documents(spark, data_dir))


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    gone = similar_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
