"""k-means over embeddings in exact integers, as Spark expressions.

Distances to all centroids are computed with ``zip_with`` and ``aggregate``
against literal arrays, the smallest pair of distance and number is the cluster,
and sums of the components by cluster give the next centroids.  Only the
centroids pass through the driver: a few numbers for each, however many vectors
there are.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm.graph import store
from callstream.session import run_dir

#: Clusters, rounds that move the centroids, components of a vector, and steps
#: that a component of 1 is divided into.
CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
STEPS = 256
#: Components from here on count as infinite, as their squares don't fit into 64 bits.
HUGE = 1 << 19


def nearest(x: str, centroids: list[list[int]]) -> Column:
    """``distance, cluster`` of the centroid nearest to the integer array ``x``:
    squared distance and number; of equally near ones the first."""
    literal = ", ".join(f"array({', '.join(f'{v}L' for v in c)})" for c in centroids)

    def distance(centroid: Column) -> Column:
        squares = F.zip_with(x, centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, d: total + d)

    return F.array_min(F.transform(F.expr(f"array({literal})"), lambda c, number: F.struct(
        distance(c).alias("distance"), number.alias("cluster"))))


def cluster_vectors(vectors: DataFrame, seed: int = 2, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, components: int = COMPONENTS,
                    steps: int = STEPS) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` of ``vectors`` (``vec_id, embedding``), and
    the centroids.

    A component ``v`` becomes ``floor(steps * v)``.  Vectors with another number
    of components, a null or a non-finite one are left out.  The first centroids
    are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; with fewer
    vectors than ``clusters`` each starts its own.  A centroid moves to the
    rounded-down mean of its vectors; an empty one stays.
    """
    folder = run_dir(vectors.sparkSession, "clusters")
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < HUGE))
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * steps))
    kept = store(vectors.where((F.size("embedding") == components) & usable)
                 .select("vec_id", x.alias("x")), folder, "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [r.x for r in kept.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()]
    if not centroids:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        sums = (kept.groupBy(nearest("x", centroids)["cluster"].alias("cluster"))
                .agg(F.count(F.lit(1)), *[F.sum(F.expr(f"x[{k}]")) for k in range(components)]))
        for cluster, count, *totals in sums.collect():  # one row for each cluster
            centroids[cluster] = [total // count for total in totals]
    near = kept.select("vec_id", nearest("x", centroids).alias("near"))
    return near.select("vec_id", F.col("near.cluster"), F.col("near.distance")), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable vector of ``embeddings``.

    With the distance to its centroid, the sum of distances in its cluster and
    over all vectors (null if it exceeds 64 bits), and the SHA-256 of the
    centroid's comma-joined components.
    """
    found, centroids = cluster_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    found = store(found, run_dir(spark, "clusters"), "found")
    digests = [(number, sha256(",".join(map(str, c)).encode()).hexdigest())
               for number, c in enumerate(centroids)]
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = found.agg(F.try_sum("distance").alias("inertia"))
    known = (spark.createDataFrame(digests, "cluster INT, centroid_sha256 STRING")
             .join(inertia, "cluster").join(total))  # a row for each cluster, by one row
    return found.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
