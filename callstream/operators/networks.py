"""How deep each node sits in a network of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstream.session import run_dir, store

#: After so many rounds the changes since the first one are added up.
MERGE_EVERY = 8


def core_numbers(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """``node, links, core`` for every node that ``pairs`` links to another one.

    Direction and repeated pairs don't count, and neither do nulls or a node's
    link to itself.  ``core`` is the largest k for which the node belongs to a
    group whose members each have k links inside it.

    Every node starts with its number of links and then takes, again and again,
    the largest k for which k of its neighbours stand at k or more.  Where
    nothing changes any more, these are the core numbers.  A node is looked at
    again only if a neighbour changed: how many neighbours stand at each value
    is kept, and a round adds the differences.  So all links are dealt once, and
    later rounds cost what still changes.  Dense networks settle within a few
    dozen rounds; a chain of n nodes takes n / 2.  Rounds are kept in the
    checkpoint folder, with nodes as numbers.
    """
    folder = run_dir(pairs.sparkSession, "cores")
    a, b = F.col(one), F.col(other)
    named = store(pairs.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                  .distinct(), folder, "pairs")
    names = store(named.select(F.explode(F.array("a", "b")).alias("name"))
                  .groupBy("name").agg(F.count(F.lit(1)).alias("links"))
                  .withColumn("id", F.monotonically_increasing_id()), folder, "names")
    one_end = names.select(F.col("name").alias("a"), F.struct("id", "links").alias("x"))
    other_end = names.select(F.col("name").alias("b"), F.struct("id", "links").alias("y"))
    ends = F.array(F.struct(F.col("x").alias("from"), F.col("y").alias("to")),
                   F.struct(F.col("y").alias("from"), F.col("x").alias("to")))
    # A neighbour counts as no more than ``most``, the links of the node that counts it.
    links = store(named.join(one_end, "a").join(other_end, "b").select(F.explode(ends).alias("link"))
                  .select(F.col("link.from.id").alias("near"), F.col("link.from.links").alias("core"),
                          F.col("link.to.id").alias("node"), F.col("link.to.links").alias("most")),
                  folder, "links")

    # ``cores`` holds every value that a node has had; the last one is the smallest.
    cores = names.select(F.col("id").alias("node"), F.col("links").alias("core"))
    counts = fresh = store(links.groupBy("node", F.least("core", "most").alias("core"))
                           .agg(F.count(F.lit(1)).alias("n")), folder, "counts-0")
    links = links.drop("core")
    down = Window.partitionBy("node").orderBy(F.desc("core"))
    number = 0
    while True:
        number += 1
        again = fresh.select("node").distinct()
        lower = (counts.join(again, "node", "left_semi").groupBy("node", "core").agg(F.sum("n").alias("n"))
                 .select("node", F.least("core", F.sum("n").over(down)).alias("k"))
                 .groupBy("node").agg(F.max("k").alias("k")))
        before = (cores.join(again, "node", "left_semi")
                  .groupBy("node").agg(F.min("core").alias("before")))
        moved = store(before.join(lower, "node").where("k < before")
                      .select("node", F.col("k").alias("core"), "before"), folder, f"cores-{number}")
        if moved.isEmpty():
            break
        steps = F.array(F.struct(F.least("before", "most").alias("core"), F.lit(-1).alias("n")),
                        F.struct("core", F.lit(1).alias("n")))
        felt = links.join(moved.withColumnRenamed("node", "near"), "near").where("core < most")
        fresh = store(felt.select("node", F.explode(steps).alias("step")).groupBy("node", "step.core")
                      .agg(F.sum("step.n").alias("n")), folder, f"counts-{number}")
        counts, cores = counts.union(fresh), cores.union(moved.select("node", "core"))
        if number % MERGE_EVERY == 0:
            counts = store(counts.groupBy("node", "core").agg(F.sum("n").alias("n")).where("n <> 0"),
                           folder, f"all-counts-{number}")
            cores = store(cores.groupBy("node").agg(F.min("core").alias("core")),
                          folder, f"all-cores-{number}")
    last = cores.groupBy("node").agg(F.min("core").alias("core"))
    return last.join(names, F.col("node") == F.col("id")).select(F.col("name").alias("node"), "links", "core")
