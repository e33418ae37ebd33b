"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.session import run_dir, store


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``): the smallest id
    that it reaches.

    Every round takes the smallest component among the neighbours and then
    the component of that component, so long chains shorten quickly.  Rounds
    are stored in the checkpoint folder.
    """
    folder = run_dir(links.sparkSession, "components")
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = store(both, folder, "links")
    known = store(both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.first("a"), F.min("b")).alias("component")), folder, "round-0")
    number = 0
    while True:
        number += 1
        near = (both.join(known, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = known.join(near, "id").select(
            "id", F.col("component").alias("before"),
            F.least("component", "near").alias("component"))
        target = known.select(F.col("id").alias("component"), F.col("component").alias("further"))
        moved = store(lower.join(target, "component", "left").select(
            "id", F.least("component", F.coalesce("further", "component")).alias("component"),
            "before"), folder, f"round-{number}")
        known = moved.select("id", "component")
        if moved.where("component < before").isEmpty():
            return known
