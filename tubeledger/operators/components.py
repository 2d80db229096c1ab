"""Connected components of a graph given as a table of links, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubeledger.sources.sinks import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``a`` or ``b``
    (numbers or texts).

    Each round, every node moves up to the parent of its smallest neighbour, and its other smaller
    neighbours are linked to that neighbour.  Paths halve each round, and no task needs all of a component.
    Each round's links are written, so a lost executor repeats one round at most.
    """
    def state(now: DataFrame) -> tuple:
        return tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).head())

    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "component_links")
    before = state(links)
    while True:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        others = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        above = least.select(F.col("a").alias("m"), F.col("m").alias("top"))
        moved = least.join(above, "m", "left").select("a", F.coalesce("top", "m").alias("b"))
        links = materialize(moved.unionByName(others).distinct(), "component_links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
