"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.stored import stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or else smaller) neighbours to the smallest node it knows."""
    if larger:
        near = links.union(links.select("b", "a")).toDF("a", "b")
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (two long columns), by its smallest member.

    Alternates the large-star and small-star steps, which halve the depth of
    every component, until nothing changes. Each round is stored in the shared
    checkpoint folder. Smallest members themselves are left out.
    """
    now, state = links.toDF("a", "b").where("a <> b"), None
    while True:
        now = stored(_to_smallest(_to_smallest(now, larger=True), larger=False), "components")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.toDF("node", "component")
