"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.common import checkpointed

#: Links that one task works on; a small graph in hundreds of partitions would be mostly tiny files.
LINKS_PER_TASK = 100_000


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of the links (a, b).

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the smallest it knows. Each step is a grouped minimum joined back to the
    links, so a node with very many links is no single task's work, and the number of steps grows
    with the logarithm of the longest path.
    """
    def linked_to_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return pairs.join(least, "a").coalesce(tasks)

    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks = 1 + edges.count() // LINKS_PER_TASK
    edges = edges.coalesce(tasks)
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().coalesce(tasks)
        small = linked_to_least(large)
        edges = checkpointed(small.select("a", F.col("least").alias("b"))
                             .union(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct().coalesce(tasks))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b")).distinct()
