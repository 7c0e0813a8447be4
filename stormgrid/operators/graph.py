"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them; ``a > b`` holds in every link."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b > least").select("b", "least")
    return least.union(others).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every node but the smallest of each.

    ``links`` has two columns of node numbers.  Every round shortens the paths, so their number grows
    with the logarithm of the longest path.  Links of a node with itself or null are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    links = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return links.toDF("id", "component")
        state = now
        links = cut_lineage(_small_star(_large_star(links)), "links")
