"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekpi.llm.texts import staged


def _to_least(links: DataFrame) -> DataFrame:
    """Each node with the least of its neighbours and itself; partial minima keep hubs out of one task."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_to_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them (a > b in every link)."""
    least = _to_least(links)
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """From links (a, b) to one row (a, root) per node that is not itself its component's least node.

    Each pass is written to the shared folder; the number of passes grows with the logarithm of the
    longest chain of links. Links of a node to itself and repeated links do no harm; no links, no rows.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if mark == seen or not mark.n:
            return links.select("a", F.col("b").alias("root"))
        seen = mark
        links = staged(_small_star(_large_star(links)), "links")
