"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.tables import written


def _smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with the smallest ``b`` of each ``a`` as ``least``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are tied to the smallest node around it. Both keep the graph
    connected as it is, and they end with a star for each component after few rounds.
    """
    edges = written(_down(links.select("a", "b")), "links")
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        smaller = _smallest(_down(larger))
        tied = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smaller.select("a", F.col("least").alias("b"))
        )
        edges = written(_down(tied), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
