"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.blocks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until only stars are left: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones.
    The number of rounds grows with the logarithm of the longest path.  Minima
    are aggregated before the shuffle, so a node with a third of all links stays
    cheap.  Each round is written out, which cuts the lineage.
    """
    edges = _oriented(links)
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # every node also keeps its own link to the smallest neighbour, or a local minimum would drop out
        edges = stored(_oriented(larger.unionByName(least.select("a", F.col("m").alias("b")))), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(_oriented(smaller.unionByName(least.select("a", F.col("m").alias("b")))), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller; no loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones: then each component is a star around its smallest node."""
    ends = edges.select(F.explode(F.expr("array(struct(a AS node, 1 AS up, 0 AS down), struct(b AS node, 0 AS up, 1 AS down))")).alias("end")).select("end.*")
    tied = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0")
    return tied.isEmpty()
