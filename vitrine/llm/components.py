"""Connected components of a graph by alternating star contraction, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import stored

#: Parts in which the edges of one node meet its smallest neighbour.
SPREAD = 4


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours ``v`` of each node ``u`` that pass ``keep`` to the smallest of them and ``u``; links may repeat."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    parts = smallest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = edges.withColumn("part", F.pmod(F.hash("v"), F.lit(SPREAD)))
    moved = dealt.join(parts, ["u", "part"]).filter(keep).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))).filter("a <> b")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or only links to larger ones."""
    down, up = F.struct(F.lit(1).alias("down"), F.lit(0).alias("up")), F.struct(F.lit(0).alias("down"), F.lit(1).alias("up"))
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), down.alias("is")), F.struct(F.col("b").alias("node"), up.alias("is")))))
    nodes = ends.groupBy("node").agg(F.sum("is.down").alias("down"), F.max("is.up").alias("up"))
    return not nodes.agg(F.count_if((F.col("down") > 0) & (F.col("down") + F.col("up") > 1))).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of an edge list to the smallest node it is connected with.

    ``edges`` has two columns of one orderable type; direction, repeats, loops and nulls do not
    matter.  Returns ``node`` and ``component``, one row per node that has an edge to another
    node.  Each pass keeps the components and moves every node towards its smallest neighbour;
    the number of passes grows with the logarithm of the longest chain.  A node with very many
    neighbours is pre-aggregated before the shuffle and meets them in several parts.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))
    )
    links = stored(links.distinct(), "links")
    while not _are_stars(links):
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        large = _to_smallest(both, "v > u")
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        links = stored(_to_smallest(down, "v < u").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
