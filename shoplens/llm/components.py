"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join; the links stay distributed and are written to
the shared folder after each round.  The work ends when every component is a star around
its least node, which takes a number of rounds that grows with the logarithm of the longest
chain.  The grouped minima are broadcast only while there are few links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored

BROADCAST_LINKS = 200_000


def _shape(links: DataFrame) -> tuple[int, int]:
    """The number of links, and of nodes that keep them from being stars."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return tuple(nodes.agg(F.coalesce(F.sum("up"), F.lit(0)), F.count_if(F.col("up") + F.col("down") * F.signum("up") > 1)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of the links ``a, b`` but the roots; the root is the component's least node."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        n_links, unfinished = _shape(links)
        if not unfinished:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        sent = F.broadcast if n_links <= BROADCAST_LINKS else (lambda df: df)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(sent(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(large.join(sent(least), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                       .where("a <> b").distinct(), "links")
