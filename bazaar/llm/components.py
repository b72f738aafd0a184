"""Connected components of a link table that may be larger than any machine.

Alternates two steps until nothing changes.  In the first, every node hands its
larger neighbours the smallest node it knows; in the second, every node hands
that to its smaller ones.  Links so turn into stars around each component's
smallest node, in a number of passes that grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import saved


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that ``links(a, b)`` joins to a smaller one.

    ``root`` is the smallest node of the component; the root itself has no row.
    Links may repeat, point either way or join a node to itself; links with a
    null end are ignored.  An empty table gives an empty table.
    """
    links = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        # The same number of links with the same checksum: every star is complete.
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if state["n"] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = saved(_small_star(_large_star(links)), "links")
