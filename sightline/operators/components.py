"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node of ``links`` (a, b) but the roots.

    Each round hangs the neighbours of every node on the smallest of them, first the
    larger neighbours, then the smaller ones. The number of rounds grows with the
    logarithm of the number of nodes, also for long chains, and no step gathers the
    neighbours of a node.
    """
    ends = [F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")]
    edges = staged(links.select(*ends).filter("u <> v").distinct(), "edges")
    while True:
        # Done when every node either hangs on one other node or has nodes hanging on it.
        sides = edges.select(F.inline(F.array(*(F.struct(F.col(c).alias("node"), F.lit(c).alias("side")) for c in "uv"))))
        uses = sides.groupBy("node").agg(F.count_if(F.col("side") == "u").alias("above"), F.count("*").alias("all"))
        if uses.filter("above > 0 AND all > 1").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = F.inline(F.array(*(F.struct(F.col(c).alias("u"), F.col("m").alias("v")) for c in "uv")))
        edges = staged(large.join(least, "u").select(hung).filter("u <> v").distinct(), "edges")
