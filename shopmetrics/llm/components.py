"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to, as (``node``, ``root``).

    ``edges`` has columns ``a`` and ``b`` of one sortable type. Roots themselves
    are not listed. Every round points the neighbours of each node to the
    smallest of them, first the larger neighbours, then the smaller ones, until
    each component is a star; the number of rounds grows with the logarithm of
    the longest path. No round gathers a node's neighbours in one place.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    known = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        known = state
