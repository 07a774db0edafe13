"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(edges: DataFrame) -> DataFrame:
    """For each ``node`` of the edges (``a``, ``b``), the smallest node that it is connected to (``component``).

    Each round hangs every node's larger neighbours on its smallest one, then every node's smaller neighbours; about as many
    rounds as the logarithm of the longest path leave a star for each component.  The smallest component members
    do not get a row.  Both steps take minima first, so a node with very many edges is no burden for one task.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        down = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
                .where("a != b").distinct())
        least = down.groupBy("a").agg(F.min("b").alias("to"))
        down = (down.join(least, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
                .union(least.select("a", F.col("to").alias("b"))).distinct())
        now = stored(down, "edges")
