"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.session import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach by links.

    ``links`` has columns ``a`` and ``b`` of one type that can be compared, in
    either order.  Returns ``node`` and ``component``, one row per node that can
    reach a smaller one; all others are absent.  Alternates two steps until
    nothing changes: every node hands its smallest neighbour to its larger ones,
    then to its smaller ones.  The number of rounds grows with the logarithm of
    the longest path.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        pair = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        edges = written(smaller.select(pair.alias("e")).select("e.a", "e.b").where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
