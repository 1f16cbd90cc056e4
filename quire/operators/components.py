"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import stored


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least of its neighbourhood; links may repeat.

    The least is found by a partial aggregate and stored before the join, which may then split a node with many links.
    """
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    moved = links.join(least, "a").filter("b > a" if larger else "b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved if larger else moved.unionByName(least.select("a", F.col("least").alias("b")))).filter("a > b")


def components(links: DataFrame) -> DataFrame:
    """node and component (its least node) of every node in ``links``, whose columns are two longs.

    Alternating star operations hang every node under ever smaller ones, until each hangs under its component's least;
    the number of rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct())
    state = None
    while True:
        links = stored(_to_least(stored(_to_least(links, True)), False).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
