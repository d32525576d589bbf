"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankprep.runtime import written


def _nearest_smaller(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link to another.

    Links are redrawn in rounds until each component is a star around its smallest node: first every
    node hands its larger neighbours to its smallest one, then its smaller neighbours. The number of
    links never grows, and the rounds grow with the logarithm of the longest path. Each round is written
    to the shared work folder. Repeated and reversed links count once, links to oneself and links with
    a null do not count. Joins are merged whatever the sizes: links compress so well that a file which looks small
    enough to broadcast can hold more of them than the driver has memory for.
    """
    ends = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    stars = written(ends.filter(ends[2]).select("a", "b").distinct(), "links")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.filter("b > a").join(_nearest_smaller(both).hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = written(larger.distinct(), "links")
        smallest = _nearest_smaller(larger)
        smaller = larger.join(smallest.hint("merge"), "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = written(smaller.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct(), "links")
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
