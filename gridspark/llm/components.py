"""Connected components of a link table, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then every node links its smaller neighbours and itself to the smallest.  The
    table ends as one star per component.  The number of rounds grows with the logarithm of the
    longest chain, and a node with very many links is split by the skew join like any hot key.
    Joins sort: broadcasts of every round would pile up in the driver.
    """
    stars = cut_lineage(_ordered(links.select("a", "b")))
    mark = None
    while mark != (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first())):
        mark = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _ordered(both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least.hint("merge"), "b").select("a", "b", "m")
        stars = cut_lineage(_ordered(small.select("a", "m").union(small.select("b", "m")).toDF("a", "b")))
    return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).union(stars.select("a", "a").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with a < b."""
    a, b = links.columns
    return links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
