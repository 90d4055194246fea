"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (all that are larger, or the node and those
    that are smaller) to the smallest node among them and the node."""
    near = links if not larger_only else links.union(links.select("b", "a"))
    near = near.toDF("node", "other")
    least = near.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    if larger_only:
        joined = near.where(F.col("other") > F.col("node")).join(least, "node")
        return joined.select(F.col("other").alias("a"), F.col("least").alias("b"))
    return (near.join(least, "node").where(F.col("other") != F.col("least"))
            .select(F.col("other").alias("a"), F.col("least").alias("b"))
            .union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))))


def connected_components(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for
    every linked node that is not itself the smallest.

    ``links`` has two node columns and may repeat links, in either direction.
    Each round points neighbourhoods at their smallest node and stores the
    links by ``keep``; their number never grows, and the rounds needed grow with
    the logarithm of the number of nodes.
    """
    a, b = links.columns
    links = keep(links.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        large = _point_to_smallest(links, larger_only=True).distinct()
        links = keep(_point_to_smallest(large, larger_only=False).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            return links.toDF("node", "component")
        before = state
