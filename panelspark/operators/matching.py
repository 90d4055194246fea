"""Exact nearest-neighbour matching on one score, without a cross join.

Every left row (a treated unit) gets the right row (a control) whose value
is closest; equal distances go to the smaller right key.  Values of both
sides are split into quantile ranges.  Inside a range, the nearest right row
below and above each left row come from window functions over that range
only; a left row with no right row below (or above) in its range takes the
largest (smallest) right value of the nearest earlier (later) range, from a
table with one row per range.  No task holds more than one range, and the
result is exact.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_neighbor(left: DataFrame, right: DataFrame, key: str, value: str, buckets: int = 256) -> DataFrame:
    """Rows (left key, left value, match key, match value, distance) for
    each left row; ``key`` and ``value`` name the columns on both sides."""
    both = (left.select(F.col(key).alias("_k"), F.col(value).cast("double").alias("_v"), F.lit(0).alias("_side"))
            .unionByName(right.select(F.col(key).alias("_k"), F.col(value).cast("double").alias("_v"),
                                      F.lit(1).alias("_side")))
            .where(F.col("_v").isNotNull()))
    disc = QuantileDiscretizer(numBuckets=max(2, buckets), inputCol="_v", outputCol="_b", relativeError=0.001,
                               handleInvalid="keep")
    both = disc.fit(both).transform(both).withColumn("_b", F.col("_b").cast("int"))

    r_struct = F.when(F.col("_side") == 1, F.struct(F.col("_v").alias("v"), F.col("_k").alias("k")))
    w_prev = (Window.partitionBy("_b").orderBy(F.col("_v"), F.col("_side").desc(), F.col("_k").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    w_next = (Window.partitionBy("_b").orderBy(F.col("_v"), F.col("_side"), F.col("_k"))
              .rowsBetween(1, Window.unboundedFollowing))
    rows = both.withColumn("_prev", F.last(r_struct, ignorenulls=True).over(w_prev)).withColumn(
        "_next", F.first(r_struct, ignorenulls=True).over(w_next))

    rights = both.where(F.col("_side") == 1)
    per_bucket = rights.groupBy("_b").agg(
        # Largest value, smallest key among ties; smallest value, smallest key.
        F.max(F.struct(F.col("_v").alias("v"), (-F.col("_k")).alias("nk"))).alias("_hi"),
        F.min(F.struct(F.col("_v").alias("v"), F.col("_k").alias("k"))).alias("_lo"))
    per_bucket = per_bucket.select(
        "_b", F.struct(F.col("_hi.v").alias("v"), (-F.col("_hi.nk")).alias("k")).alias("_hi"), "_lo")
    all_buckets = both.select("_b").distinct().join(per_bucket, "_b", "left")
    # One row per range: the window over all ranges is bounded by ``buckets``.
    w_before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    carry = all_buckets.select(
        "_b", F.last("_hi", ignorenulls=True).over(w_before).alias("_carry_prev"),
        F.first("_lo", ignorenulls=True).over(w_after).alias("_carry_next"))

    lefts = rows.where(F.col("_side") == 0).join(F.broadcast(carry), "_b")
    prev = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    nxt = F.coalesce(F.col("_next"), F.col("_carry_next"))
    lefts = lefts.select("_k", "_v", prev.alias("p"), nxt.alias("n"))
    d_prev = F.col("_v") - F.col("p.v")
    d_next = F.col("n.v") - F.col("_v")
    take_prev = (F.col("n").isNull() | (d_prev < d_next)
                 | ((d_prev == d_next) & (F.col("p.k") <= F.col("n.k")))) & F.col("p").isNotNull()
    best = F.when(take_prev, F.col("p")).otherwise(F.col("n"))
    return lefts.select(
        F.col("_k").alias(key), F.col("_v").alias(value),
        best["k"].alias("match_" + key), best["v"].alias("match_" + value),
        F.abs(best["v"] - F.col("_v")).alias("distance"))
