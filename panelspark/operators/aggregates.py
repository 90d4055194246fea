"""Aggregations: panel means, frequencies, histograms and shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.scalar import exact_mean_rounded


def panel_mean(df: DataFrame, keys: Sequence[str], value: str, scale: int = 2,
               out: str | None = None) -> DataFrame:
    """Unweighted exact mean of ``value`` per key, rounded half away from
    zero; NULL when every value of the group is NULL."""
    return df.groupBy(*keys).agg(exact_mean_rounded(value, scale).alias(out or value))


def group_trends(df: DataFrame, keys: Sequence[str], value: str, out: str = "mean_value",
                 count: str = "n_rows") -> DataFrame:
    """Unrounded mean and row count per key (rows with NULL keys dropped)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.avg(value).alias(out), F.count(F.lit(1)).alias(count))


def value_counts(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Frequency of each value, NULL as its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(out))


def label_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequencies of several label columns in one pass: (label_column, label, n)."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("label_column"), F.col(c).cast("string").alias("label")) for c in columns
    ])).alias("_s")).select("_s.label_column", "_s.label")
    return stacked.groupBy("label_column", "label").agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included."""
    return df.select(column).distinct()


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))


def histogram(df: DataFrame, value: str | Column, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram per group over the observed minimum and maximum.

    Bin b covers [lo + (b-1) step, lo + b step); the last bin also holds the
    maximum.  A constant column uses lo - 0.5 and hi + 0.5; a table without
    values (only possible with no ``by``) uses 0 and 1.  Every bin is
    returned, empty ones with n = 0, and counts sum to the number of values.
    ``df`` is read twice: for the bounds, which are one row per group, and for
    one aggregation that counts every bin of a group.
    """
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*by, F.lit(0).alias("_all"), v.cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    keys = [*by, "_all"]
    bounds = values.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    bounds = bounds.select(*keys, F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
                           F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))

    def edge(b: int) -> Column:
        return F.col("_lo") + b * ((F.col("_hi") - F.col("_lo")) / bins)

    joined = values.join(F.broadcast(bounds), keys)  # one row per group
    reached = [F.count_if(F.col("_v") >= edge(b)) for b in range(1, bins)]
    at_least = [F.count(F.lit(1)), *reached, F.lit(0).cast("long")]
    counts = joined.groupBy(*by).agg(
        F.coalesce(F.min("_lo"), F.lit(0.0)).alias("_lo"), F.coalesce(F.min("_hi"), F.lit(1.0)).alias("_hi"),
        F.array(*[at_least[b] - at_least[b + 1] for b in range(bins)]).alias("_counts"))
    edges = F.array(*[edge(b) for b in range(bins)], F.col("_hi"))
    return counts.select(*by, edges.alias("_edges"), F.posexplode("_counts").alias("_at", "n")).select(
        *by, (F.col("_at") + 1).alias("bin"), F.get("_edges", F.col("_at")).alias("bin_lo"),
        F.get("_edges", F.col("_at") + 1).alias("bin_hi"), "n")
