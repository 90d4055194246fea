"""Global ranking without a single-task window.

``F.row_number().over(Window.orderBy(...))`` moves every row into one task.
``global_row_number`` instead range-partitions the rows by the ordering,
numbers rows inside each range, and adds the count of all earlier ranges,
which is a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialize


def global_row_number(df: DataFrame, order: Sequence[str], out: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (which must
    be unique for a deterministic result)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in order]).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*[F.col(c) for c in order])))
    # Materialise once so the counts and the numbering see the same ranges.
    local = materialize(local)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per range partition: a bounded broadcast.
    numbered = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset")
