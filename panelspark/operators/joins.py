"""Mark join: 1 for units in a cohort, else 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_members(df: DataFrame, members: DataFrame, key: str, out: str,
                 member_key: str | None = None) -> DataFrame:
    """Add ``out`` = 1 when ``df[key]`` is among ``members``, else 0.

    The members are reduced to distinct keys first, so the left join can
    neither drop nor repeat rows of ``df``.  The distinct key set is usually
    far smaller than ``df`` and is joined by AQE as a broadcast when it is.
    """
    member_key = member_key or key
    keys = (members.select(F.col(member_key).alias("_member_key"))
            .where(F.col("_member_key").isNotNull()).distinct()
            .withColumn("_member_flag", F.lit(1)))
    joined = df.join(keys, df[key] == keys["_member_key"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_member_flag"), F.lit(0)).cast("int"))
            .drop("_member_key", "_member_flag"))
