"""Tables stored in buckets of a key.

Rows with the same key are in the same bucket.  Joins and groupings of such
tables on that key need no shuffle, however often they are repeated.  Within
``joins_by_bucket`` this also holds for joins on more columns besides.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import table_path


def store_bucketed(df: DataFrame, name: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as the table ``name``, replacing an earlier one, and return
    it read back.

    Only tables with equally many buckets join without a shuffle; the default is
    the session's number of shuffle partitions.  All rows of a key are in one
    bucket, so reduce tables with very frequent keys first.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.format("parquet").mode("overwrite").option("path", table_path(spark, name))
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return spark.table(name)


@contextmanager
def joins_by_bucket(spark: SparkSession) -> Iterator[None]:
    """Plan joins so that tables bucketed by one of the join columns stay where
    they are.  By default Spark deals such rows out anew by all join columns.
    The setting is read when a job starts, so run the job inside the block."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
