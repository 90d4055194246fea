"""Writing result tables and reading them back.

Every job that stores a result writes Parquet under the shared folder and
returns the table read back from storage.  The read-back cuts the lineage,
so later actions on the result never recompute the job, and executors lost
afterwards cost nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.session import new_table_path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet, replacing earlier output at ``path``."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, optionally with a declared schema (column order
    follows the schema, partition columns included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job made."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], source: DataFrame | None = None) -> DataFrame:
    """Write ``df`` into the partitioned table at ``path``, replacing only the
    partitions it has rows for, and return those partitions read back.

    The values of the partition columns are collected, so they should be few.
    They are read from ``source`` if that has the same ones at less cost.
    """
    write = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    write.partitionBy(*partition_by).parquet(path)
    mine = F.struct(*partition_by).isin([F.struct(*[F.lit(v).cast(df.schema[c].dataType) for v, c in zip(r, partition_by)])
                                         for r in (df if source is None else source).select(*partition_by).distinct().collect()])
    return read_parquet(df.sparkSession, path, df.schema).where(mine)


def store(spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as this run's result table ``name`` and return it read back.

    The result holds exactly the rows of ``df``: each call writes to its own
    folder, so it neither returns nor disturbs what other runs stored.
    """
    path = new_table_path(spark, name)
    write_parquet(df, path, partition_by)
    return read_parquet(spark, path, df.schema)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A way to store tables that only one job needs.

    Inside the block, ``keep(df, name)`` works as ``store`` does.  At its end all
    tables so kept are removed, so a result that reads them has to be stored
    elsewhere before.
    """
    folder = new_table_path(spark, "scratch")

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}-{uuid.uuid4().hex}"
        write_parquet(df, path)
        return read_parquet(spark, path, df.schema)

    try:
        yield keep
    finally:
        remove_folder(spark, folder)


def write_csv(df: DataFrame, path: str) -> None:
    """Save a table as a CSV folder with a header row, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder with a header row and a declared schema.  Empty
    fields come back as NULL."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
