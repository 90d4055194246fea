"""Scans of the study's tables.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder
of Parquet files).  Every scan uses the declared schema, and ``scan_table``
applies the filter and projection in the DataFrame plan so that Catalyst
pushes them into the Parquet reader (visible as ``PushedFilters`` and a
narrow ``ReadSchema`` in the physical plan).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.cleaning import normalize_key
from panelspark.sources.schemas import SCHEMAS


def table_file(root: str, name: str) -> str:
    """Path of table ``name`` under the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_file(root, name))


def read_with_key(spark: SparkSession, root: str, name: str, key: str) -> DataFrame:
    """Read a source table whose ``key`` may be stored as a decimal number.

    Whole keys become 64-bit integers, NaN becomes NULL, and a fractional key
    fails the job.  The other columns get their declared types.
    """
    stored = normalize_key(spark.read.parquet(table_file(root, name)), key)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name]])


def scan_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Filtered, projected scan of a source table.

    The filter is applied before the projection, so it may use columns that
    are not returned; both reach the Parquet scan.
    """
    df = read_table(spark, root, name)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*[F.col(c) for c in columns])
    return df
