"""Row filters and key normalisation.

Label comparisons are exact (case, accents and white space matter).  The
NOT IN filter keeps rows whose label is NULL, unlike SQL ``NOT IN``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.scalar import is_present, nan_to_null


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Conjunction of equalities, e.g. ``filter_equals(df, ano=2019, localizacao='total')``."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` (NULL never matches)."""
    return df.where(F.col(column).isin(list(values)))


def not_in(column: str | Column, values: Iterable) -> Column:
    """Predicate: the value is not one of ``values``; NULL counts as not in."""
    c = F.col(column) if isinstance(column, str) else column
    return ~F.coalesce(c.isin(list(values)), F.lit(False))


def filter_not_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows whose label is one of ``values``; NULL labels are kept."""
    return df.where(not_in(column, values))


def nan_to_null_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN by NULL in the given floating-point columns."""
    return df.withColumns({c: nan_to_null(c) for c in columns})


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL (or NaN for doubles)."""
    cond = F.lit(True)
    for c in columns:
        dtype = df.schema[c].dataType.typeName()
        cond = cond & (is_present(c) if dtype in ("double", "float") else F.col(c).isNotNull())
    return df.where(cond)


def normalize_key(df: DataFrame, column: str) -> DataFrame:
    """Cast a key to a nullable 64-bit integer.  NaN becomes NULL; a
    fractional value raises instead of being truncated."""
    c = F.col(column)
    dtype = df.schema[column].dataType.typeName()
    if dtype in ("double", "float"):
        c = nan_to_null(c)
        c = F.when(c.isNull() | (c == F.floor(c)), c).otherwise(
            F.raise_error(F.concat(F.lit(f"fractional key in {column}: "), c.cast("string"))))
    return df.withColumn(column, c.cast("long"))


def threshold_rows(df: DataFrame, column: str, op: str, cutoff: float) -> DataFrame:
    """Rows whose ``column`` passes ``op cutoff`` (one of <, <=, >, >=).
    NULL and NaN never pass."""
    c = F.col(column)
    ops = {"<": c < cutoff, "<=": c <= cutoff, ">": c > cutoff, ">=": c >= cutoff}
    return df.where(is_present(column) & ops[op])


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Each other column is its own ``max_by(column, order)``.  Rows tied on key
    and ``order`` must be identical, so the columns all come from the same
    latest row, and a NULL value in that row stays NULL.  The aggregation
    combines map-side before the shuffle, so a key with many releases costs
    no more than one row per partition.  For fixed-width columns (numbers,
    timestamps) the buffers are fixed-width and Spark hash-aggregates
    instead of sorting every task's rows, as it must for one struct of all
    the columns.
    """
    rest = [c for c in df.columns if c not in key]
    latest = df.groupBy(*key).agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in rest])
    return latest.select(*df.columns)
