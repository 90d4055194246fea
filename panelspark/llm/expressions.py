"""Column expressions that several text jobs share."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often and
    however deep inside other lambdas ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def set_others_aside(docs: DataFrame, column: str = "text") -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with every column but one renamed, so that none can clash with a
    job's own, and the new names by the old ones."""
    names = {c: f"_c{i}" for i, c in enumerate(docs.columns) if c != column}
    return docs.select(column, *[F.col(c).alias(n) for c, n in names.items()]), names


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: Column) -> Column:
    """The white-space separated words of a text, in order.

    Splitting at one plain character is several times faster than splitting at
    a pattern, so the other white-space characters become spaces first.
    """
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\f\r", text)
    return F.array_remove(F.split(spaced, " "), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())
