"""Scalar and aggregate column expressions used across the jobs.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for exact means: values with up to ten decimals are held
# exactly, and sums of many rows cannot overflow.
EXACT_DECIMAL = "decimal(28,10)"

# Network codes of the school census and the socioeconomic index, and the
# network names they stand for.
NETWORK_CODES = {"1": "federal", "2": "estadual", "3": "municipal", "4": "privada"}

# Integer recoding of the public networks in the covariate table.
NETWORK_RECODE = {"municipal": 0, "estadual": 1, "federal": 2}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL and ordinary values pass through."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_present(c: str | Column) -> Column:
    """True for a value that is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def exact_mean_rounded(c: str | Column, scale: int = 2) -> Column:
    """Mean of the non-NULL values, computed in decimal and rounded half away
    from zero to ``scale`` decimals, returned as a double.

    Summing in decimal makes the result independent of row order and
    partitioning, which a floating-point sum is not when the mean lands on a
    rounding tie.
    """
    return F.round(F.avg(col(c).cast(EXACT_DECIMAL)), scale).cast("double")


def exact_mean_if(c: str | Column, cond: Column, scale: int = 2) -> Column:
    """``exact_mean_rounded`` over the rows where ``cond`` holds."""
    return exact_mean_rounded(F.when(cond, col(c)), scale)


def product_of_means_rounded(a: str | Column, b: str | Column, scale: int = 2) -> Column:
    """(mean of a) * (mean of b), each mean over its own non-NULL values,
    rounded half away from zero.  NULL when either mean is NULL."""
    dec = "decimal(16,6)"
    return F.round(F.avg(col(a).cast(dec)) * F.avg(col(b).cast(dec)), scale).cast("double")


def decode_network(code: str | Column) -> Column:
    """Strict decoder of network codes: '1'..'4' become names, anything else
    (NULL included) raises an error naming the code when evaluated."""
    code = col(code)
    expr = None
    for key, name in NETWORK_CODES.items():
        expr = F.when(code == key, F.lit(name)) if expr is None else expr.when(code == key, F.lit(name))
    message = F.concat(F.lit("invalid network code: '"), F.coalesce(code, F.lit("NULL")), F.lit("'"))
    return expr.otherwise(F.raise_error(message))


def recode_network(name: str | Column) -> Column:
    """Public network name to its integer code; other names raise."""
    name = col(name)
    expr = None
    for key, value in NETWORK_RECODE.items():
        expr = F.when(name == key, F.lit(value)) if expr is None else expr.when(name == key, F.lit(value))
    message = F.concat(F.lit("network cannot be recoded: '"), F.coalesce(name, F.lit("NULL")), F.lit("'"))
    return expr.otherwise(F.raise_error(message).cast("int")).cast("int")


def significance_stars(p: str | Column) -> Column:
    """'***' below 0.01, '**' below 0.05, '*' below 0.1, otherwise 'ns'."""
    p = col(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < 0.01, F.lit("***"))
        .when(p < 0.05, F.lit("**"))
        .when(p < 0.1, F.lit("*"))
        .otherwise(F.lit("ns"))
    )


def effect_direction(estimate: str | Column) -> Column:
    """'loss' for a negative effect, 'gain' otherwise (zero is a gain)."""
    e = col(estimate)
    return F.when(e.isNull(), F.lit(None).cast("string")).when(e < 0, F.lit("loss")).otherwise(F.lit("gain"))


def post_indicator(time: str | Column, periods) -> Column:
    """1 when the period is one of ``periods``, else 0 (NULL stays NULL)."""
    return col(time).isin(list(periods)).cast("int")
