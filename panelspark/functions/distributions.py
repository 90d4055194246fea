"""Tail probabilities of the normal, Student t and F distributions.

They are evaluated on aggregated rows only (one per coefficient or test).
The two-sided normal p-value is a Spark expression, so coefficient tables
stay inside the JVM.  The t and F tails run inside grouped pandas functions
or vectorised UDFs; they are computed directly from the regularised
incomplete beta function, so p-values far below 1e-100 keep their relative
precision.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Two-sided 95% critical value of the standard normal distribution.
NORMAL_CRIT_95 = 1.959964


def normal_two_sided(z: float | None) -> float | None:
    if z is None or not math.isfinite(z):
        return None if z is None or math.isnan(z) else 0.0
    return math.erfc(abs(z) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            return h
    raise ArithmeticError(f"the incomplete beta function did not converge at {a}, {b}, {x}")


def betainc_reg(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def f_upper_tail(f: float | None, d1: float | None, d2: float | None) -> float | None:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or not (d1 > 0 and d2 > 0) or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc_reg(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not df > 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc_reg(df / 2.0, 0.5, df / (df + t * t))


def _none_if_nan(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided(_none_if_nan(a), _none_if_nan(b)) for a, b in zip(t, df)],
                     dtype="float64")


@pandas_udf(DoubleType())
def _f_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_upper_tail(_none_if_nan(a), _none_if_nan(b), _none_if_nan(c))
                      for a, b, c in zip(f, d1, d2)], dtype="float64")


# Split point of erfc(x) between the power series and the continued
# fraction, and the number of terms of each; together they keep the relative
# error below 1e-13 from 0 to the underflow of exp(-x^2).
ERFC_SPLIT = 2.0
ERFC_SERIES_TERMS = 30
ERFC_FRACTION_DEPTH = 40


def erfc_column(x: Column) -> Column:
    """Complementary error function of a non-negative column, as a Spark
    expression.

    Below ``ERFC_SPLIT`` it is 1 - erf(x), with
    erf(x) = 2/sqrt(pi) exp(-x^2) sum_n (2x^2)^n x / (1 * 3 * ... * (2n+1)),
    a series of positive terms summed in Horner form.  From ``ERFC_SPLIT`` on
    it is exp(-x^2) / sqrt(pi) divided by the continued fraction
    x + (1/2) / (x + 1 / (x + (3/2) / (x + ...))), which keeps the relative
    precision of tiny tails.  Each branch reads its argument clamped to its own
    range, so neither can overflow or divide by zero, and both grow linearly
    with their number of terms.  NULL gives NULL.
    """
    small = F.least(x, F.lit(ERFC_SPLIT))
    small_sq = small * small
    acc = F.lit(1.0)
    for n in range(ERFC_SERIES_TERMS, 0, -1):
        acc = 1.0 + small_sq * (2.0 / (2 * n + 1)) * acc
    series = 1.0 - (2.0 / math.sqrt(math.pi)) * F.exp(-small_sq) * small * acc
    large = F.greatest(x, F.lit(ERFC_SPLIT))
    frac = large
    for k in range(ERFC_FRACTION_DEPTH, 0, -1):
        frac = large + (k / 2.0) / frac
    fraction = F.exp(-large * large) / (math.sqrt(math.pi) * frac)
    # A NULL argument takes neither branch (the clamps would turn it into
    # the split point) and gives NULL.
    return F.when(x < ERFC_SPLIT, series).when(x >= ERFC_SPLIT, fraction)


def t_quantile_975(df: float) -> float:
    """The 0.975 quantile of Student's t, by bisection of its tail."""
    low, high = 0.0, 2.0
    while t_two_sided(high, df) > 0.05:
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if t_two_sided(middle, df) > 0.05 else (low, middle)
    return high


@pandas_udf(DoubleType())
def _t_quantile_udf(df: pd.Series) -> pd.Series:
    return df.map(lambda v: t_quantile_975(v) if v >= 1 else None).astype("float64")


def t_half_width(df: Column) -> Column:
    """Half the width of a 95% interval in standard errors, by Student's t."""
    return _t_quantile_udf(df.cast("double"))


def normal_p_value(z: str | Column) -> Column:
    """Two-sided standard-normal p-value of a z column: erfc(|z| / sqrt 2).
    NULL for a NULL or NaN z, 0 for an infinite one."""
    zc = F.col(z) if isinstance(z, str) else z
    return F.when(zc.isNotNull() & ~F.isnan(zc), erfc_column(F.abs(zc) / math.sqrt(2.0)))


def t_p_value(t: str | Column, df: str | Column) -> Column:
    """Two-sided Student-t p-value."""
    c = (lambda v: F.col(v) if isinstance(v, str) else v)
    return _t_p_udf(c(t), c(df).cast("double"))


def f_p_value(f: str | Column, d1: str | Column, d2: str | Column) -> Column:
    """Upper-tail F p-value."""
    c = (lambda v: F.col(v) if isinstance(v, str) else v)
    return _f_p_udf(c(f), c(d1).cast("double"), c(d2).cast("double"))
