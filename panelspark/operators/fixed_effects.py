"""Two-way fixed effects by Frisch-Waugh-Lovell, on DataFrames.

Unit effects are removed by demeaning within unit (a window partitioned by
segment and unit: one shuffle by unit, no unit dummies ever built).  Period
effects enter as T - 1 demeaned period dummies, which is exact on unbalanced
panels; subtracting unit and period means in one pass is not.

For many periods or effect groups, :func:`absorb_slope` solves for the period
effects by conjugate gradients instead of dummies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.regression import OlsFit, ols
from panelspark.session import materialize


def period_values(df: DataFrame, time: str) -> list:
    """Distinct periods, ascending (a handful of values: one per edition)."""
    return [r[0] for r in df.select(time).where(F.col(time).isNotNull()).distinct().orderBy(time).collect()]


def period_dummy_names(periods: Sequence, prefix: str = "_t") -> list[str]:
    return [f"{prefix}{p}" for p in periods]


def add_period_dummies(df: DataFrame, time: str, periods: Sequence, prefix: str = "_t") -> DataFrame:
    """One 0/1 column per period in ``periods``."""
    return df.withColumns({f"{prefix}{p}": (F.col(time) == F.lit(p)).cast("double") for p in periods})


def demean_within(df: DataFrame, group: Sequence[str], columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Subtract the group mean from each column (window over the group)."""
    w = Window.partitionBy(*group)
    return df.withColumns({f"{c}{suffix}": F.col(c) - F.avg(c).over(w) for c in columns})


@dataclass
class TwfeFit:
    fit: OlsFit
    periods: list
    dummies: list[str]
    data: DataFrame


def twfe(df: DataFrame, y: str, xs: Sequence[str], unit: str, time: str, by: Sequence[str] = (),
         scale: str = "df", periods: Sequence | None = None) -> TwfeFit:
    """Regression of ``y`` on ``xs`` with unit and period effects and no
    intercept, clustered by unit.

    The period dummies come first in the design, so that a regressor that is
    constant once the effects are removed is the column dropped (its
    coefficient is NULL) rather than a dummy.  ``scale='df'`` multiplies the
    sandwich by n / (n - k - G), G the number of absorbed units.
    """
    by = list(by)
    if periods is None:
        periods = period_values(df, time)
    dummies = period_dummy_names(periods[1:])
    cols = [y, *xs]
    data = df.select(*by, unit, time, *[F.col(c).cast("double").alias(c) for c in cols]).dropna(
        subset=[unit, time, *cols])
    data = add_period_dummies(data, time, periods[1:])
    data = demean_within(data, [*by, unit], [*cols, *dummies], suffix="")
    fit = ols(data, y, [*dummies, *xs], cluster=unit, by=by, intercept=False, on_singular="drop",
              scale=scale, absorbed_units=True, keep=[unit, time])
    return TwfeFit(fit=fit, periods=list(periods), dummies=dummies, data=data)


def _effect_cells(df: DataFrame, y: str, x: str, unit: str, time: str, seg: list[str]) -> DataFrame:
    """One row per segment, unit and period with its rows ``_n`` and, of ``x``
    and ``y`` less their unit means, the sums and summed products."""
    rows = df.select(*seg, F.col(unit).alias("_u"), F.col(time).alias("_t"), F.col(y).cast("double").alias("_y"),
                     F.col(x).cast("double").alias("_x")).dropna(subset=["_u", "_t", "_y", "_x"])
    own = demean_within(rows, [*seg, "_u"], ["_x", "_y"])
    return own.groupBy(*seg, "_u", "_t").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_x").alias("_sx"), F.sum("_y").alias("_sy"),
        F.sum(F.col("_x") * F.col("_x")).alias("_xx"), F.sum(F.col("_x") * F.col("_y")).alias("_xy"))


def connected_sets(df: DataFrame, unit: str, time: str, by: Sequence[str]) -> DataFrame:
    """``by`` and ``n_sets``: into how many sets the units and periods of each
    segment fall that no observation links.  Period effects can be compared
    within a set only, and each set takes one degree of freedom less.

    Every round hands the smallest period on from a period to its units and
    back; there are as many rounds as links between the ends of a set.
    """
    seg = list(by)
    pairs = materialize(df.select(*seg, F.col(unit).alias("_u"), F.col(time).alias("_t")).dropna(subset=["_u", "_t"]).distinct())
    labels = pairs.select(*seg, "_t", F.col("_t").alias("_set")).distinct()
    while True:
        least = F.min("_set").over(Window.partitionBy(*seg, "_u"))
        spread = pairs.join(labels, [*seg, "_t"]).select(*seg, "_t", "_set", least.alias("_least"))
        labels = materialize(spread.groupBy(*seg, "_t").agg(F.min("_set").alias("_old"), F.min("_least").alias("_set")))
        if labels.where("_set < _old").isEmpty():
            return labels.groupBy(*seg).agg(F.count_distinct("_set").alias("n_sets"))
        labels = labels.drop("_old")


def _slope_state(sums: dict, alpha: float) -> tuple[float, float]:
    """What is left of ``x``'s products with itself and with ``y`` after a step
    of length ``alpha``."""
    fitted = sums["gc"] + alpha * sums["pc"]
    left = sums["gr"] + alpha * (sums["pr"] - sums["gs"]) - alpha * alpha * sums["ps"]
    return sums["xx"] - fitted - left, sums["xy"] - sums["gy"] - alpha * sums["py"]


def absorb_slope(df: DataFrame, y: str, x: str, unit: str, time: str, by: Sequence[str],
                 tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """Slope of ``y`` on ``x`` net of unit and period effects, for any number of
    periods: ``by``, ``estimate``, ``iterations``, ``converged``.

    Taking out unit means leaves one equation per period for the effects of the
    periods on ``x``.  They are solved by conjugate gradients, with the diagonal
    as preconditioner.  The vectors (one row per segment and period) stay in
    DataFrames; the driver sees one row of sums per segment and round.  A
    segment has converged when a round changes its slope by less than ``tol``,
    relatively.  A regressor that the effects explain has no slope.
    """
    spark, seg = df.sparkSession, list(by)
    cells = materialize(_effect_cells(df, y, x, unit, time, seg))
    size = F.sum("_n").over(Window.partitionBy(*seg, "_u"))
    vectors = cells.withColumn("_share", F.col("_n") * (1 - F.col("_n") / size)).groupBy(*seg, "_t").agg(
        F.sum("_sx").alias("c"), F.sum("_sy").alias("cy"), F.sum("_share").alias("d")).select(
        "*", F.lit(0.0).alias("g"), F.col("c").alias("r"), F.when(F.col("d") > 0, F.col("c") / F.col("d")).otherwise(0.0).alias("p"))
    variation = {tuple(r[c] for c in seg): r for r in cells.groupBy(*seg).agg(F.sum("_xx").alias("xx"), F.sum("_xy").alias("xy")).collect()}
    schema = T.StructType([*[df.schema[c] for c in seg], T.StructField("_alpha", T.DoubleType()), T.StructField("_beta", T.DoubleType())])

    slopes: dict = {}
    rounds: dict = {}
    products = {"ps": "p * s", "rr": "r * r / d", "rs": "r * s / d", "ss": "s * s / d", "gc": "g * c", "pc": "p * c", "gr": "g * r",
                "pr": "p * r", "gs": "g * s", "gy": "g * cy", "py": "p * cy"}
    iteration = 0
    while iteration < max_iter and len(rounds) < len(variation):
        iteration += 1
        # The equations' matrix times p: p less its unit means, summed by period.
        mean = F.sum(F.col("_n") * F.col("p")).over(Window.partitionBy(*seg, "_u")) / size
        moved = cells.select(*seg, "_u", "_t", "_n").join(vectors.select(*seg, "_t", "p"), [*seg, "_t"]).select(
            *seg, "_t", (F.col("_n") * (F.col("p") - mean)).alias("_s"))
        vectors = materialize(vectors.join(moved.groupBy(*seg, "_t").agg(F.sum("_s").alias("s")), [*seg, "_t"]))
        sums = vectors.withColumn("d", F.when(F.col("d") > 0, F.col("d"))).groupBy(*seg).agg(
            *[F.coalesce(F.sum(F.expr(e)), F.lit(0.0)).alias(name) for name, e in products.items()]).collect()
        steps = []
        for row in sums:
            key = tuple(row[c] for c in seg)
            part = row.asDict() | {"xx": variation[key]["xx"], "xy": variation[key]["xy"]}
            alpha = part["rr"] / part["ps"] if part["ps"] > 0 and part["rr"] > 0 else 0.0
            after = max(0.0, part["rr"] - 2 * alpha * part["rs"] + alpha * alpha * part["ss"])
            steps.append((*key, alpha, after / part["rr"] if alpha else 0.0))
            xx, xy = _slope_state(part, alpha)
            slope = xy / xx if xx > 1e-12 * part["xx"] else None
            before = slopes.get(key, (None,))
            same = slope is None if before[0] is None else slope is not None and abs(slope - before[0]) <= tol * abs(slope)
            if iteration > 1 and same and key not in rounds:
                rounds[key] = iteration
            slopes[key] = (slope,)
        # One row per segment.
        vectors = vectors.join(F.broadcast(spark.createDataFrame(steps, schema)), seg).withColumns(
            {"g": F.col("g") + F.col("_alpha") * F.col("p"), "r": F.col("r") - F.col("_alpha") * F.col("s")}).withColumn(
            "p", F.when(F.col("d") > 0, F.col("r") / F.col("d")).otherwise(0.0) + F.col("_beta") * F.col("p")).drop("s", "_alpha", "_beta")
    result = T.StructType([*[df.schema[c] for c in seg], T.StructField("estimate", T.DoubleType()),
                           T.StructField("iterations", T.IntegerType()), T.StructField("converged", T.BooleanType())])
    return spark.createDataFrame([(*key, slope, rounds.get(key, iteration), key in rounds) for key, (slope,) in slopes.items()], result)
