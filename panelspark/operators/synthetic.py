"""Synthetic difference-in-differences.

Controls get weights under which they track the treated units before the event,
and earlier periods get weights under which they predict the controls' last one.
Both sets are nonnegative and sum to 1, so both come from least squares on a
simplex.

There may be very many controls but there are few periods.  The unit weights are
therefore found in the dual problem, which has one unknown per period and one
for the sum:

    w_i = max(0, level - a_i . r) / ridge

where a_i is the control's path less its own mean.  Its objective is convex and
piecewise quadratic, so Newton steps reach the exact weights after few rounds.
A round is one aggregation over the controls; the driver sees its sums only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_ROUNDS = 200


def simplex_least_squares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The v that minimizes v'Gv - 2v't with v >= 0 and sum(v) = 1; of several,
    the shortest.  Tries every set of nonzero entries, so it is for few of them."""
    n = len(target)
    size = max(np.trace(gram) / n, 1e-300)
    centred = np.eye(n) - 1 / n
    if np.linalg.matrix_rank(centred @ gram @ centred, tol=1e-11 * size) < n - 1:
        # A weight on v'v that is too small to matter otherwise picks the shortest.
        gram = gram + 1e-9 * size * np.eye(n)
    best, weights = np.inf, np.full(n, 1 / n)
    for k in range(1, n + 1):
        for some in map(list, combinations(range(n), k)):
            system = np.block([[gram[np.ix_(some, some)] / size, np.ones((k, 1))], [np.ones((1, k)), np.zeros((1, 1))]])
            found = np.linalg.lstsq(system, np.append(target[some] / size, 1.0), rcond=None)[0][:k]
            value = found @ gram[np.ix_(some, some)] @ found - 2 * found @ target[some]
            if found.min() >= -1e-12 and value < best - 1e-14 * abs(best if np.isfinite(best) else 0):
                best, weights = value, np.zeros(n)
                weights[some] = np.maximum(found, 0)
    return weights / weights.sum()


def _period_weights(n: int, by: Sequence[str]):
    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = frame[[*by]].copy()
            out["v"] = [simplex_least_squares(np.array(g).reshape(n, n), np.array(t)).tolist() for g, t in zip(frame["_gram"], frame["_target"])]
            yield out
    return solve


@dataclass
class _Dual:
    """One segment's dual problem: where it stands and where it looks next."""

    ridge: float
    treated: np.ndarray  # treated means less their own mean
    at: np.ndarray  # r and level
    value: float = np.inf
    step: np.ndarray = field(default_factory=lambda: np.zeros(0))
    next: np.ndarray = field(default_factory=lambda: np.zeros(0))
    done: bool = False

    def see(self, sums: dict) -> None:
        """Take in the sums at ``next`` and choose the point after it."""
        k, r, level = len(self.treated), self.next[:-1], self.next[-1]
        part = np.array(sums["weighted"]) / self.ridge
        value = r @ r / 2 + r @ self.treated - level + sums["squares"] / (2 * self.ridge)
        if value > self.value + 1e-13 * abs(self.value):
            self.step = self.step / 2
            self.done = np.abs(self.step).max() <= 1e-15 * np.abs(self.at).max()
            self.next = self.at if self.done else self.at + self.step
            return
        slope = np.append(r + self.treated - part, sums["total"] / self.ridge - 1)
        curve = np.zeros((k + 1, k + 1))
        curve[:k, :k] = np.eye(k) + np.array(sums["products"]).reshape(k, k) / self.ridge
        curve[:k, k] = curve[k, :k] = -np.array(sums["paths"]) / self.ridge
        curve[k, k] = sums["active"] / self.ridge
        self.at, self.value = self.next, value
        self.step = -np.linalg.lstsq(curve, slope, rcond=None)[0] if sums["active"] else np.append(np.zeros(k), self.ridge)
        # The slope in r is in units of the outcome, that of the level a sum of weights.
        self.done = np.abs(slope[:k]).max() <= 1e-11 * max(1.0, np.abs(self.treated).max()) and abs(slope[k]) <= 1e-12
        self.next = self.at if self.done else self.at + self.step


def _dot(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return sum((x * y for x, y in zip(a, b)), F.lit(0.0))


def control_weights(controls: DataFrame, targets: DataFrame, by: Sequence[str], n_periods: int) -> DataFrame:
    """``controls`` with their weight ``w``.

    ``controls`` has ``by`` and ``path`` (``n_periods`` numbers); ``targets`` has
    one row per segment with ``by``, ``mean_path``, ``ridge`` (above 0) and
    ``n_control``.  ``controls`` is read once per round, so store it before.
    """
    spark, by, k = controls.sparkSession, list(by), n_periods
    problems = {}
    for row in targets.collect():  # one row per segment
        mean = np.array(row["mean_path"])
        start = np.append(np.zeros(k), row["ridge"] / row["n_control"])
        problems[tuple(row[c] for c in by)] = _Dual(row["ridge"], mean - mean.mean(), start, next=start)

    schema = T.StructType([*[controls.schema[c] for c in by], T.StructField("_r", T.ArrayType(T.DoubleType())),
                           T.StructField("_level", T.DoubleType()), T.StructField("_ridge", T.DoubleType())])
    own = F.aggregate("path", F.lit(0.0), lambda s, x: s + x) / k
    path = [F.col("path")[i] - own for i in range(k)]

    def scored(points: dict) -> DataFrame:
        rows = [(*key, [float(x) for x in p.next[:-1]], float(p.next[-1]), p.ridge) for key, p in points.items()]
        joined = controls.join(F.broadcast(spark.createDataFrame(rows, schema)), by)
        return joined.withColumn("_s", F.greatest(F.lit(0.0), F.col("_level") - _dot(path, [F.col("_r")[i] for i in range(k)])))

    active = F.when(F.col("_s") > 0, 1.0).otherwise(0.0)
    for _ in range(MAX_ROUNDS):
        open_ones = {key: p for key, p in problems.items() if not p.done}
        if not open_ones:
            break
        for row in scored(open_ones).groupBy(*by).agg(
                F.sum("_s").alias("total"), F.sum(F.col("_s") * F.col("_s")).alias("squares"), F.sum(active).alias("active"),
                F.array(*[F.sum(F.col("_s") * a) for a in path]).alias("weighted"), F.array(*[F.sum(active * a) for a in path]).alias("paths"),
                F.array(*[F.sum(active * a * b) for a in path for b in path]).alias("products")).collect():
            problems[tuple(row[c] for c in by)].see(row.asDict())
    else:
        raise RuntimeError(f"control weights did not settle in {MAX_ROUNDS} rounds")
    if not problems:
        return controls.withColumn("w", F.lit(None).cast("double")).limit(0)
    return scored(problems).withColumn("w", F.col("_s") / F.col("_ridge")).drop("_r", "_level", "_ridge", "_s")


def period_weights(controls: DataFrame, by: Sequence[str], n_periods: int) -> DataFrame:
    """``by`` and ``v``, the weights of the periods in ``path`` that best predict
    the controls' ``last`` up to a constant."""
    by, k = list(by), n_periods
    at = [F.col("path")[i] for i in range(k)]
    sums = controls.groupBy(*by).agg(F.array(*[F.covar_pop(a, b) for a in at for b in at]).alias("_gram"),
                                     F.array(*[F.covar_pop(a, F.col("last")) for a in at]).alias("_target"))
    schema = T.StructType([*[controls.schema[c] for c in by], T.StructField("v", T.ArrayType(T.DoubleType()))])
    return sums.mapInPandas(_period_weights(k, by), schema)


def synthetic_effects(weighted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Effect and jackknife error per segment of units with ``treated``,
    ``path``, ``last``, their segment's ``v`` and, for controls, ``w``."""
    by = list(by)
    change = F.col("last") - F.aggregate(F.arrays_zip("path", "v"), F.lit(0.0), lambda s, x: s + x["path"] * x["v"])
    units = weighted.withColumn("_d", change)
    means = units.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("treated").alias("_n1"), F.avg(F.when(F.col("treated") == 1, F.col("_d"))).alias("_d1"),
        F.sum(F.when(F.col("treated") == 0, F.col("w") * F.col("_d"))).alias("_d0"))
    # What leaving a unit out changes: the treated mean, or the rescaled weights.
    others = F.nullif(F.col("_n1") - 1, F.lit(0))
    moved = F.when(F.col("treated") == 1, (F.col("_d1") - F.col("_d")) / others).otherwise(
        F.col("w") * (F.col("_d0") - F.col("_d")) / F.nullif(1 - F.col("w"), F.lit(0.0)))
    errors = units.join(F.broadcast(means), by).groupBy(*by).agg(  # one row per segment
        F.first("_n").alias("_n"), F.first(F.col("_d1") - F.col("_d0")).alias("estimate"), F.sum(moved * moved).alias("_v"),
        F.max(moved.isNull()).alias("_unknown"))
    n = F.col("_n")
    return errors.select(*by, "estimate", F.when(~F.col("_unknown"), F.sqrt((n - 1) / n * F.col("_v"))).alias("std_error"))
