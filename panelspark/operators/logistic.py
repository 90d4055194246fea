"""L2-penalised logistic regression by Newton's method on aggregates.

The objective is the mean logistic loss plus ``penalty / 2`` times the sum
of squared slopes (the intercept is not penalised); it is strictly convex,
so it has one minimiser.  Each Newton step is one pass over the rows:
every partition sums its gradient and (k+1) x (k+1) Hessian with NumPy, and
only those partial sums (one row per partition) reach the driver, where they
are added and the small system is solved.
Newton steps converge quadratically, so a fit takes a handful of passes over
the data, far fewer than a first-order method needs for a tight tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.session import materialize


def _partial_sums(beta: np.ndarray, names: list[str]):
    """Per partition: row count, gradient sums X'(p - y) and Hessian sums
    X'WX at ``beta``, as one row of upper-triangle entries."""
    k = len(beta)

    def run(batches):
        n = 0.0
        grad = np.zeros(k)
        hess = np.zeros((k, k))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in names])
            p = 1.0 / (1.0 + np.exp(-(x @ beta)))
            n += len(pdf)
            grad += x.T @ (p - pdf["_y"].to_numpy(dtype=float))
            hess += (x * (p * (1.0 - p))[:, None]).T @ x
        out = {"n": [n]}
        out.update({f"g{i}": [grad[i]] for i in range(k)})
        out.update({f"h{i}_{j}": [hess[i, j]] for i in range(k) for j in range(i, k)})
        yield pd.DataFrame(out)

    return run


@dataclass
class LogisticFit:
    intercept: float
    coefficients: list[float]
    iterations: int
    converged: bool

    def linear(self, features: Sequence[str]) -> Column:
        expr = F.lit(self.intercept)
        for name, w in zip(features, self.coefficients):
            expr = expr + F.lit(float(w)) * F.col(name)
        return expr

    def probability(self, features: Sequence[str]) -> Column:
        return 1.0 / (1.0 + F.exp(-self.linear(features)))


def fit_logistic(df: DataFrame, label: str, features: Sequence[str], penalty: float,
                 max_iter: int = 100, tol: float = 1e-12) -> LogisticFit:
    """Minimise mean log-loss + penalty/2 * ||slopes||^2 by Newton's method."""
    k = len(features) + 1
    # The design rows are written once: every Newton step then scans them
    # with a short plan instead of re-planning the input's lineage, and a
    # lost executor recomputes from the checkpoint.
    data = materialize(df.select(F.col(label).cast("double").alias("_y"),
                                 *[F.col(f).cast("double").alias(f"_x{j + 1}") for j, f in enumerate(features)]
                                 ).dropna())
    names = [f"_x{j}" for j in range(1, k)]
    sums = [T.StructField("n", T.DoubleType())]
    sums += [T.StructField(f"g{i}", T.DoubleType()) for i in range(k)]
    sums += [T.StructField(f"h{i}_{j}", T.DoubleType()) for i in range(k) for j in range(i, k)]
    sum_schema = T.StructType(sums)
    beta = np.zeros(k)
    reg = np.full(k, penalty)
    reg[0] = 0.0
    converged = False
    iteration = n = 0
    for iteration in range(1, max_iter + 1):
        partials = data.mapInPandas(_partial_sums(beta.copy(), names), sum_schema)
        row = partials.agg(*[F.coalesce(F.sum(f.name), F.lit(0.0)).alias(f.name) for f in sums]).head()
        n = row["n"]
        if not n:
            break
        grad = np.array([row[f"g{i}"] for i in range(k)]) / n + reg * beta
        hess = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                hess[i, j] = hess[j, i] = row[f"h{i}_{j}"] / n
        hess += np.diag(reg)
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            break
        if not np.all(np.isfinite(step)):
            break
        beta = beta - step
        if np.max(np.abs(step)) <= tol * max(1.0, float(np.max(np.abs(beta)))):
            converged = True
            break
    if n and not converged:
        raise RuntimeError(f"the logistic fit did not converge in {iteration} rounds")
    return LogisticFit(intercept=float(beta[0]), coefficients=[float(b) for b in beta[1:]],
                       iterations=iteration, converged=converged)
