"""Logistic fit, nearest-score matching and resampling, against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from panelspark.operators.logistic import fit_logistic
from panelspark.operators.matching import nearest_neighbor
from panelspark.plans.resampling import did_from_cells, permuted_labels, poisson_one


def test_logistic_matches_newton_in_numpy(spark):
    rng = np.random.default_rng(3)
    n = 300
    X = rng.normal(size=(n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.5 + X @ np.array([1.0, -2.0, 0.3]))))).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(X, y)],
                               "a double, b double, c double, y double")
    fit = fit_logistic(df, "y", ["a", "b", "c"], penalty=0.01)
    Z = np.column_stack([np.ones(n), X])
    beta = np.zeros(4)
    reg = np.array([0.0, 0.01, 0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-Z @ beta))
        grad = Z.T @ (p - y) / n + reg * beta
        hess = (Z * (p * (1 - p))[:, None]).T @ Z / n + np.diag(reg)
        beta -= np.linalg.solve(hess, grad)
    assert fit.converged
    assert np.allclose([fit.intercept, *fit.coefficients], beta, atol=1e-9)


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_nearest_neighbor_matches_brute_force(spark, buckets):
    rng = random.Random(5)
    # Made-up scores with repeated values to exercise ties.
    left = [(i, round(rng.random(), 2)) for i in range(40)]
    right = [(100 + i, round(rng.random(), 2)) for i in range(60)]
    ldf = spark.createDataFrame(left, "id long, score double")
    rdf = spark.createDataFrame(right, "id long, score double")
    got = {r["id"]: (r["match_id"], r["distance"]) for r in nearest_neighbor(ldf, rdf, "id", "score", buckets).collect()}
    for k, v in left:
        best = min(right, key=lambda r: (abs(r[1] - v), r[0]))
        assert got[k][0] == best[0], (k, v, got[k], best)
        assert math.isclose(got[k][1], abs(best[1] - v), abs_tol=1e-12)


def test_permutations_relabel_exactly_m_units(spark):
    rows = [("LP", u, int(u < 7), 10.0 * u, 2, 5.0 * u, 1) for u in range(50)]
    stats = spark.createDataFrame(rows, "disciplina string, id_municipio long, treated int, s_pre double, "
                                        "n_pre int, s_post double, n_post int")
    labels = permuted_labels(stats, permutations=30, seed=1, buckets=4).groupBy("permutation").sum("treated")
    counts = [r[1] for r in labels.collect()]
    assert len(counts) == 30 and set(counts) == {7}


def test_did_from_cells_equals_closed_form(spark):
    rows = [("LP", 1, 1, 400.0, 2, 190.0, 1), ("LP", 2, 0, 420.0, 2, 215.0, 1), ("LP", 3, 0, 200.0, 1, 0.0, 0)]
    stats = spark.createDataFrame(rows, "disciplina string, id_municipio long, treated int, s_pre double, "
                                        "n_pre int, s_post double, n_post int")
    did = did_from_cells(stats, ["disciplina"]).collect()[0]["did"]
    m10, m11 = 200.0, 190.0
    m00, m01 = (420.0 + 200.0) / 3, 215.0
    assert math.isclose(did, (m11 - m10) - (m01 - m00))


def test_poisson_weights_have_unit_mean(spark):
    from pyspark.sql import functions as F

    from panelspark.plans.resampling import uniform_hash

    df = spark.range(200000).select(poisson_one(uniform_hash(9, F.col("id"))).alias("w"))
    mean, var = df.agg(F.avg("w"), F.var_samp("w")).collect()[0]
    assert abs(mean - 1) < 0.01 and abs(var - 1) < 0.02
