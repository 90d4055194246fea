"""Errors for few treated units against dense matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelspark.functions.distributions import t_quantile_975, t_two_sided
from panelspark.operators.few_clusters import few_cluster_did
from panelspark.plans import did

SCHEMA = "subject string, id long, y double, treated int, post int"


def dense_inference(rows) -> tuple:
    """Effect, error and degrees of freedom from the full hat matrix."""
    unit, y, d, p = (np.array([r[i] for r in rows], float) for i in range(1, 5))
    x = np.column_stack([np.ones(len(y)), d, p, d * p])
    bread = np.linalg.inv(x.T @ x)
    beta = bread @ x.T @ y
    left = np.eye(len(y)) - x @ bread @ x.T
    residual, variance, vectors = y - x @ beta, 0.0, []
    for g in np.unique(unit):
        at = np.flatnonzero(unit == g)
        values, basis = np.linalg.eigh(left[np.ix_(at, at)])
        v = basis @ np.diag(values ** -0.5) @ basis.T @ x[at] @ bread[:, 3]
        variance += (v @ residual[at]) ** 2
        vectors.append(left[:, at] @ v)
    products = np.array(vectors) @ np.array(vectors).T
    return beta[3], math.sqrt(variance), np.trace(products) ** 2 / (products ** 2).sum()


def made_up_panel(seed: int, treated: int, subject: str):
    random = np.random.default_rng(seed)
    return [(subject, int(u), float(random.normal(200 + u, 9)), int(u < treated), int(t == 3))
            for u in range(14) for t in range(5) if random.random() < 0.8 or u < 2]


def test_errors_equal_dense_matrices(spark):
    rows = made_up_panel(1, 2, "a") + made_up_panel(2, 5, "b")
    found = {r["subject"]: r for r in few_cluster_did(spark.createDataFrame(rows, SCHEMA), "y", "treated", "post", "id", ["subject"]).collect()}
    for subject, treated in (("a", 2), ("b", 5)):
        r = found[subject]
        estimate, error, df = dense_inference([x for x in rows if x[0] == subject])
        assert r["n_treated"] == treated and (r["estimate"], r["std_error"], r["df"]) == pytest.approx((estimate, error, df), rel=1e-9)
        assert r["p_value"] == pytest.approx(t_two_sided(estimate / error, df), rel=1e-9)
        assert r["ci_upper"] - r["estimate"] == pytest.approx(error * t_quantile_975(df), rel=1e-9)


def test_cells_that_allow_no_inference(spark):
    alone, empty = made_up_panel(3, 1, "alone"), made_up_panel(4, 0, "empty")
    exact = [("exact", u, 5.0 + 2.0 * (u < 3) * (t == 1), int(u < 3), int(t == 1)) for u in range(8) for t in range(2)]
    table = spark.createDataFrame(alone + empty + exact, SCHEMA)
    found = {r["subject"]: r for r in few_cluster_did(table, "y", "treated", "post", "id", ["subject"]).collect()}
    assert found["alone"]["n_treated"] == 1 and found["alone"]["estimate"] is not None and list(found["alone"])[3:] == [None] * 5
    assert found["empty"]["n_treated"] == 0 and list(found["empty"])[2:] == [None] * 6
    assert found["exact"]["estimate"] == pytest.approx(2.0) and found["exact"]["std_error"] == 0.0 and found["exact"]["p_value"] is None
    assert few_cluster_did(table.limit(0), "y", "treated", "post", "id", ["subject"]).count() == 0


def test_the_study_has_wider_intervals(spark, sf001):
    usual = {r["disciplina"]: r for r in did.did_estimate(spark, sf001).where("term = 'did'").collect()}
    for r in did.did_few_treated_inference(spark, sf001).collect():
        assert r["estimate"] == pytest.approx(usual[r["disciplina"]]["estimate"])
        assert r["ci_upper"] - r["ci_lower"] > usual[r["disciplina"]]["ci_upper"] - usual[r["disciplina"]]["ci_lower"]
