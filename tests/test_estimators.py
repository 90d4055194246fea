"""Estimators against an unbalanced fixture with known values and a dense
NumPy oracle."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.functions.distributions import f_upper_tail, normal_two_sided, t_two_sided
from panelspark.operators.fixed_effects import absorb_slope, twfe
from panelspark.operators.regression import durbin_watson, ols, wald_test
from panelspark.plans.did import DID_REGRESSORS, add_did_flags

# Unbalanced panel: unit -> {year: outcome}; units 1 and 2 are treated.
PANEL = {
    1: {2017: 200, 2019: 204, 2021: 197, 2023: 203},
    2: {2017: 190, 2019: 196, 2021: 186},
    3: {2017: 220, 2019: 225, 2021: 223, 2023: 227},
    4: {2019: 232, 2021: 231, 2023: 236},
    5: {2017: 210, 2019: 213, 2021: 212, 2023: 215},
    6: {2019: 240},
}
TREATED = {1, 2}


@pytest.fixture(scope="module")
def panel(spark):
    rows = [("LP", y, u, float(v), int(u in TREATED)) for u, ys in PANEL.items() for y, v in ys.items()]
    df = spark.createDataFrame(rows, "disciplina string, ano int, id_municipio long, media double, sem_estrategia int")
    return add_did_flags(df)


@pytest.fixture(scope="module")
def did_fit(panel):
    return ols(panel, "media", DID_REGRESSORS, cluster="id_municipio", by=["disciplina"],
               keep=["id_municipio", "ano"])


def close(a, b, tol=1e-5):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_pooled_did_matches_fixture(did_fit):
    coefs = {r["term"]: r for r in did_fit.coefficients().collect()}
    expected = {"Intercept": (224.222222, 5.709377), "sem_estrategia": (-25.622222, 6.859130),
                "pos": (-2.222222, 2.457027), "did": (-4.877778, 2.605009)}
    for term, (est, se) in expected.items():
        assert close(coefs[term]["estimate"], est)
        assert close(coefs[term]["std_error"], se)
    assert close(coefs["did"]["p_value"], 0.061143)


def test_fit_statistics_match_fixture(did_fit):
    s = did_fit.segments.collect()[0]
    assert close(s["ssr"], 1261.255556) and close(s["r_squared"], 0.725223)
    assert close(s["adj_r_squared"], 0.670268)
    assert close(s["log_likelihood"], -66.816360) and close(s["aic"], 141.632720)
    assert close(s["bic"], 145.410476)
    assert close(s["skew"], 0.021989, 1e-4) and close(s["kurtosis"], 2.082952)
    assert close(s["condition_number"], 5.977215)


def test_wald_and_durbin_watson(did_fit):
    w = wald_test(did_fit, DID_REGRESSORS).collect()[0]
    assert close(w["f_stat"], 23.322352) and w["df_den"] == 5
    dw = durbin_watson(did_fit, ["id_municipio", "ano"]).collect()[0]
    assert close(dw["durbin_watson"], 1.273954)
    # Buckets that split the units give the same statistic.
    dw2 = durbin_watson(did_fit, ["id_municipio", "ano"], buckets=3).collect()[0]
    assert close(dw2["durbin_watson"], 1.273954)


def test_twfe_is_exact_on_unbalanced_panel(panel):
    fe = twfe(panel, "media", ["did"], unit="id_municipio", time="ano", by=["disciplina"], scale="none")
    seg = fe.fit.segments.collect()[0]
    pos = len(fe.dummies)
    assert close(seg["beta"][pos], -5.670407)
    assert not close(seg["beta"][pos], -7.880486)
    assert close(seg["ssr"], 13.899522)
    assert close(seg["std_errors"][pos], 1.140527)
    scaled = twfe(panel, "media", ["did"], unit="id_municipio", time="ano", by=["disciplina"], scale="df")
    seg = scaled.fit.segments.collect()[0]
    assert close(seg["std_errors"][pos], 1.657147)


def test_iterative_absorption_converges_to_twfe(panel):
    found = absorb_slope(panel, "media", "did", unit="id_municipio", time="ano", by=["disciplina"]).where("disciplina = 'LP'").head()
    assert found["converged"] and close(found["estimate"], -5.670407)


def test_singular_design_gives_null(spark):
    # No treated row in the post period: the did cell is empty.
    rows = [("LP", 2019, 1, 200.0, 1), ("LP", 2021, 2, 210.0, 0), ("LP", 2019, 2, 205.0, 0),
            ("LP", 2019, 3, 207.0, 0), ("LP", 2021, 3, 209.0, 0)]
    df = add_did_flags(spark.createDataFrame(rows, "disciplina string, ano int, id_municipio long, "
                                                   "media double, sem_estrategia int"))
    fit = ols(df, "media", DID_REGRESSORS, cluster="id_municipio", by=["disciplina"])
    coefs = fit.coefficients().collect()
    assert len(coefs) == 4 and all(r["estimate"] is None for r in coefs)


def test_ols_matches_dense_numpy(spark):
    rng = np.random.default_rng(7)
    n, g = 400, 37
    x1, x2 = rng.normal(size=n), rng.normal(size=n) * 10 + 50
    cl = rng.integers(0, g, size=n)
    y = 1.5 + 2 * x1 - 0.3 * x2 + rng.normal(size=n) + cl * 0.1
    df = spark.createDataFrame([(int(c), float(a), float(b), float(v)) for c, a, b, v in zip(cl, x1, x2, y)],
                               "c long, x1 double, x2 double, y double")
    fit = ols(df, "y", ["x1", "x2"], cluster="c")
    got = fit.coefficients().collect()
    X = np.column_stack([np.ones(n), x1, x2])
    inv = np.linalg.inv(X.T @ X)
    b = inv @ X.T @ y
    e = y - X @ b
    meat = sum(np.outer(X[cl == k].T @ e[cl == k], X[cl == k].T @ e[cl == k]) for k in np.unique(cl))
    G = len(np.unique(cl))
    V = G / (G - 1) * (n - 1) / (n - 3) * inv @ meat @ inv
    for i, r in enumerate(got):
        assert close(r["estimate"], b[i], 1e-8)
        assert close(r["std_error"], math.sqrt(V[i, i]), 1e-8)


def test_tail_probabilities():
    assert close(normal_two_sided(1.959964), 0.05, 1e-6)
    # t with 10 df: P(|T| > 2.228139) = 0.05.
    assert close(t_two_sided(2.228139, 10), 0.05, 1e-5)
    # F(3, 30): upper 5% point is 2.922277.
    assert close(f_upper_tail(2.922277, 3, 30), 0.05, 1e-5)
    # Very small tails keep relative precision.
    p = f_upper_tail(221.0, 3, 5560)
    assert 0 < p < 1e-100 and math.isfinite(math.log(p))


def test_closed_form_did_matches_fixture(panel):
    from panelspark.operators.pooled_did import pooled_did

    table = pooled_did(panel, "media", "sem_estrategia", "pos", "id_municipio", by=["disciplina"],
                       terms=["Intercept", *DID_REGRESSORS])
    coefs = {r["term"]: r for r in table.collect()}
    expected = {"Intercept": (224.222222, 5.709377), "sem_estrategia": (-25.622222, 6.859130),
                "pos": (-2.222222, 2.457027), "did": (-4.877778, 2.605009)}
    for term, (est, se) in expected.items():
        assert close(coefs[term]["estimate"], est)
        assert close(coefs[term]["std_error"], se)
    assert close(coefs["did"]["p_value"], 0.061143)


def test_closed_form_did_empty_cell_is_null(spark):
    from panelspark.operators.pooled_did import pooled_did

    # No treated row in the post period: the did cell is empty.
    rows = [("LP", 2019, 1, 200.0, 1), ("LP", 2021, 2, 210.0, 0), ("LP", 2019, 2, 205.0, 0),
            ("LP", 2019, 3, 207.0, 0), ("LP", 2021, 3, 209.0, 0)]
    df = add_did_flags(spark.createDataFrame(rows, "disciplina string, ano int, id_municipio long, "
                                                   "media double, sem_estrategia int"))
    table = pooled_did(df, "media", "sem_estrategia", "pos", "id_municipio", by=["disciplina"]).collect()
    assert len(table) == 4 and all(r["estimate"] is None and r["std_error"] is None for r in table)


def test_closed_form_did_equals_sandwich_on_tables(spark, sf001):
    from panelspark.operators.pooled_did import pooled_did
    from panelspark.plans.did import did_coefficients, fit_did, model_input_frame

    rows = model_input_frame(spark, sf001)
    closed = {(r["disciplina"], r["term"]): r for r in pooled_did(
        rows, "media", "sem_estrategia", "pos", "id_municipio", by=["disciplina"],
        terms=["Intercept", *DID_REGRESSORS]).collect()}
    general = did_coefficients(fit_did(rows)).collect()
    assert len(closed) == len(general) > 0
    for r in general:
        c = closed[(r["disciplina"], r["term"])]
        for col in ["estimate", "std_error", "z", "p_value", "ci_lower", "ci_upper"]:
            assert close(c[col], r[col], 1e-9), (r["term"], col, c[col], r[col])


def _k2_reference(n, s, k):
    """D'Agostino-Pearson K^2 evaluated directly in floating point."""
    y = s * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    b2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (b2 - 1)) - 1
    z1 = math.asinh(y * math.sqrt((w2 - 1) / 2)) / math.sqrt(math.log(w2) / 2)
    x = (k - 3 * (n - 1) / (n + 1)) / math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))
    r = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + (8 / r) * (2 / r + math.sqrt(1 + 4 / (r * r)))
    t = (1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4)))
    z2 = (1 - 2 / (9 * a) - math.copysign(abs(t) ** (1 / 3), t)) / math.sqrt(2 / (9 * a))
    return z1 * z1 + z2 * z2


def test_omnibus_matches_formula_and_published_summaries(spark):
    from panelspark.operators.regression import with_omnibus

    cases = [(38535, -0.201, 2.948), (38535, -0.003, 3.113), (20, 0.8, 4.5), (9, -1.2, 1.6), (7, 0.5, 3.0)]
    df = spark.createDataFrame(cases, "n long, s double, k double")
    got = {r["n"] * 1000 + round(r["s"] * 1000): r for r in with_omnibus(df, "n", "s", "k").collect()}
    for n, s, k in cases:
        row = got[n * 1000 + round(s * 1000)]
        if n < 8:
            assert row["omnibus"] is None and row["omnibus_p_value"] is None
            continue
        expected = _k2_reference(n, s, k)
        assert close(row["omnibus"], expected, 1e-10)
        assert close(row["omnibus_p_value"], math.exp(-expected / 2), 1e-10)
    # Published omnibus values (260.198 and 18.495) agree within the rounding
    # of the printed skew and kurtosis.
    assert abs(got[38535 * 1000 - 201]["omnibus"] - 260.198) / 260.198 < 0.02
    assert abs(got[38535 * 1000 - 3]["omnibus"] - 18.495) / 18.495 < 0.05
    assert set(with_omnibus(df, "n", "s", "k").columns) == {"n", "s", "k", "omnibus", "omnibus_p_value"}


def test_closed_form_did_segments_and_odd_rows_match_numpy(spark):
    from panelspark.operators.pooled_did import pooled_did

    rng = np.random.default_rng(11)
    rows = []
    for seg in ["A", "B", None]:
        for unit in range(12):
            treated = int(unit < 4)
            for year in [2017, 2019, 2021, 2023]:
                y = 200 + 5 * treated - 3 * treated * (year == 2021) + rng.normal() * 4 + unit
                rows.append((seg, year, unit, float(y), treated))
    # Rows without an outcome or a cluster are dropped before counting.
    rows += [("A", 2019, 99, None, 0), ("B", 2021, None, 210.0, 1), ("A", 2019, 3, None, 1)]
    df = add_did_flags(spark.createDataFrame(rows, "seg string, ano int, id_municipio long, "
                                                   "media double, sem_estrategia int"))
    got = {(r["seg"], r["term"]): r for r in pooled_did(
        df, "media", "sem_estrategia", "pos", "id_municipio", by=["seg"],
        terms=["Intercept", *DID_REGRESSORS]).collect()}
    assert len(got) == 12
    for seg in ["A", "B", None]:
        part = [r for r in rows[:144] if r[0] == seg]
        d = np.array([r[4] for r in part], dtype=float)
        p = np.array([float(r[1] == 2021) for r in part])
        X = np.column_stack([np.ones(len(part)), d, p, d * p])
        y = np.array([r[3] for r in part])
        cl = np.array([r[2] for r in part])
        inv = np.linalg.inv(X.T @ X)
        b = inv @ X.T @ y
        e = y - X @ b
        meat = sum(np.outer(X[cl == k].T @ e[cl == k], X[cl == k].T @ e[cl == k]) for k in np.unique(cl))
        n, g = len(part), len(np.unique(cl))
        V = g / (g - 1) * (n - 1) / (n - 4) * inv @ meat @ inv
        for i, term in enumerate(["Intercept", *DID_REGRESSORS]):
            assert close(got[(seg, term)]["estimate"], b[i], 1e-9)
            assert close(got[(seg, term)]["std_error"], math.sqrt(V[i, i]), 1e-9)


def test_did_diagnostics_on_tables_match_numpy(spark, sf001):
    from panelspark.plans import did as did_plans

    pdf = did_plans.model_input_frame(spark, sf001).toPandas()
    fit_stats = {r["disciplina"]: r for r in did_plans.did_fit_statistics(spark, sf001).collect()}
    normality = {r["disciplina"]: r for r in did_plans.residual_normality(spark, sf001).collect()}
    dw = {r["disciplina"]: r["durbin_watson"] for r in did_plans.durbin_watson(spark, sf001).collect()}
    cond = {r["disciplina"]: r["condition_number"] for r in did_plans.condition_number(spark, sf001).collect()}
    assert set(fit_stats) == set(pdf["disciplina"]) and len(fit_stats) > 0
    for subject, part in pdf.groupby("disciplina"):
        part = part.sort_values(["id_municipio", "ano"])
        X = np.column_stack([np.ones(len(part)), part["sem_estrategia"], part["pos"], part["did"]]).astype(float)
        y = part["media"].to_numpy(dtype=float)
        b = np.linalg.solve(X.T @ X, X.T @ y)
        e = y - X @ b
        n = len(e)
        ssr = float(e @ e)
        tss = float(((y - y.mean()) ** 2).sum())
        ll = -n / 2 * (math.log(2 * math.pi * ssr / n) + 1)
        s = fit_stats[subject]
        assert s["n_obs"] == n and s["n_clusters"] == part["id_municipio"].nunique()
        assert close(s["r_squared"], 1 - ssr / tss, 1e-9)
        assert close(s["log_likelihood"], ll, 1e-9)
        assert close(s["bic"], -2 * ll + 4 * math.log(n), 1e-9)
        m2 = float((e ** 2).mean())
        skew = float((e ** 3).mean()) / m2 ** 1.5
        kurt = float((e ** 4).mean()) / m2 ** 2
        assert close(normality[subject]["skew"], skew, 1e-7)
        assert close(normality[subject]["kurtosis"], kurt, 1e-9)
        assert close(normality[subject]["omnibus"], _k2_reference(n, skew, kurt), 1e-6)
        assert close(dw[subject], float((np.diff(e) ** 2).sum()) / ssr, 1e-9)
        eig = np.linalg.eigvalsh(X.T @ X)
        assert close(cond[subject], math.sqrt(eig.max() / eig.min()), 1e-9)


def test_normal_p_value_expression_matches_erfc(spark):
    from pyspark.sql import functions as F

    from panelspark.functions.distributions import normal_p_value

    values = [0.0, 1e-9, 0.3, -1.0, 1.959964, -2.8284, 2.8285, 3.5, -5.0, 8.0, 12.5, 20.0, 30.0, 37.5, 38.4]
    values += [i / 7.0 for i in range(1, 300)]
    df = spark.createDataFrame([(v,) for v in values], "z double")
    for row in df.select("z", normal_p_value("z").alias("p")).collect():
        expected = normal_two_sided(row["z"])
        if expected < 2.3e-308:
            # Subnormal results carry only a few significant bits.
            assert abs(row["p"] - expected) < 1e-320, (row["z"], row["p"], expected)
        else:
            assert math.isclose(row["p"], expected, rel_tol=2e-13), (row["z"], row["p"], expected)
    odd = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "z double")
    got = [r["p"] for r in odd.select(normal_p_value(F.col("z")).alias("p")).collect()]
    assert got == [None, None, 0.0, 0.0]
