"""DiD variants fitted as one segmented job, against fitting each variant
separately."""

from __future__ import annotations

import math

from panelspark.plans.did import (
    COHORT_CUTOFFS,
    MODEL_COLUMNS,
    add_did_flags,
    did_cohort_sensitivity,
    did_estimate,
    did_table,
    flag_cohort,
)
from panelspark.plans.scores import outcome_rows
from panelspark.plans.survey import clean_survey, cohort
from panelspark.sources.tables import read_table

STATS = ["estimate", "std_error", "z", "p_value"]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_cohort_sensitivity_equals_separate_fits(spark, sf001):
    got = {(r["cutoff"], r["disciplina"], r["term"]): r for r in did_cohort_sensitivity(spark, sf001).collect()}
    clean = clean_survey(read_table(spark, sf001, "survey_sheet"))
    for cutoff in COHORT_CUTOFFS:
        units = cohort(clean, "perc_quest_3_s", "<", cutoff)
        rows = add_did_flags(flag_cohort(outcome_rows(spark, sf001), units)).select(*MODEL_COLUMNS)
        expected = did_table(rows, with_interval=False).collect()
        assert expected
        for r in expected:
            g = got[(cutoff, r["disciplina"], r["term"])]
            for c in STATS:
                assert _same(g[c], r[c]), (cutoff, r["disciplina"], r["term"], c, g[c], r[c])
    assert len(got) == len(COHORT_CUTOFFS) * 2 * 4


def test_cohort_sensitivity_at_published_cutoff_is_did_estimate(spark, sf001):
    got = {(r["disciplina"], r["term"]): r for r in did_cohort_sensitivity(spark, sf001, cutoffs=(20.0,)).collect()}
    for r in did_estimate(spark, sf001).collect():
        for c in STATS:
            assert _same(got[(r["disciplina"], r["term"])][c], r[c])


def _lsdv_did(part):
    """DiD slope and unit-clustered error from a dense regression on did with
    one dummy per unit and per year (first year dropped), scaled by
    n / (n - G - T); None when did is explained by the dummies."""
    import numpy as np

    units = sorted(part["id_municipio"].unique())
    years = sorted(part["ano"].unique())
    u_idx = {u: i for i, u in enumerate(units)}
    y_idx = {y: i for i, y in enumerate(years)}
    n, g, t = len(part), len(units), len(years)
    X = np.zeros((n, g + t))
    for row, (u, yr, d) in enumerate(zip(part["id_municipio"], part["ano"], part["did"])):
        X[row, u_idx[u]] = 1.0
        if y_idx[yr] > 0:
            X[row, g + y_idx[yr] - 1] = 1.0
        X[row, g + t - 1] = float(d)
    y = part["media"].to_numpy(dtype=float)
    rank_without = np.linalg.matrix_rank(X[:, :-1])
    if np.linalg.matrix_rank(X) == rank_without:
        return None, None
    pinv = np.linalg.pinv(X.T @ X)
    b = pinv @ X.T @ y
    e = y - X @ b
    cl = part["id_municipio"].to_numpy()
    meat = sum(np.outer(X[cl == k].T @ e[cl == k], X[cl == k].T @ e[cl == k]) for k in units)
    V = n / (n - g - t) * pinv @ meat @ pinv
    return float(b[-1]), math.sqrt(V[-1, -1])


def test_twfe_by_network_matches_dummy_regression(spark, sf001):
    from panelspark.plans.did import network_model_input
    from panelspark.plans.fixed_effects import twfe_by_network

    pdf = network_model_input(spark, sf001).toPandas()
    got = {(r["disciplina"], r["rede"]): r for r in twfe_by_network(spark, sf001).collect()}
    assert set(got) == set(zip(pdf["disciplina"], pdf["rede"]))
    checked = 0
    for (subject, network), part in pdf.groupby(["disciplina", "rede"]):
        r = got[(subject, network)]
        assert r["n_obs"] == len(part) and r["n_units"] == part["id_municipio"].nunique()
        assert r["n_periods"] == part["ano"].nunique()
        est, se = _lsdv_did(part)
        if est is None:
            assert r["estimate"] is None
            continue
        assert math.isclose(r["estimate"], est, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(r["std_error"], se, rel_tol=1e-6)
        checked += 1
    assert checked > 0


def test_leave_one_state_out_equals_fits_without_each_state(spark, sf001):
    from pyspark.sql import functions as F

    from panelspark.plans.did import did_leave_one_state_out, model_input_frame, unit_states

    got = {(r["left_out_state"], r["disciplina"], r["term"]): r
           for r in did_leave_one_state_out(spark, sf001).collect()}
    rows = model_input_frame(spark, sf001).join(unit_states(spark, sf001), "id_municipio", "left")
    states = sorted(r[0] for r in rows.select("sigla_uf").where(F.col("sigla_uf").isNotNull()).distinct().collect())
    assert {k[0] for k in got} == set(states)
    for state in states[:4]:
        kept = rows.where(F.col("sigla_uf").isNull() | (F.col("sigla_uf") != state))
        for r in did_table(kept, with_interval=False).collect():
            g = got[(state, r["disciplina"], r["term"])]
            for c in STATS:
                assert _same(g[c], r[c]), (state, r["term"], c, g[c], r[c])


def test_event_study_by_network_matches_dummy_regression(spark, sf001):
    import numpy as np

    from panelspark.plans.did import network_model_input
    from panelspark.plans.fixed_effects import REFERENCE_YEAR, event_study_by_network

    pdf = network_model_input(spark, sf001).toPandas()
    got = {(r["disciplina"], r["rede"], r["ano"]): r for r in event_study_by_network(spark, sf001).collect()}
    years = sorted(pdf["ano"].unique())
    events = [y for y in years if y != REFERENCE_YEAR]
    assert len(got) == pdf.groupby(["disciplina", "rede"]).ngroups * len(events)
    checked = 0
    for (subject, network), part in pdf.groupby(["disciplina", "rede"]):
        units = sorted(part["id_municipio"].unique())
        cl = part["id_municipio"].to_numpy()
        yr = part["ano"].to_numpy()
        treated = part["sem_estrategia"].to_numpy(dtype=float)
        cols = [(cl == u).astype(float) for u in units]
        cols += [(yr == y).astype(float) for y in years[1:]]
        cols += [treated * (yr == y) for y in events]
        kept, basis = [], np.zeros((len(part), 0))
        for j, c in enumerate(cols):
            trial = np.column_stack([basis, c])
            if np.linalg.matrix_rank(trial, tol=1e-8 * max(1.0, np.abs(trial).max())) > basis.shape[1]:
                kept.append(j)
                basis = trial
        X = basis
        y = part["media"].to_numpy(dtype=float)
        inv = np.linalg.inv(X.T @ X)
        b = inv @ X.T @ y
        e = y - X @ b
        meat = sum(np.outer(X[cl == u].T @ e[cl == u], X[cl == u].T @ e[cl == u]) for u in units)
        n = len(y)
        # With no residual degrees of freedom (or one unit) there is no error.
        V = n / (n - X.shape[1]) * inv @ meat @ inv if n > X.shape[1] and len(units) >= 2 else None
        first_event = len(units) + len(years) - 1
        for i, y_event in enumerate(events):
            r = got[(subject, network, int(y_event))]
            j = first_event + i
            if j not in kept:
                assert r["estimate"] is None and r["std_error"] is None
                continue
            pos = kept.index(j)
            assert math.isclose(r["estimate"], b[pos], rel_tol=1e-6, abs_tol=1e-8)
            if V is None:
                assert r["std_error"] is None
                continue
            assert math.isclose(r["std_error"], math.sqrt(V[pos, pos]), rel_tol=1e-6)
            checked += 1
    assert checked > 0
