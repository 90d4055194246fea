"""Difference-in-differences jobs against dense regressions on rows that
DuckDB selects from the source tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelspark.plans import did
from panelspark.plans.scores import SCORE_PANEL_BY_NETWORK_SQL, SCORE_PANEL_SQL
from panelspark.plans.survey import TREATED_COHORT_NO_RULE_SQL, TREATED_COHORT_SQL

TERMS = ["Intercept", "sem_estrategia", "pos", "did"]


def model_rows(duck, panel=SCORE_PANEL_SQL, cohort=TREATED_COHORT_SQL):
    """Panel rows with an outcome and the treated flag ``d``."""
    return duck.execute(f"""
        SELECT p.*, CAST(id_municipio IN (SELECT co_municipio FROM ({cohort})) AS INTEGER) AS d
        FROM ({panel}) p WHERE media IS NOT NULL""").df()


def dense_fit(y, d, p, units):
    """Coefficients, unit-clustered covariance, residuals and design of the
    pooled model; None when it is not identified."""
    x = np.column_stack([np.ones(len(y)), d, p, d * p]).astype(float)
    if len(y) == 0 or np.linalg.matrix_rank(x) < 4:
        return None
    inverse = np.linalg.inv(x.T @ x)
    beta = inverse @ x.T @ y
    e = y - x @ beta
    _, at = np.unique(units, return_inverse=True)
    scores = np.zeros((at.max() + 1, 4))
    np.add.at(scores, at, x * e[:, None])
    n, g = len(y), len(scores)
    covariance = None
    if g > 1 and n > 4:
        covariance = g / (g - 1) * (n - 1) / (n - 4) * inverse @ scores.T @ scores @ inverse
    return beta, covariance, e, x, g


def close(a, b, rel=1e-7, absolute=1e-7):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=absolute))


def check_table(rows, parts, keys):
    """``rows`` hold the coefficients of each part: a key and its model rows."""
    found = {(*[r[k] for k in keys], r["term"]): r for r in rows}
    assert len(found) == len(rows) == 4 * len(parts)
    checked = 0
    for key, part, post in parts:
        fit = dense_fit(part["media"].to_numpy(), part["d"].to_numpy(), post.to_numpy().astype(int), part["id_municipio"].to_numpy())
        for i, term in enumerate(TERMS):
            r = found[(*key, term)]
            if fit is None:
                assert r["estimate"] is None and r["std_error"] is None
                continue
            beta, covariance = fit[:2]
            assert close(r["estimate"], beta[i]), (key, term)
            if covariance is not None:
                assert close(r["std_error"], math.sqrt(max(covariance[i, i], 0.0)), absolute=1e-6), (key, term)
                if r["std_error"]:
                    assert close(r["p_value"], math.erfc(abs(r["z"]) / math.sqrt(2)))
            checked += 1
    assert checked


def test_alternative_cohort(spark, sf001, duck):
    rows = model_rows(duck, cohort=TREATED_COHORT_NO_RULE_SQL)
    check_table(did.did_estimate_no_rule(spark, sf001).collect(),
                [((s,), part, part["ano"] == 2021) for s, part in rows.groupby("disciplina")], ["disciplina"])


def test_post_windows(spark, sf001, duck):
    years = {"2021": [2021], "2023": [2023], "2021+2023": [2021, 2023]}
    parts = [((w, s), part, part["ano"].isin(y)) for s, part in model_rows(duck).groupby("disciplina") for w, y in years.items()]
    check_table(did.did_post_windows(spark, sf001).collect(), parts, ["window", "disciplina"])


def test_placebo_uses_earlier_years_only(spark, sf001, duck):
    rows = model_rows(duck).query("ano <= 2019")
    check_table(did.placebo_did(spark, sf001).collect(),
                [((s,), part, part["ano"] == 2019) for s, part in rows.groupby("disciplina")], ["disciplina"])


def test_networks(spark, sf001, duck):
    rows = model_rows(duck, panel=SCORE_PANEL_BY_NETWORK_SQL)
    parts = [(k, part, part["ano"] == 2021) for k, part in rows.groupby(["disciplina", "rede"])]
    check_table(did.did_by_network(spark, sf001).collect(), parts, ["disciplina", "rede"])


def test_grades(spark, sf001, duck):
    panel = SCORE_PANEL_SQL.replace("SELECT disciplina,", "SELECT disciplina, serie,").replace(
        "GROUP BY disciplina,", "GROUP BY disciplina, serie,")
    parts = [(k, part, part["ano"] == 2021) for k, part in model_rows(duck, panel=panel).groupby(["disciplina", "serie"])]
    check_table(did.did_by_grade(spark, sf001).collect(), parts, ["disciplina", "serie"])


def test_states(spark, sf001, duck):
    states = duck.execute("SELECT id_municipio, min(sigla_uf) AS uf FROM population_total GROUP BY 1").df()
    rows = model_rows(duck).merge(states, on="id_municipio")
    parts = [(k, part, part["ano"] == 2021) for k, part in rows.groupby(["disciplina", "uf"])]
    check_table(did.did_by_state(spark, sf001).collect(), parts, ["disciplina", "sigla_uf"])


@pytest.fixture(scope="module")
def dense(duck):
    return {s: (part, dense_fit(part["media"].to_numpy(), part["d"].to_numpy(), (part["ano"] == 2021).to_numpy().astype(int),
                                part["id_municipio"].to_numpy())) for s, part in model_rows(duck).groupby("disciplina")}


def test_fit_statistics(spark, sf001, dense):
    rows = did.did_fit_statistics(spark, sf001).collect()
    assert {r["disciplina"] for r in rows} == set(dense)
    for r in rows:
        part, (_, _, e, _, g) = dense[r["disciplina"]]
        n, ssr, y = len(part), float(e @ e), part["media"].to_numpy()
        r2 = 1 - ssr / float(((y - y.mean()) ** 2).sum())
        loglik = -n / 2 * (math.log(2 * math.pi * ssr / n) + 1)
        assert (r["n_obs"], r["n_clusters"], r["df_model"], r["df_resid"]) == (n, g, 3, n - 4)
        assert close(r["r_squared"], r2) and close(r["adj_r_squared"], 1 - (1 - r2) * (n - 1) / (n - 4))
        assert close(r["log_likelihood"], loglik)
        assert close(r["aic"], -2 * loglik + 8) and close(r["bic"], -2 * loglik + 4 * math.log(n))


def test_normality_wald_and_condition_number(spark, sf001, dense):
    normality = {r["disciplina"]: r for r in did.residual_normality(spark, sf001).collect()}
    wald = {r["disciplina"]: r for r in did.did_wald_test(spark, sf001).collect()}
    condition = {r["disciplina"]: r["condition_number"] for r in did.condition_number(spark, sf001).collect()}
    assert set(normality) == set(wald) == set(condition) == set(dense)
    for subject, (_, (beta, covariance, e, x, g)) in dense.items():
        m2 = (e ** 2).mean()
        skew, kurtosis = (e ** 3).mean() / m2 ** 1.5, (e ** 4).mean() / m2 ** 2
        r = normality[subject]
        assert close(r["skew"], skew) and close(r["kurtosis"], kurtosis)
        assert close(r["jarque_bera"], len(e) / 6 * (skew ** 2 + (kurtosis - 3) ** 2 / 4))
        f = beta[1:] @ np.linalg.solve(covariance[1:, 1:], beta[1:]) / 3
        assert close(wald[subject]["f_stat"], f, rel=1e-6) and wald[subject]["df_den"] == g - 1
        assert close(condition[subject], np.linalg.cond(x))


def test_stored_results_are_the_estimate(spark, sf001, dense):
    rows = did.did_results_write(spark, sf001).collect()
    check_table(rows, [((s,), part, part["ano"] == 2021) for s, (part, _) in dense.items()], ["disciplina"])


def test_preview_lists_the_first_rows(spark, sf001, duck):
    rows = model_rows(duck).sort_values(["disciplina", "id_municipio", "ano"]).groupby("disciplina").head(5)
    got = sorted(did.panel_preview(spark, sf001).collect(), key=lambda r: (r["disciplina"], r["rank"]))
    assert [(r["disciplina"], r["id_municipio"], r["ano"], r["media"], r["sem_estrategia"]) for r in got] == [
        (r.disciplina, r.id_municipio, r.ano, r.media, r.d) for r in rows.itertuples()]
    assert all(r["pos"] == int(r["ano"] == 2021) and r["did"] == r["pos"] * r["sem_estrategia"] for r in got)


def test_trends(spark, sf001, duck):
    rows = model_rows(duck, panel=SCORE_PANEL_BY_NETWORK_SQL)
    want = rows.groupby(["disciplina", "rede", "ano", "d"])["media"].agg(["mean", "count"])
    got = did.trends_by_network(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        mean, count = want.loc[(r["disciplina"], r["rede"], r["ano"], r["treated"])]
        assert close(r["mean_media"], mean) and r["n_rows"] == count


def test_quality_index_trend(spark, sf001, duck):
    want = {r[:3]: r[3:] for r in duck.execute(f"""
        SELECT anos_escolares, ano, CAST(id_municipio IN (SELECT co_municipio FROM ({TREATED_COHORT_SQL})) AS INTEGER),
               avg(ideb), count(*) FROM quality_index
        WHERE rede IN ('municipal', 'estadual') AND ideb IS NOT NULL GROUP BY ALL""").fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in did.ideb_trend(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(close(got[k][0], want[k][0]) and got[k][1] == want[k][1] for k in want)


def test_report_stars_and_direction(spark, sf001):
    effect = {r["disciplina"]: r for r in did.did_estimate(spark, sf001).where("term = 'did'").collect()}
    for r in did.did_significance_report(spark, sf001).collect():
        p, estimate = effect[r["disciplina"]]["p_value"], effect[r["disciplina"]]["estimate"]
        assert r["stars"].count("*") == (p < 0.01) + (p < 0.05) + (p < 0.1)
        assert close(r["estimate"], estimate) and close(r["magnitude"], abs(estimate))
