"""Staggered, pupil-weighted and many-outcome DiD, and the covariate table's
losses, against SQL and dense regressions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from panelspark.plans import covariates, outcomes
from panelspark.plans.scores import CURRENT_SCORES_SQL, SCORE_PANEL_SQL
from panelspark.plans.survey import TREATED_COHORT_SQL
from tests.helpers import assert_same_rows, duck_rows, rows_of
from tests.test_did_values import TERMS, close, dense_fit


def test_staggered_estimates(spark, sf001, duck):
    expected = duck_rows(duck, outcomes.STAGGERED_ADOPTION_SQL)
    assert expected
    assert_same_rows(rows_of(outcomes.staggered_adoption_did(spark, sf001)), expected)


def weighted_rows(duck):
    return duck.execute(f"""
        SELECT disciplina, ano, id_municipio, sum(alunos_avaliados) AS w, sum(media * alunos_avaliados) / sum(alunos_avaliados) AS y,
               CAST(id_municipio IN (SELECT co_municipio FROM ({TREATED_COHORT_SQL})) AS INTEGER) AS d
        FROM ({CURRENT_SCORES_SQL}) JOIN assessment_participation USING (ano, id_municipio, rede, serie)
        WHERE localizacao = 'total' AND serie IN (5, 9) AND media IS NOT NULL AND alunos_avaliados > 0
          AND rede IN ('federal', 'estadual', 'municipal', 'privada') AND disciplina IN ('LP', 'MT')
        GROUP BY ALL""").df()


def test_pupil_weighted_fit(spark, sf001, duck):
    found = {(r["disciplina"], r["term"]): r for r in outcomes.pupil_weighted_did(spark, sf001).collect()}
    parts = list(weighted_rows(duck).groupby("disciplina"))
    assert len(found) == 4 * len(parts) == 8
    for subject, part in parts:
        y, w, d, p = (part[c].to_numpy(float) for c in ("y", "w", "d", "ano"))
        p = (p == 2021).astype(float)
        x = np.column_stack([np.ones(len(y)), d, p, d * p])
        inverse = np.linalg.inv(x.T @ (x * w[:, None]))
        beta = inverse @ x.T @ (w * y)
        _, at = np.unique(part["id_municipio"], return_inverse=True)
        scores = np.zeros((at.max() + 1, 4))
        np.add.at(scores, at, x * (w * (y - x @ beta))[:, None])
        n, g = len(y), len(scores)
        covariance = g / (g - 1) * (n - 1) / (n - 4) * inverse @ scores.T @ scores @ inverse
        for i, term in enumerate(TERMS):
            row = found[subject, term]
            assert close(row["estimate"], beta[i]) and close(row["std_error"], math.sqrt(covariance[i, i]))


def test_outcome_battery(spark, sf001, duck):
    mean = "SELECT '{0}' AS outcome, ano, id_municipio, avg({0}) AS y FROM {1} WHERE {2} GROUP BY ALL"
    public = "rede IN ('municipal', 'estadual', 'federal') AND anos_escolares IN ('iniciais (1-5)', 'finais (6-9)')"
    real = "localizacao = 'total' AND rede IN ('federal', 'estadual', 'municipal', 'privada')"
    rows = duck.execute(f"""
        SELECT *, CAST(id_municipio IN (SELECT co_municipio FROM ({TREATED_COHORT_SQL})) AS INTEGER) AS d FROM (
        SELECT 'media_' || lower(disciplina) AS outcome, ano, id_municipio, media AS y FROM ({SCORE_PANEL_SQL})
        UNION ALL {mean.format('taxa_aprovacao', 'quality_index', public)}
        UNION ALL {mean.format('ideb', 'quality_index', public)}
        UNION ALL {mean.format('tdi_ef', 'teaching_indicators', real)}
        UNION ALL {mean.format('had_ef', 'teaching_indicators', real)}
        UNION ALL SELECT 'log_enrolments', ano, id_municipio, ln(count(DISTINCT id_matricula)) FROM enrolments
                  WHERE rede IN ('1', '2', '3', '4') AND (CAST(etapa_ensino AS INTEGER) BETWEEN 14 AND 21 OR etapa_ensino = '41') GROUP BY ALL)
        WHERE y IS NOT NULL AND ano <> 2020""").df()
    found = {r["outcome"]: r for r in outcomes.did_outcome_battery(spark, sf001).collect()}
    assert sorted(found) == sorted(outcomes.OUTCOMES)
    for outcome, part in rows.groupby("outcome"):
        row = found[outcome]
        assert row["n_obs"] == len(part)
        fit = dense_fit(part["y"].to_numpy(), part["d"].to_numpy(), (part["ano"] == 2021).to_numpy().astype(int),
                        part["id_municipio"].to_numpy())
        if fit is None:
            assert row["estimate"] is None and row["p_holm"] is None
        else:
            assert close(row["estimate"], fit[0][3]) and close(row["std_error"], math.sqrt(fit[1][3, 3]))
    tested = sorted((r["p_value"], r["p_holm"]) for r in found.values() if r["p_value"] is not None)
    least = 0.0
    for i, (p, adjusted) in enumerate(tested):
        least = max(least, min(1.0, p * (len(tested) - i)))
        assert close(adjusted, least)


def test_covariate_losses(spark, sf001):
    rows = covariates.covariate_join_loss(spark, sf001).collect()
    sources = {"internet_coverage": ["id_municipio", "rede"], "teacher_indicators_2019": ["id_municipio", "rede"],
               "inse_by_network": ["id_municipio", "rede"], "saeb_subject_pivot": ["id_municipio", "rede"],
               "primary_enrolment_ratio": ["id_municipio"], "gdp_per_capita": ["id_municipio"],
               "education_spending_per_capita": ["id_municipio"]}
    frames = {"saeb_subject_pivot": covariates.saeb_frame}
    base = {tuple(r) for r in covariates.ideb_rate_product(spark, sf001).select("id_municipio", "rede").collect()}
    present = {name: {tuple(r) for r in frames.get(name, getattr(covariates, name, None))(spark, sf001).select(*keys).collect()}
               for name, keys in sources.items()}
    missing = {pair: [s for s, keys in sources.items() if pair[:len(keys)] not in present[s]] for pair in base}
    treated = {r[0] for r in covariates.treated_units(spark, sf001).select("co_municipio").collect()}
    assert {(r["source"], r["tratamento"]) for r in rows} == {(s, int(u in treated)) for s in sources for u, _ in base}
    for r in rows:
        own = [m for (unit, _), m in missing.items() if (unit in treated) == bool(r["tratamento"])]
        assert tuple(r)[2:] == (len(own), sum(not m for m in own), sum(r["source"] in m for m in own), own.count([r["source"]]))
    kept = covariates.covariate_frame(spark, sf001).agg(F.count_distinct("id_municipio", "rede")).head()[0]
    assert kept == sum(r["n_kept"] for r in rows if r["source"] == "gdp_per_capita")
