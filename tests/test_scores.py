"""Current releases and outcome panels."""

from __future__ import annotations

import datetime as dt

import pytest

from panelspark.plans import scores
from panelspark.sources.schemas import ASSESSMENT_SCORES
from tests.helpers import assert_same_rows, duck_rows, rows_of


def test_latest_release_wins_and_null_stays(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 1)
    rows = [
        (2019, 1, "municipal", "total", 5, "LP", 200.0, t0),
        (2019, 1, "municipal", "total", 5, "LP", None, t1),
        (2019, 1, "municipal", "total", 5, "LP", None, t1),
        (2019, 1, "estadual", "total", 5, "LP", 210.0, t1),
        (2019, 1, "estadual", "total", 5, "LP", 190.0, t0),
    ]
    df = spark.createDataFrame(rows, ASSESSMENT_SCORES)
    out = {(r["rede"]): r["media"] for r in scores.current_scores(df).collect()}
    assert out == {"municipal": None, "estadual": 210.0}


def test_panel_rounds_half_away_from_zero(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [
        (2019, 1, "municipal", "total", 5, "LP", 200.01, t),
        (2019, 1, "estadual", "total", 9, "LP", 200.02, t),
        (2019, 1, "publica", "total", 9, "LP", 999.0, t),
        (2019, 1, "estadual", "urbana", 9, "LP", 999.0, t),
        (2019, 1, "estadual", "total", 12, "LP", 999.0, t),
    ]
    df = spark.createDataFrame(rows, ASSESSMENT_SCORES)
    out = scores.build_panel(scores.current_scores(df)).collect()
    assert len(out) == 1 and out[0]["media"] == 200.02


@pytest.mark.parametrize("job,sql", [
    (scores.score_releases_latest, scores.CURRENT_SCORES_SQL),
    (scores.score_panel, scores.SCORE_PANEL_SQL),
    (scores.score_panel_by_network, scores.SCORE_PANEL_BY_NETWORK_SQL),
    (scores.panel_duplicate_keys, scores.PANEL_DUPLICATE_KEYS_SQL),
    (scores.release_audit, scores.RELEASE_AUDIT_SQL),
    (scores.grade_subject_panel, scores.GRADE_SUBJECT_PANEL_SQL),
    (scores.panel_balance_report, scores.PANEL_BALANCE_REPORT_SQL),
    (scores.saeb_subject_pivot, scores.SAEB_SUBJECT_PIVOT_SQL),
])
def test_jobs_match_sql(spark, sf001, duck, job, sql):
    assert_same_rows(rows_of(job(spark, sf001)), duck_rows(duck, sql))


def test_csv_round_trip_equals_panel(spark, sf001):
    exported = rows_of(scores.score_panel_csv_export(spark, sf001))
    assert_same_rows(exported, rows_of(scores.score_panel_frame(spark, sf001)), rel=0, abs_tol=0)


def test_quantiles_within_rank_error(spark, sf001):
    panel = scores.outcome_rows(spark, sf001).toPandas()
    for r in scores.approx_score_quantiles(spark, sf001).collect():
        values = panel[(panel.disciplina == r["disciplina"]) & (panel.ano == r["ano"])].media
        n = len(values)
        assert r["n"] == n
        for p, q in [(0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])]:
            assert q in set(values)
            assert (values < q).sum() <= p * n + 0.01 * n
            assert (values <= q).sum() >= p * n - 0.01 * n


def test_histogram_counts_sum(spark, sf001):
    out = scores.score_histogram(spark, sf001).toPandas()
    panel = scores.outcome_rows(spark, sf001).toPandas()
    for subject, grp in out.groupby("disciplina"):
        assert grp.n.sum() == (panel.disciplina == subject).sum()
        assert len(grp) == 10
