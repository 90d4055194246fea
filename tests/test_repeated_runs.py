"""Jobs run again: on other inputs, on tables stored as folders, and after a
stream's checkpoint is lost.  Also estimators where an effect is not identified."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from panelspark.functions.distributions import t_quantile_975, t_two_sided
from panelspark.operators.fixed_effects import absorb_slope
from panelspark.operators.pooled_did import pooled_did
from panelspark.operators.regression import durbin_watson
from panelspark.plans import census, did, fixed_effects, scores
from panelspark.session import source_table_path
from panelspark.sources.tables import read_with_key, table_file
from panelspark.streaming import releases


@pytest.fixture(scope="module")
def one_year(spark, sf001, tmp_path_factory):
    """A folder with fewer years of two tables, stored as folders of part files."""
    root = str(tmp_path_factory.mktemp("one_year"))
    spark.read.parquet(table_file(sf001, "enrolments")).where("ano = 2019").write.parquet(table_file(root, "enrolments"))
    spark.read.parquet(table_file(sf001, "assessment_scores")).where("ano >= 2019").repartition(4).write.parquet(
        table_file(root, "assessment_scores"))
    return root


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stored_results_belong_to_their_run(spark, sf001, one_year):
    first = census.enrolments_clean_write(spark, sf001)
    size = first.count()
    second = census.enrolments_clean_write(spark, one_year)
    assert {r[0] for r in second.select("ano").distinct().collect()} == {2019}
    assert second.count() < size == first.count()


def test_stream_reads_a_table_stored_as_a_folder(spark, one_year):
    streamed = releases.score_release_stream_upsert(spark, one_year)
    assert rows(streamed) == rows(scores.score_releases_latest(spark, one_year).select(streamed.columns))


def test_a_new_checkpoint_loses_no_rows(spark, one_year, tmp_path):
    target = str(tmp_path / "target")
    folder = table_file(one_year, "assessment_scores")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    for n, pattern in enumerate((files[0], "*.parquet")):
        releases.start_current_scores_stream(spark, folder, pattern, target, str(tmp_path / f"checkpoint{n}")).awaitTermination()
    found = releases.current_scores_table(spark, target)
    assert rows(found) == rows(scores.score_releases_latest(spark, one_year).select(found.columns))


def test_effects_that_are_not_identified(spark):
    data = [(s, u, t, float(u * t % 5), int(u > 2 and s == "a"), int(t == 3)) for s in "ab" for u in range(5) for t in range(4)]
    panel = did.add_did_flags(spark.createDataFrame(data, "disciplina string, id_municipio long, ano int, media double, sem_estrategia int, x int"), [3])
    # Without treated units a subject has no fit but keeps its row.
    found = {r[0]: r[1] for r in durbin_watson(did.fit_did(panel), ["id_municipio", "ano"]).collect()}
    assert found["a"] is not None and found["b"] is None and len(found) == 2
    # A regressor that equals the post period is explained by the year effects.
    absorbed = absorb_slope(panel, "media", "pos", "id_municipio", "ano", ["disciplina"])
    assert [r["estimate"] for r in absorbed.collect()] == [None, None]


def test_exact_fit_has_zero_error(spark):
    data = [(u, t, 10.0 * u + 3.0 * (t > 1) + 2.0 * u * (t > 1), u, int(t > 1)) for u in (0, 1) for t in range(4)]
    panel = spark.createDataFrame(data, "id long, t int, y double, treated int, post int")
    table = {r["term"]: r for r in pooled_did(panel, "y", "treated", "post", "id", terms=["Intercept", "treated", "post", "did"]).collect()}
    assert math.isclose(table["did"]["estimate"], 2.0) and table["did"]["std_error"] == 0.0 and table["did"]["z"] is None


def test_student_t_inference(spark, sf001):
    assert math.isclose(t_quantile_975(10), 2.228138852, rel_tol=1e-8) and math.isclose(t_quantile_975(1), 12.7062047, rel_tol=1e-7)
    sizes = {r["disciplina"]: r for r in fixed_effects.twfe_estimate(spark, sf001).collect()}
    for r in fixed_effects.twfe_inference(spark, sf001).collect():
        size = sizes[r["disciplina"]]
        assert r["df"] == size["n_obs"] - size["n_units"] - size["n_periods"]
        assert math.isclose(r["p_value"], t_two_sided(r["estimate"] / r["std_error"], r["df"]), rel_tol=1e-9)
        assert math.isclose(r["ci_upper"] - r["ci_lower"], 2 * t_quantile_975(r["df"]) * r["std_error"], rel_tol=1e-9)


def test_script_study_equals_its_parts(spark, sf001):
    found = {(r["model"], r["term"]): r for r in fixed_effects.script_did_study(spark, sf001).collect()}
    assert sorted(found) == [("fixed_effects", "did")] + [("pooled", t) for t in ("Intercept", "did", "pos", "sem_estrategia")]
    cohort = {r[0] for r in did.treated_units(spark, sf001, "no").select("co_municipio").collect()}
    panel = scores.build_panel(scores.current_scores(spark.read.parquet(table_file(sf001, "assessment_scores"))),
                               networks=["total - estadual e municipal"], subjects=["LP"]).where("media is not null").collect()
    cells = {}
    for r in panel:
        cells.setdefault((r["id_municipio"] in cohort, r["ano"] == 2021), []).append(r["media"])
    mean = {k: math.fsum(v) / len(v) for k, v in cells.items()}
    effect = mean[True, True] - mean[True, False] - mean[False, True] + mean[False, False]
    assert math.isclose(found["pooled", "did"]["estimate"], effect, rel_tol=1e-9)
    assert found["pooled", "did"]["n_obs"] == len(panel)


def test_results_of_other_subjects_and_years_stay(spark, sf001, tmp_path):
    root, names = str(tmp_path), ("assessment_scores", "survey_sheet", "enrolments")
    scored, survey, enrolled = (spark.read.parquet(table_file(sf001, n)) for n in names)
    survey.write.parquet(table_file(root, "survey_sheet"))
    scored.write.parquet(table_file(root, "assessment_scores"))
    enrolled.write.parquet(table_file(root, "enrolments"))
    whole = {r["disciplina"]: r["estimate"] for r in did.did_results_write(spark, root).where("term = 'did'").collect()}
    years = {r[0] for r in census.enrolments_clean_write(spark, root).select("ano").distinct().collect()}
    # The next releases have one subject and one year.
    scored.where("disciplina = 'LP' and ano >= 2019").write.mode("overwrite").parquet(table_file(root, "assessment_scores"))
    enrolled.where("ano = 2019").limit(50).write.mode("overwrite").parquet(table_file(root, "enrolments"))
    fitted = did.did_results_write(spark, root).where("term = 'did'").collect()
    assert [r["disciplina"] for r in fitted] == ["LP"] and fitted[0]["estimate"] != whole["LP"]
    kept = {r["disciplina"]: r["estimate"] for r in spark.read.parquet(source_table_path(spark, "did_coefficients", root)).where("term = 'did'").collect()}
    assert kept == {"LP": fitted[0]["estimate"], "MT": whole["MT"]}
    assert {r[0] for r in census.enrolments_clean_write(spark, root).select("ano").distinct().collect()} == {2019}
    table = spark.read.parquet(source_table_path(spark, "enrolments_clean", root))
    assert {r[0] for r in table.select("ano").distinct().collect()} == years and table.where("ano = 2019").count() <= 50


def test_unit_codes_stored_as_decimals(spark, sf001, tmp_path):
    for name, key in (("assessment_scores", "id_municipio"), ("survey_sheet", "co_municipio")):
        table = spark.read.parquet(table_file(sf001, name))
        table.withColumn(key, F.col(key).cast("double")).write.parquet(table_file(str(tmp_path), name))
    assert rows(fixed_effects.script_did_study(spark, str(tmp_path))) == rows(fixed_effects.script_did_study(spark, sf001))
    survey = spark.read.parquet(table_file(str(tmp_path), "survey_sheet"))
    survey.withColumn("co_municipio", F.col("co_municipio") + 0.5).write.parquet(table_file(str(tmp_path / "fractional"), "survey_sheet"))
    with pytest.raises(Exception, match="fractional key"):
        read_with_key(spark, str(tmp_path / "fractional"), "survey_sheet", "co_municipio").collect()
