"""Survey cleaning, cohorts and histograms."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators.aggregates import histogram
from panelspark.plans import survey
from panelspark.sources.schemas import SURVEY_SHEET
from tests.helpers import assert_same_rows, duck_rows, rows_of

NAN = float("nan")

# Made-up survey rows covering each cleaning and threshold edge case.
EDGE_ROWS = [
    (None, "Nota", None, "Total", "Municipal", 1, 5.0, 95.0),
    (1, "Um", "AC", "Total", "Municipal", 1, 0.0, 100.0),
    (1, "Um", "AC", "Total", "Estadual", 1, 10.0, 90.0),
    (2, "Dois", "AC", "Total", "Privada", 1, 19.999, 80.001),
    (2, "Dois", "AC", "Total", "Municipal", 1, 100.0, 0.0),
    (3, "Três", "BA", "Total", "Municipal", 1, 20.0, 80.0),
    (3, "Três", "BA", "Rural", "Municipal", 1, 0.0, 100.0),
    (4, "Quatro", "BA", "Total", "Total", 1, 0.0, 100.0),
    (4, "Quatro", "BA", "Total", "Pública", 1, 0.0, 100.0),
    (4, "Quatro", "BA", "Total", None, 1, 90.0, 10.0),
    (5, "Cinco", None, "Total", "Municipal", 1, NAN, NAN),
    (6, "Seis", "CE", "Total ", "Municipal", 1, 1.0, 1.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SURVEY_SHEET)


def test_clean_keeps_real_networks(edge):
    clean = survey.clean_survey(edge)
    assert clean.count() == 7
    nets = {r[0] for r in clean.select("tp_dependencia").distinct().collect()}
    assert nets == {"Municipal", "Estadual", "Privada", None}
    nan_row = clean.where(F.col("co_municipio") == 5).collect()[0]
    assert nan_row["perc_quest_3_s"] is None and nan_row["perc_quest_3_n"] is None


def test_both_cohort_rules(edge):
    clean = survey.clean_survey(edge)
    yes = {r[0] for r in survey.cohort(clean, "perc_quest_3_s", "<", 20).collect()}
    no = {r[0] for r in survey.cohort(clean, "perc_quest_3_n", ">=", 90).collect()}
    assert yes == {1, 2}
    assert no == {1}


def test_histogram_matches_numpy(edge):
    clean = survey.clean_survey(edge)
    out = histogram(clean, "perc_quest_3_s", 10).orderBy("bin").collect()
    assert [r["n"] for r in out] == [1, 2, 1, 0, 0, 0, 0, 0, 0, 2]
    values = [r[0] for r in clean.select("perc_quest_3_s").collect() if r[0] is not None]
    counts, edges = np.histogram(values, bins=10)
    assert [r["n"] for r in out] == counts.tolist()
    assert out[-1]["bin_hi"] == max(values)
    for r, lo in zip(out, edges[:-1]):
        assert math.isclose(r["bin_lo"], lo, abs_tol=1e-9)


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    out = histogram(const, "v", 10).orderBy("bin").collect()
    assert out[0]["bin_lo"] == 6.5 and out[-1]["bin_hi"] == 7.5
    assert sum(r["n"] for r in out) == 2
    empty = spark.createDataFrame([], "v double")
    out = histogram(empty, "v", 10).orderBy("bin").collect()
    assert len(out) == 10 and out[0]["bin_lo"] == 0.0 and out[-1]["bin_hi"] == 1.0
    assert sum(r["n"] for r in out) == 0


def test_validation_reasons(edge):
    reasons = {r["reason"]: r["n"] for r in survey.validation_reasons(edge).groupBy("reason").count()
               .withColumnRenamed("count", "n").collect()}
    assert reasons == {"no_unit": 1, "kept": 6, "location": 2, "subtotal": 2, "missing_share": 1}


@pytest.mark.parametrize("job,sql", [
    (survey.survey_clean, survey.SURVEY_CLEAN_SQL),
    (survey.treated_cohort, survey.TREATED_COHORT_SQL),
    (survey.treated_cohort_no_rule, survey.TREATED_COHORT_NO_RULE_SQL),
    (survey.cohort_size, survey.COHORT_SIZE_SQL),
    (survey.survey_label_frequencies, survey.SURVEY_LABEL_FREQUENCIES_SQL),
    (survey.survey_validation_report, survey.SURVEY_VALIDATION_REPORT_SQL),
    (survey.survey_distinct_networks, survey.SURVEY_DISTINCT_NETWORKS_SQL),
    (survey.treated_share_by_state, survey.TREATED_SHARE_BY_STATE_SQL),
])
def test_jobs_match_sql(spark, sf001, duck, job, sql):
    assert_same_rows(rows_of(job(spark, sf001)), duck_rows(duck, sql))
