"""Covariate sources and census counts against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelspark.functions.scalar import decode_network
from panelspark.plans import census, covariates
from panelspark.sources.bucketed import joins_by_bucket
from tests.helpers import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("job,sql", [
    (covariates.baseline_covariates, covariates.BASELINE_COVARIATES_SQL),
    (covariates.ideb_rate_product, covariates.IDEB_RATE_PRODUCT_SQL),
    (covariates.child_population, covariates.CHILD_POPULATION_SQL),
    (covariates.primary_enrolment_ratio, covariates.PRIMARY_ENROLMENT_RATIO_SQL),
    (covariates.gdp_per_capita, covariates.GDP_PER_CAPITA_SQL),
    (covariates.education_spending_per_capita, covariates.EDUCATION_SPENDING_PER_CAPITA_SQL),
    (covariates.internet_coverage, covariates.INTERNET_COVERAGE_SQL),
    (covariates.internet_coverage_trend, covariates.INTERNET_COVERAGE_TREND_SQL),
    (covariates.teacher_indicators_2019, covariates.TEACHER_INDICATORS_2019_SQL),
    (covariates.inse_by_network, covariates.INSE_BY_NETWORK_SQL),
    (covariates.network_code_validation, covariates.NETWORK_CODE_VALIDATION_SQL),
    (census.enrolments_clean_write, census.ENROLMENTS_CLEAN_WRITE_SQL),
    (census.school_census_clean, census.SCHOOL_CENSUS_CLEAN_SQL),
    (census.enrolment_counts_by_stage, census.ENROLMENT_COUNTS_BY_STAGE_SQL),
    (census.race_share_by_stage, census.RACE_SHARE_BY_STAGE_SQL),
    (census.municipal_network_share, census.MUNICIPAL_NETWORK_SHARE_SQL),
    (census.enrolments_per_school, census.ENROLMENTS_PER_SCHOOL_SQL),
])
def test_jobs_match_sql(spark, sf001, duck, job, sql):
    assert_same_rows(rows_of(job(spark, sf001)), duck_rows(duck, sql))


def test_product_of_means_not_mean_of_products(spark):
    from panelspark.functions.scalar import product_of_means_rounded

    df = spark.createDataFrame([(90.0, 5.0), (100.0, None)], "a double, b double")
    assert df.agg(product_of_means_rounded("a", "b")).collect()[0][0] == 475.0


def test_strict_decoder_raises_on_unknown_code(spark):
    df = spark.createDataFrame([("1",), ("5",)], "rede string")
    with pytest.raises(Exception, match="invalid network code: '5'"):
        df.select(decode_network("rede")).collect()


def test_stored_sources_join_without_a_shuffle(spark, sf001):
    found = covariates.covariates_by_year(spark, sf001)
    for year in covariates.COVARIATE_YEARS:
        expected = rows_of(covariates.covariate_frame(spark, sf001, year))
        assert expected
        assert_same_rows(rows_of(found.where(F.col("ano") == year)), expected)
    joined = covariates.join_covariates(*covariates.stored_covariate_sources(spark, sf001, covariates.COVARIATE_YEARS))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        with joins_by_bucket(spark):
            plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 8 and "Exchange" not in plan


def test_covariate_table_shape(spark, sf001):
    cov = covariates.baseline_covariates(spark, sf001)
    assert cov.columns == ["ano", "id_municipio", "rede", *covariates.MEASURES, "tratamento"]
    assert {r[0] for r in cov.select("rede").distinct().collect()} <= {0, 1, 2}
    assert cov.where(F.col("ano") != 2019).count() == 0


def test_approx_distinct_schools_within_five_percent(spark, sf001, duck):
    exact = {(a, u): n for a, u, n in duck.execute(
        "SELECT ano, id_municipio, count(DISTINCT id_escola) FROM enrolments GROUP BY ALL").fetchall()}
    got = census.approx_distinct_schools(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r["ano"], r["id_municipio"])]
        assert abs(r["n_schools"] - n) <= 0.05 * n
