"""Pooled difference-in-differences jobs.

The model input is the outcome panel flagged with the treated cohort
(``sem_estrategia``), the post period (``pos``: year 2021 only, so 2023 is a
comparison year) and their product (``did``).  The pooled model
``media ~ sem_estrategia + pos + did`` is fitted per subject (and per any
other segment) with standard errors clustered by unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.scalar import effect_direction, post_indicator, significance_stars
from panelspark.operators.few_clusters import few_cluster_did
from panelspark.operators.joins import flag_members
from panelspark.operators.pooled_did import pooled_did, pooled_did_fit, pooled_did_without_each
from panelspark.operators.ranking import global_row_number
from panelspark.operators.regression import OlsFit, durbin_watson as dw_statistic, ols, wald_test, with_omnibus
from panelspark.plans.scores import (
    build_panel,
    current_scores,
    outcome_rows,
)
from panelspark.plans.survey import clean_survey, treated_units
from panelspark.session import materialize, source_table_path
from panelspark.sources.files import replace_partitions, store
from panelspark.sources.tables import read_table

# The event year of the study: only 2021 is post.
POST_PERIODS = [2021]
# Regressors of the pooled model, in coefficient order after the intercept.
DID_REGRESSORS = ["sem_estrategia", "pos", "did"]
MODEL_COLUMNS = ["disciplina", "ano", "id_municipio", "media", "sem_estrategia", "pos", "did"]


def add_did_flags(df: DataFrame, post_periods: Sequence[int] = POST_PERIODS, treated: str = "sem_estrategia",
                  time: str = "ano") -> DataFrame:
    """Add ``pos`` (1 in a post period) and ``did`` = treated * pos."""
    return (df.withColumn("pos", post_indicator(time, post_periods))
            .withColumn("did", (F.col(treated) * F.col("pos")).cast("int")))


def flag_cohort(df: DataFrame, cohort: DataFrame, out: str = "sem_estrategia") -> DataFrame:
    """Mark rows whose unit is in the cohort (cohort column ``co_municipio``)."""
    return flag_members(df, cohort, "id_municipio", out, member_key="co_municipio")


def model_input_frame(spark: SparkSession, root: str, rule: str = "yes",
                      post_periods: Sequence[int] = POST_PERIODS) -> DataFrame:
    """Outcome rows with a non-NULL mean, flagged with cohort, post and did."""
    flagged = flag_cohort(outcome_rows(spark, root), treated_units(spark, root, rule))
    return add_did_flags(flagged, post_periods).select(*MODEL_COLUMNS)


def fit_did(model_input: DataFrame, by: Sequence[str] = ("disciplina",), **kwargs) -> OlsFit:
    """Pooled DiD fit per segment, clustered by unit."""
    return ols(model_input, "media", DID_REGRESSORS, cluster="id_municipio", by=by,
               keep=["id_municipio", "ano"], **kwargs)


def did_table(model_input: DataFrame, by: Sequence[str] = ("disciplina",), with_interval: bool = True) -> DataFrame:
    """Coefficient table of the pooled DiD per segment, clustered by unit,
    from cell means and per-unit scores (no solver)."""
    return pooled_did(model_input, "media", "sem_estrategia", "pos", "id_municipio", by=by,
                      terms=["Intercept", *DID_REGRESSORS], with_interval=with_interval)


def did_diagnostics(model_input: DataFrame, by: Sequence[str] = ("disciplina",)) -> OlsFit:
    """Pooled DiD fit with covariance and fit statistics, from cell sums."""
    return pooled_did_fit(model_input, "media", "sem_estrategia", "pos", "id_municipio", by=by,
                          terms=["Intercept", *DID_REGRESSORS])


def did_coefficients(fit: OlsFit, with_interval: bool = True) -> DataFrame:
    coefs = fit.coefficients("z")
    cols = [*fit.by, "term", "estimate", "std_error", "z", "p_value"]
    return coefs.select(*cols, "ci_lower", "ci_upper") if with_interval else coefs.select(*cols)


def fit_statistics(fit: OlsFit, k: int = 4) -> DataFrame:
    """Sizes, degrees of freedom, R squared, likelihood and criteria."""
    ok = F.col("status") == "ok"
    return fit.segments.select(
        *fit.by, "n_obs", "n_clusters", F.lit(k - 1).alias("df_model"),
        (F.col("n_obs") - k).alias("df_resid"),
        *[F.when(ok, F.col(c)).alias(c) for c in
          ["r_squared", "adj_r_squared", "log_likelihood", "aic", "bic"]],
    )


# --- jobs -----------------------------------------------------------------

def did_model_input(spark: SparkSession, root: str) -> DataFrame:
    """The model input, stored as ``did_model_input`` partitioned by subject."""
    return store(spark, model_input_frame(spark, root), "did_model_input", partition_by=["disciplina"])


def panel_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First ``n`` rows of each subject's model input in (unit, year) order.

    A top-n per subject: the window keeps only the first rows of each
    partition-local sort, and Spark applies the limit before the shuffle
    (WindowGroupLimit)."""
    df = model_input_frame(spark, root)
    w = Window.partitionBy("disciplina").orderBy("id_municipio", "ano")
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("disciplina", "rank", "ano", "id_municipio", "media", "sem_estrategia", "pos", "did"))


def did_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient table of the pooled DiD per subject."""
    return did_table(model_input_frame(spark, root))


def did_estimate_no_rule(spark: SparkSession, root: str) -> DataFrame:
    """Pooled DiD with the alternative cohort (90 percent or more 'no')."""
    return did_table(model_input_frame(spark, root, rule="no"))


def did_cell_means(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units and mean outcome per subject, treated group and period group."""
    df = model_input_frame(spark, root)
    return df.groupBy("disciplina", "sem_estrategia", "pos").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id_municipio").alias("n_units"),
        F.avg("media").alias("mean_media"))


def did_few_treated_inference(spark: SparkSession, root: str) -> DataFrame:
    """The effect per subject with an error, degrees of freedom and interval
    that stay sound with few treated units."""
    return few_cluster_did(model_input_frame(spark, root), "media", "sem_estrategia", "pos", "id_municipio", by=["disciplina"])


def did_significance_report(spark: SparkSession, root: str) -> DataFrame:
    """The DiD effect per subject with significance stars and direction."""
    coefs = did_estimate(spark, root).where(F.col("term") == "did")
    return coefs.select(
        "disciplina", "estimate", "p_value", significance_stars("p_value").alias("stars"),
        effect_direction("estimate").alias("direction"), F.abs("estimate").alias("magnitude"))


def did_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Goodness of fit of the pooled DiD per subject."""
    return fit_statistics(did_diagnostics(model_input_frame(spark, root)))


def did_wald_test(spark: SparkSession, root: str) -> DataFrame:
    """Robust F test that the three slopes are zero, per subject."""
    return wald_test(did_diagnostics(model_input_frame(spark, root)), DID_REGRESSORS)


def residual_normality(spark: SparkSession, root: str) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera and omnibus tests of the DiD residuals."""
    seg = did_diagnostics(model_input_frame(spark, root)).segments
    jb = F.col("n_obs") / 6 * (F.col("skew") ** 2 + (F.col("kurtosis") - 3) ** 2 / 4)
    tests = seg.select("disciplina", "n_obs", "skew", "kurtosis", jb.alias("jarque_bera")).withColumn(
        "jb_p_value", F.exp(-F.col("jarque_bera") / 2))
    return with_omnibus(tests, "n_obs", "skew", "kurtosis").select(
        "disciplina", "skew", "kurtosis", "jarque_bera", "jb_p_value", "omnibus", "omnibus_p_value")


def durbin_watson(spark: SparkSession, root: str) -> DataFrame:
    """Durbin-Watson statistic of the DiD residuals in (unit, year) order."""
    return dw_statistic(fit_did(model_input_frame(spark, root)), ["id_municipio", "ano"])


def condition_number(spark: SparkSession, root: str) -> DataFrame:
    """Condition number of the unscaled DiD design per subject."""
    return did_diagnostics(model_input_frame(spark, root)).segments.select("disciplina", "condition_number")


def did_results_write(spark: SparkSession, root: str) -> DataFrame:
    """Fit every subject once, store coefficients and fit statistics
    partitioned by subject, and return the stored coefficients.

    Each source folder has one lasting table of either kind.  A run replaces the
    subjects that it fits and leaves the results of others in place."""
    fit = did_diagnostics(model_input_frame(spark, root))
    fit.segments = materialize(fit.segments)
    replace_partitions(fit_statistics(fit), source_table_path(spark, "did_fit_statistics", root), ["disciplina"])
    return replace_partitions(did_coefficients(fit), source_table_path(spark, "did_coefficients", root), ["disciplina"])


def parallel_trends(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean outcome per subject, year and treated group."""
    df = model_input_frame(spark, root)
    return df.groupBy("disciplina", "ano", "sem_estrategia").agg(
        F.avg("media").alias("mean_media"), F.count(F.lit(1)).alias("n_rows"))


# Post-period windows compared by did_post_windows.
POST_WINDOWS = {"2021": [2021], "2023": [2023], "2021+2023": [2021, 2023]}


def did_post_windows(spark: SparkSession, root: str) -> DataFrame:
    """Pooled DiD per subject under each post-period window, fitted in one job."""
    flagged = flag_cohort(outcome_rows(spark, root), treated_units(spark, root))
    windows = F.array(*[F.struct(F.lit(name).alias("window"),
                                 F.array(*[F.lit(y) for y in years]).alias("years"))
                        for name, years in POST_WINDOWS.items()])
    rows = flagged.withColumn("_w", F.explode(windows)).select(
        F.col("_w.window").alias("window"), "disciplina", "ano", "id_municipio", "media", "sem_estrategia",
        F.array_contains(F.col("_w.years"), F.col("ano")).cast("int").alias("pos"))
    rows = rows.withColumn("did", F.col("sem_estrategia") * F.col("pos"))
    return did_table(rows, by=["window", "disciplina"], with_interval=False)


# Cutoffs (percent of schools answering yes) compared by did_cohort_sensitivity.
COHORT_CUTOFFS = [10.0, 20.0, 30.0]


def did_cohort_sensitivity(spark: SparkSession, root: str, cutoffs=tuple(COHORT_CUTOFFS)) -> DataFrame:
    """Pooled DiD per subject under each cohort cutoff, fitted in one job.

    A unit is treated at cutoff c when one of its networks has fewer than c
    percent of schools answering yes, that is when the smallest present
    percentage over its networks is below c.  One aggregation per unit
    therefore serves every cutoff.  Each model row is repeated once per
    cutoff of the (fixed, short) grid, and the cutoff is a segment of the
    fit.  Units without a present percentage are controls at every cutoff,
    as in the published cohort.
    """
    clean = clean_survey(read_table(spark, root, "survey_sheet"))
    lowest = (clean.where(F.col("perc_quest_3_s").isNotNull())
              .groupBy(F.col("co_municipio").alias("id_municipio"))
              .agg(F.min("perc_quest_3_s").alias("_lowest_yes")))
    grid = F.array(*[F.lit(float(c)) for c in cutoffs])
    rows = (outcome_rows(spark, root).join(lowest, "id_municipio", "left")
            .withColumn("cutoff", F.explode(grid))
            .withColumn("sem_estrategia",
                        F.coalesce((F.col("_lowest_yes") < F.col("cutoff")).cast("int"), F.lit(0))))
    rows = add_did_flags(rows)
    return did_table(rows, by=["cutoff", "disciplina"], with_interval=False)


def network_model_input(spark: SparkSession, root: str) -> DataFrame:
    """Network-level outcome rows (one per subject, year, unit and real
    network, non-NULL mean) flagged with cohort, post and did."""
    current = current_scores(read_table(spark, root, "assessment_scores"))
    panel = build_panel(current, keys=("disciplina", "ano", "id_municipio", "rede")).where(
        F.col("media").isNotNull())
    return add_did_flags(flag_cohort(panel, treated_units(spark, root)))


def did_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Pooled DiD per subject and network on network-level outcomes."""
    return did_table(network_model_input(spark, root), by=["disciplina", "rede"], with_interval=False)


def did_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Pooled DiD per subject and grade instead of averaging the grades."""
    current = current_scores(read_table(spark, root, "assessment_scores"))
    panel = build_panel(current, keys=("disciplina", "serie", "ano", "id_municipio")).where(
        F.col("media").isNotNull())
    rows = add_did_flags(flag_cohort(panel, treated_units(spark, root)))
    return did_table(rows, by=["disciplina", "serie"], with_interval=False)


def unit_states(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's state: the alphabetically smallest in the population table."""
    pop = read_table(spark, root, "population_total").select("id_municipio", "sigla_uf")
    return pop.groupBy("id_municipio").agg(F.min("sigla_uf").alias("sigla_uf"))


def did_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Pooled DiD per subject within each state."""
    rows = model_input_frame(spark, root).join(unit_states(spark, root), "id_municipio")
    return did_table(rows, by=["disciplina", "sigla_uf"], with_interval=False)


def did_leave_one_state_out(spark: SparkSession, root: str) -> DataFrame:
    """Pooled DiD per subject refitted once per state with that state's units
    left out, to show whether one state drives the estimate.

    Units without a state take part in every fit.
    """
    rows = model_input_frame(spark, root).join(unit_states(spark, root), "id_municipio", "left")
    return pooled_did_without_each(rows, "media", "sem_estrategia", "pos", "id_municipio", "sigla_uf",
                                   out="left_out_state", by=["disciplina"], terms=["Intercept", *DID_REGRESSORS],
                                   with_interval=False)


def inse_thirds(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Thirds of units ranked by (socioeconomic index, unit) of their
    municipal network; rank r of m goes to third ceil(3r/m)."""
    from panelspark.plans.covariates import inse_frame

    units = (inse_frame(spark, root, year).where((F.col("rede") == "municipal") & F.col("inse").isNotNull())
             .select("id_municipio", "inse"))
    ranked = global_row_number(units, ["inse", "id_municipio"], "_rank")
    # A global count is one row, so broadcasting it is always safe.
    m = ranked.agg(F.count(F.lit(1)).alias("_m")).withColumn("_one", F.lit(1))
    ranked = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(m), "_one")
    return ranked.select("id_municipio", F.ceil(3 * F.col("_rank") / F.col("_m")).cast("int").alias("third"))


def heterogeneity_by_inse(spark: SparkSession, root: str) -> DataFrame:
    """Pooled DiD per subject within thirds of the socioeconomic index."""
    rows = model_input_frame(spark, root).join(inse_thirds(spark, root), "id_municipio")
    return did_table(rows, by=["disciplina", "third"], with_interval=False)


def placebo_did(spark: SparkSession, root: str, event_year: int = 2019) -> DataFrame:
    """Pooled DiD on pre-period years only, pretending ``event_year`` was the event."""
    base = model_input_frame(spark, root).where(F.col("ano") <= event_year)
    rows = add_did_flags(base.drop("pos", "did"), [event_year])
    return did_table(rows, with_interval=False)


def score_change_2019_2021(spark: SparkSession, root: str) -> DataFrame:
    """Per subject and unit, the outcome change from 2019 to 2021."""
    df = model_input_frame(spark, root).where(F.col("ano").isin(2019, 2021))
    out = df.groupBy("disciplina", "id_municipio").agg(
        F.max("sem_estrategia").alias("sem_estrategia"),
        F.max(F.when(F.col("ano") == 2019, F.col("media"))).alias("media_2019"),
        F.max(F.when(F.col("ano") == 2021, F.col("media"))).alias("media_2021"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") == 2)
    return out.select("disciplina", "id_municipio", "sem_estrategia", "media_2019", "media_2021",
                      (F.col("media_2021") - F.col("media_2019")).alias("change"))


def trends_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Mean network-level outcome per subject, network, year and treated group."""
    current = current_scores(read_table(spark, root, "assessment_scores"))
    panel = build_panel(current, keys=("disciplina", "ano", "id_municipio", "rede")).where(
        F.col("media").isNotNull())
    rows = flag_cohort(panel, treated_units(spark, root), out="treated")
    return rows.groupBy("disciplina", "rede", "ano", "treated").agg(
        F.avg("media").alias("mean_media"), F.count(F.lit(1)).alias("n_rows"))


def ideb_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean quality index per stage, edition and treated group (state and
    municipal networks)."""
    q = read_table(spark, root, "quality_index").where(
        F.col("rede").isin("municipal", "estadual") & F.col("ideb").isNotNull())
    rows = flag_cohort(q, treated_units(spark, root), out="treated")
    return rows.groupBy("anos_escolares", "ano", "treated").agg(
        F.avg("ideb").alias("mean_ideb"), F.count(F.lit(1)).alias("n_rows"))


def unit_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Units in the survey or the panel, with membership flags and treatment."""
    from panelspark.plans.survey import clean_survey

    surveyed = clean_survey(read_table(spark, root, "survey_sheet")).select(
        F.col("co_municipio").alias("id_municipio"), F.lit(1).alias("_s"), F.lit(0).alias("_p"))
    paneled = outcome_rows(spark, root).select("id_municipio", F.lit(0).alias("_s"), F.lit(1).alias("_p"))
    units = surveyed.unionByName(paneled).groupBy("id_municipio").agg(
        (F.max("_s") == 1).alias("in_survey"), (F.max("_p") == 1).alias("in_panel"))
    return flag_cohort(units, treated_units(spark, root), out="treated")


# DuckDB statement of the model input, over views survey_sheet and assessment_scores.
def _model_input_sql(cohort_sql: str, post: str = "ano = 2021") -> str:
    from panelspark.plans.scores import SCORE_PANEL_SQL

    return f"""
SELECT p.disciplina, p.ano, p.id_municipio, p.media,
       CASE WHEN c.co_municipio IS NULL THEN 0 ELSE 1 END AS sem_estrategia,
       CASE WHEN {post} THEN 1 ELSE 0 END AS pos,
       CASE WHEN c.co_municipio IS NOT NULL AND {post} THEN 1 ELSE 0 END AS did
FROM ({SCORE_PANEL_SQL}) p
LEFT JOIN ({cohort_sql}) c ON p.id_municipio = c.co_municipio
WHERE p.media IS NOT NULL
"""


def _oracle_sql():
    from panelspark.plans.survey import TREATED_COHORT_SQL

    model = _model_input_sql(TREATED_COHORT_SQL)
    cells = f"""
SELECT disciplina, sem_estrategia, pos, count(*) AS n_rows, count(DISTINCT id_municipio) AS n_units,
       avg(media) AS mean_media
FROM ({model}) m GROUP BY disciplina, sem_estrategia, pos
"""
    trends = f"""
SELECT disciplina, ano, sem_estrategia, avg(media) AS mean_media, count(*) AS n_rows
FROM ({model}) m GROUP BY disciplina, ano, sem_estrategia
"""
    change = f"""
SELECT disciplina, id_municipio, max(sem_estrategia) AS sem_estrategia,
       max(CASE WHEN ano = 2019 THEN media END) AS media_2019,
       max(CASE WHEN ano = 2021 THEN media END) AS media_2021,
       max(CASE WHEN ano = 2021 THEN media END) - max(CASE WHEN ano = 2019 THEN media END) AS change
FROM ({model}) m WHERE ano IN (2019, 2021)
GROUP BY disciplina, id_municipio HAVING count(*) = 2
"""
    # Closed form of the pooled DiD: the model is saturated in the four
    # cells, so residuals are deviations from cell means and each
    # coefficient is a contrast of cell means.
    did = f"""
WITH m AS ({model}),
cells AS (SELECT disciplina, sem_estrategia AS d, pos AS p, count(*) AS n, avg(media) AS mean
          FROM m GROUP BY disciplina, sem_estrategia, pos),
seg AS (SELECT disciplina, sum(n) AS n, count(*) AS n_cells,
          max(CASE WHEN d = 0 AND p = 0 THEN mean END) AS m00, max(CASE WHEN d = 1 AND p = 0 THEN mean END) AS m10,
          max(CASE WHEN d = 0 AND p = 1 THEN mean END) AS m01, max(CASE WHEN d = 1 AND p = 1 THEN mean END) AS m11,
          max(CASE WHEN d = 0 AND p = 0 THEN n END) AS n00, max(CASE WHEN d = 1 AND p = 0 THEN n END) AS n10,
          max(CASE WHEN d = 0 AND p = 1 THEN n END) AS n01, max(CASE WHEN d = 1 AND p = 1 THEN n END) AS n11
        FROM cells GROUP BY disciplina),
r AS (SELECT m.disciplina, m.id_municipio, m.sem_estrategia AS d, m.pos AS p, m.media - c.mean AS e, c.n AS cn
      FROM m JOIN cells c ON m.disciplina = c.disciplina AND m.sem_estrategia = c.d AND m.pos = c.p),
g AS (SELECT disciplina, id_municipio,
        sum(CASE WHEN d = 0 AND p = 0 THEN e / cn ELSE 0 END) AS a00,
        sum(CASE WHEN d = 1 AND p = 0 THEN e / cn ELSE 0 END) AS a10,
        sum(CASE WHEN d = 0 AND p = 1 THEN e / cn ELSE 0 END) AS a01,
        sum(CASE WHEN d = 1 AND p = 1 THEN e / cn ELSE 0 END) AS a11
      FROM r GROUP BY disciplina, id_municipio),
v AS (SELECT disciplina, count(*) AS g,
        sum(a00 * a00) AS v0, sum((a10 - a00) * (a10 - a00)) AS v1, sum((a01 - a00) * (a01 - a00)) AS v2,
        sum((a11 - a10 - a01 + a00) * (a11 - a10 - a01 + a00)) AS v3
      FROM g GROUP BY disciplina),
est AS (SELECT s.disciplina, s.n, v.g, s.n_cells, s.m00, s.m10, s.m01, s.m11, v.v0, v.v1, v.v2, v.v3,
          v.g / (v.g - 1.0) * (s.n - 1.0) / (s.n - 4.0) AS c
        FROM seg s JOIN v USING (disciplina))
SELECT disciplina, term, estimate, sqrt(c * var) AS std_error, estimate / sqrt(c * var) AS z
FROM (
  SELECT disciplina, 'Intercept' AS term, CASE WHEN n_cells = 4 THEN m00 END AS estimate, v0 AS var, c FROM est
  UNION ALL SELECT disciplina, 'sem_estrategia', CASE WHEN n_cells = 4 THEN m10 - m00 END, v1, c FROM est
  UNION ALL SELECT disciplina, 'pos', CASE WHEN n_cells = 4 THEN m01 - m00 END, v2, c FROM est
  UNION ALL SELECT disciplina, 'did', CASE WHEN n_cells = 4 THEN m11 - m10 - m01 + m00 END, v3, c FROM est
) t
"""
    return {"model_input": model, "cell_means": cells, "parallel_trends": trends,
            "score_change": change, "did_estimate": did}


# DuckDB statements (built from the survey and panel statements).
DID_MODEL_INPUT_SQL = _oracle_sql()["model_input"]
DID_CELL_MEANS_SQL = _oracle_sql()["cell_means"]
PARALLEL_TRENDS_SQL = _oracle_sql()["parallel_trends"]
SCORE_CHANGE_2019_2021_SQL = _oracle_sql()["score_change"]
DID_ESTIMATE_SQL = _oracle_sql()["did_estimate"]
