"""Two-way fixed-effects jobs: the TWFE DiD, its panel summary, the event
study and the formal pre-trend test.

The panel is unbalanced and is never balanced first.  Unit effects are
absorbed by demeaning within unit; year effects enter as demeaned year
dummies (see :mod:`panelspark.operators.fixed_effects`).  Standard errors
are clustered by unit and scaled by n / (n - k - G) by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.distributions import t_half_width, t_p_value
from panelspark.operators.fixed_effects import TwfeFit, absorb_slope, connected_sets, period_values, twfe
from panelspark.operators.regression import ols, wald_test
from panelspark.plans.did import add_did_flags, did_table, flag_cohort, model_input_frame, network_model_input
from panelspark.plans.scores import build_panel, current_scores
from panelspark.plans.survey import treated_units
from panelspark.session import materialize
from panelspark.sources.tables import read_table, read_with_key

# Reference edition of the event study: the last one before the closures.
REFERENCE_YEAR = 2019
SEGMENT = ["disciplina"]


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """The model input, written once to the checkpoint folder.

    The fixed-effects jobs read the model rows several times (the list of
    periods, the fit, unit and period counts).  Reading one written copy
    builds the panel from the raw releases once instead of once per read.
    """
    return materialize(model_input_frame(spark, root))


def _period_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SEGMENT).agg(F.count_distinct("ano").cast("int").alias("n_periods"))


def twfe_table(rows: DataFrame, by=SEGMENT, scale: str = "df") -> DataFrame:
    """TWFE DiD slope per segment (``by``) with its unit-clustered error and
    the panel's sizes."""
    by = list(by)
    fe = twfe(rows, "media", ["did"], unit="id_municipio", time="ano", by=by, scale=scale)
    pos = len(fe.dummies)
    seg = fe.fit.segments.select(
        *by, F.col("beta")[pos].alias("estimate"), F.col("std_errors")[pos].alias("std_error"),
        F.col("stats")[pos].alias("t_stat"), F.col("n_obs"), F.col("n_clusters").alias("n_units"))
    # The fit's residual rows are the model rows read from the written design
    # (with ``ano`` kept), so counting periods there does not recompute the
    # panel from the raw releases.
    periods = fe.fit.residuals.groupBy(*by).agg(F.count_distinct("ano").cast("int").alias("n_periods"))
    return seg.join(periods, by).select(*by, "estimate", "std_error", "t_stat", "n_obs", "n_units", "n_periods")


def twfe_estimate(spark: SparkSession, root: str, scale: str = "df") -> DataFrame:
    """TWFE DiD slope per subject, clustered by unit."""
    return twfe_table(model_rows(spark, root), SEGMENT, scale)


def with_inference(table: DataFrame) -> DataFrame:
    """Add degrees of freedom, Student's t p-value and 95 percent interval to a
    table of fixed-effects slopes."""
    df = F.col("n_obs") - F.col("n_units") - F.col("n_periods")
    sure = (df >= 1) & F.col("estimate").isNotNull()
    error = F.when(sure, F.col("std_error"))
    half = error * t_half_width(df)
    t = F.when(error > 0, F.col("estimate") / error)
    return table.withColumns({"df": df.cast("long"), "std_error": error, "t_stat": t, "p_value": t_p_value(t, df),
                              "ci_lower": F.col("estimate") - half, "ci_upper": F.col("estimate") + half})


def twfe_inference(spark: SparkSession, root: str) -> DataFrame:
    """P-value and 95 percent interval of the fixed-effects DiD per subject."""
    return with_inference(twfe_estimate(spark, root)).select(
        *SEGMENT, "estimate", "std_error", "t_stat", "df", "p_value", "ci_lower", "ci_upper")


def script_did_study(spark: SparkSession, root: str) -> DataFrame:
    """Pooled and fixed-effects DiD of the Portuguese score on the network that
    joins state and municipal schools, for the cohort with mostly "no" answers.

    Unit codes may be stored as decimal numbers; a fractional one fails the job."""
    scores = current_scores(read_with_key(spark, root, "assessment_scores", "id_municipio"))
    panel = build_panel(scores, networks=["total - estadual e municipal"], subjects=["LP"]).where("media is not null")
    rows = materialize(add_did_flags(flag_cohort(panel, treated_units(
        spark, root, "no", read_with_key(spark, root, "survey_sheet", "co_municipio")))))
    names = ["term", "estimate", "std_error", "statistic", "p_value", "ci_lower", "ci_upper"]
    pooled = did_table(rows).withColumnRenamed("z", "statistic").select(F.lit("pooled").alias("model"), *names)
    fixed = (with_inference(twfe_table(rows)).withColumn("term", F.lit("did")).withColumnRenamed("t_stat", "statistic")
             .select(F.lit("fixed_effects").alias("model"), *names))
    n_obs, n_units = rows.agg(F.count("*"), F.count_distinct("id_municipio")).head()
    return pooled.unionByName(fixed).withColumns({"n_obs": F.lit(n_obs).cast("long"), "n_units": F.lit(n_units).cast("long")})


def twfe_by_network(spark: SparkSession, root: str, scale: str = "df") -> DataFrame:
    """TWFE DiD slope per subject and real school network, on the
    network-level outcome panel (unit and year effects within each network),
    clustered by unit.  Shows which networks carry the effect once stable
    unit differences and common year shocks are removed."""
    return twfe_table(materialize(network_model_input(spark, root)), [*SEGMENT, "rede"], scale)


def twfe_panel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unit and period counts, observations per unit, four R squared
    measures and the poolability F test of the TWFE fit, per subject."""
    rows = model_rows(spark, root)
    fe = twfe(rows, "media", ["did"], unit="id_municipio", time="ano", by=SEGMENT)
    pos = len(fe.dummies)
    seg = fe.fit.segments.select(
        *SEGMENT, F.col("beta")[pos].alias("_b"), F.col("ssr").alias("_ssr"),
        F.col("xtx_inv_diag")[pos].alias("_inv_dd"), F.col("n_obs").alias("_n"))

    unit = rows.groupBy(*SEGMENT, "id_municipio").agg(
        F.count(F.lit(1)).alias("_obs"), F.avg("media").alias("_ym"), F.avg("did").alias("_dm"),
        F.sum(F.col("media") * F.col("media")).alias("_syy"), F.sum(F.col("media") * F.col("did")).alias("_syd"),
        F.sum(F.col("did") * F.col("did")).alias("_sdd"))
    per_seg = unit.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("n_units"), F.min("_obs").alias("obs_per_unit_min"),
        F.avg("_obs").alias("obs_per_unit_mean"), F.max("_obs").alias("obs_per_unit_max"),
        F.sum("_syy").alias("_syy"), F.sum("_syd").alias("_syd"), F.sum("_sdd").alias("_sdd"),
        # Within sums: sum over units of (sum x y - obs * mean x * mean y).
        F.sum(F.col("_syy") - F.col("_obs") * F.col("_ym") * F.col("_ym")).alias("_wyy"),
        F.sum(F.col("_syd") - F.col("_obs") * F.col("_ym") * F.col("_dm")).alias("_wyd"),
        F.sum(F.col("_sdd") - F.col("_obs") * F.col("_dm") * F.col("_dm")).alias("_wdd"),
        # Between sums over unit means, each unit once.
        F.sum(F.col("_ym") * F.col("_ym")).alias("_byy"), F.sum(F.col("_ym") * F.col("_dm")).alias("_byd"),
        F.sum(F.col("_dm") * F.col("_dm")).alias("_bdd"))
    pooled = ols(rows, "media", ["did"], cluster="id_municipio", by=SEGMENT).segments.select(
        *SEGMENT, F.col("ssr").alias("_ssr_pooled"))

    out = seg.join(per_seg, SEGMENT).join(_period_counts(rows), SEGMENT).join(pooled, SEGMENT)
    b = F.col("_b")

    def r2(syy, syd, sdd):
        return 1 - (F.col(syy) - 2 * b * F.col(syd) + b * b * F.col(sdd)) / F.col(syy)

    two_way_total = F.col("_ssr") + b * b / F.col("_inv_dd")
    g, t, n = F.col("n_units"), F.col("n_periods"), F.col("_n")
    df_resid = n - 1 - (g + t - 1)
    return out.select(
        *SEGMENT, "n_units", "n_periods", "obs_per_unit_min", "obs_per_unit_mean", "obs_per_unit_max",
        (1 - F.col("_ssr") / two_way_total).alias("r2"),
        r2("_wyy", "_wyd", "_wdd").alias("r2_within"),
        r2("_byy", "_byd", "_bdd").alias("r2_between"),
        r2("_syy", "_syd", "_sdd").alias("r2_overall"),
        F.when(df_resid > 0, ((F.col("_ssr_pooled") - F.col("_ssr")) / (g + t - 2))
               / (F.col("_ssr") / df_resid)).alias("poolability_f"),
    )


def twfe_iterative_absorption(spark: SparkSession, root: str) -> DataFrame:
    """TWFE slope per subject without dummies, with the rounds used."""
    return absorb_slope(model_input_frame(spark, root), "media", "did", unit="id_municipio", time="ano", by=SEGMENT)


def twfe_state_years(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-effects DiD per subject with effects for every state and year.

    States closed and reopened their schools at different times.  With a year
    effect of their own, treated units are compared with controls of their state
    only.  ``n_sets`` counts the states that nothing links with another."""
    states = read_table(spark, root, "population_total").groupBy("id_municipio").agg(F.min("sigla_uf").alias("sigla_uf"))
    rows = materialize(model_input_frame(spark, root).join(states, "id_municipio")
                       .withColumn("state_year", F.concat_ws(" ", "sigla_uf", "ano")))
    effects = rows.groupBy(*SEGMENT).agg(F.count_distinct("state_year").alias("n_effects"))
    return (absorb_slope(rows, "media", "did", "id_municipio", "state_year", SEGMENT).join(effects, SEGMENT)
            .join(connected_sets(rows, "id_municipio", "state_year", SEGMENT), SEGMENT)
            .select(*SEGMENT, "estimate", "n_effects", "n_sets", "iterations", "converged"))


def event_terms(periods, reference: int = REFERENCE_YEAR) -> list[tuple[int, str]]:
    return [(p, f"_ev{p}") for p in periods if p != reference]


def event_fit(rows: DataFrame, by=SEGMENT, reference: int = REFERENCE_YEAR):
    """TWFE fit of the outcome on treated-by-edition indicators for every
    edition but ``reference``, per segment (``by``)."""
    periods = period_values(rows, "ano")
    terms = event_terms(periods, reference)
    rows = rows.withColumns({name: (F.col("sem_estrategia") * (F.col("ano") == p).cast("int")).cast("double")
                             for p, name in terms})
    fe = twfe(rows, "media", [name for _, name in terms], unit="id_municipio", time="ano", by=list(by),
              periods=periods)
    return fe, terms


def event_study_fit(spark: SparkSession, root: str, reference: int = REFERENCE_YEAR):
    return event_fit(model_rows(spark, root), SEGMENT, reference)


def event_table(fe: TwfeFit, terms, by) -> DataFrame:
    """One row per segment and non-reference edition: the indicator's
    coefficient and unit-clustered error (NULL when not estimable)."""
    by = list(by)
    offset = len(fe.dummies)
    entries = F.array(*[F.struct(F.lit(p).alias("ano"), F.col("beta")[offset + i].alias("estimate"),
                                 F.col("std_errors")[offset + i].alias("std_error"))
                        for i, (p, _) in enumerate(terms)])
    return fe.fit.segments.select(*by, F.explode(entries).alias("_e")).select(
        *by, F.col("_e.ano").cast("int").alias("ano"), "_e.estimate", "_e.std_error")


def event_study(spark: SparkSession, root: str) -> DataFrame:
    """Treated-control differences per edition relative to 2019, with unit
    and year effects, per subject."""
    fe, terms = event_study_fit(spark, root)
    return event_table(fe, terms, SEGMENT)


def event_study_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Event study per subject and real school network on the network-level
    outcome panel: treated-control differences per edition relative to 2019,
    with unit and year effects within each network, clustered by unit.  An
    edition a network cannot estimate (no treated row that year, say) is
    NULL."""
    by = [*SEGMENT, "rede"]
    fe, terms = event_fit(materialize(network_model_input(spark, root)), by)
    return event_table(fe, terms, by)


def pre_trend_test(spark: SparkSession, root: str) -> DataFrame:
    """Joint robust F test that every event-study coefficient before 2019 is
    zero, per subject (coefficients that cannot be estimated are left out)."""
    fe, terms = event_study_fit(spark, root)
    pre = [name for p, name in terms if p < REFERENCE_YEAR]
    return wald_test(fe.fit, pre, skip_missing=True).withColumnRenamed("df_num", "n_coefficients")
