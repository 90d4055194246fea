"""Difference-in-differences jobs that change what is compared: closures of
different length, scores weighted by pupils, and outcomes other than scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.scalar import NETWORK_CODES
from panelspark.operators.pooled_did import pooled_did
from panelspark.plans.covariates import PRIMARY_STAGE_CODES, PRIMARY_STAGE_LABELS, PUBLIC_NETWORKS
from panelspark.plans.did import DID_REGRESSORS, DID_MODEL_INPUT_SQL, add_did_flags, flag_cohort, model_input_frame
from panelspark.plans.scores import REAL_NETWORKS, current_scores, outcome_rows, panel_rows
from panelspark.plans.survey import treated_units
from panelspark.session import materialize
from panelspark.sources.files import store
from panelspark.sources.tables import read_table

# The last edition before the closures.
BASE_YEAR = 2019
# Closures had begun in this year, so it is neither before nor after.
CLOSURE_YEAR = 2020
OUTCOMES = ["media_lp", "media_mt", "taxa_aprovacao", "ideb", "tdi_ef", "had_ef", "log_enrolments"]


def reopening_years(spark: SparkSession, root: str) -> DataFrame:
    """The year in which a unit's last network reopened; NULL if none reported."""
    return read_table(spark, root, "school_reopening").groupBy("co_municipio").agg(
        F.year(F.max("dt_retorno")).alias("reopening_year"))


def staggered_adoption_did(spark: SparkSession, root: str) -> DataFrame:
    """Change since 2019 of treated units, by the year their schools reopened,
    less that of control units, per subject and edition.

    Each unit's editions meet in one row, and everything after that is one
    aggregation.  Treated units without a reopening date are left out.
    """
    edition = F.struct("ano", "media")
    units = model_input_frame(spark, root).groupBy("disciplina", "id_municipio", "sem_estrategia").agg(
        F.max(F.when(F.col("ano") == BASE_YEAR, F.col("media"))).alias("_base"),
        F.collect_list(F.when(F.col("ano") != BASE_YEAR, edition)).alias("_later"))
    changes = (units.where(F.col("_base").isNotNull())
               .join(reopening_years(spark, root), F.col("id_municipio") == F.col("co_municipio"), "left")
               .select("disciplina", "sem_estrategia", "_base", F.inline("_later"),
                       F.when(F.col("sem_estrategia") == 1, F.col("reopening_year")).alias("reopening_year"))
               .where((F.col("sem_estrategia") == 0) | F.col("reopening_year").isNotNull())
               .withColumn("_change", F.col("media") - F.col("_base")))
    groups = changes.groupBy("disciplina", "ano", "reopening_year").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_change").alias("_mean"), F.var_samp("_change").alias("_var"))
    # One row per reopening year and the controls' row, which has none.
    edition_rows = Window.partitionBy("disciplina", "ano")
    control = {c: F.max(F.when(F.col("reopening_year").isNull(), F.col(c))).over(edition_rows) for c in ("_n", "_mean", "_var")}
    both = groups.withColumns({f"_control{c}": v for c, v in control.items()}).where(F.col("reopening_year").isNotNull())
    return both.select(
        "disciplina", "reopening_year", "ano", (F.col("ano") - F.col("reopening_year")).alias("years_open"),
        F.col("_n").alias("n_treated"), F.coalesce("_control_n", F.lit(0)).cast("long").alias("n_control"),
        (F.col("_mean") - F.col("_control_mean")).alias("estimate"),
        F.sqrt(F.col("_var") / F.col("_n") + F.col("_control_var") / F.col("_control_n")).alias("std_error"))


def pupil_weighted_panel(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per subject, unit and edition over its pupils, and how many
    pupils took the test (``weight``)."""
    key = ["ano", "id_municipio", "rede", "serie"]
    pupils = read_table(spark, root, "assessment_participation").groupBy(*key).agg(
        F.max("alunos_avaliados").cast("long").alias("pupils")).where("pupils > 0")
    scores = panel_rows(current_scores(read_table(spark, root, "assessment_scores"))).where(F.col("media").isNotNull())
    return (scores.join(pupils, key).groupBy("disciplina", "ano", "id_municipio")
            .agg(F.sum("pupils").alias("weight"), F.sum(F.col("media") * F.col("pupils")).alias("_total"))
            .select("disciplina", "ano", "id_municipio", (F.col("_total") / F.col("weight")).alias("media"), "weight"))


def pupil_weighted_did(spark: SparkSession, root: str) -> DataFrame:
    """Pooled DiD per subject in which every pupil counts the same, so that
    large units weigh more.  The panel is stored as ``pupil_weighted_panel``."""
    panel = store(spark, pupil_weighted_panel(spark, root), "pupil_weighted_panel", partition_by=["disciplina"])
    rows = add_did_flags(flag_cohort(panel, treated_units(spark, root)))
    return pooled_did(rows, "media", "sem_estrategia", "pos", "id_municipio", by=["disciplina"],
                      terms=["Intercept", *DID_REGRESSORS], weight="weight")


def outcome_values(spark: SparkSession, root: str) -> DataFrame:
    """One value ``y`` per outcome, year and unit, without the closure year."""
    keys = ["ano", "id_municipio"]
    scores = outcome_rows(spark, root).select(
        F.concat(F.lit("media_"), F.lower("disciplina")).alias("outcome"), *keys, F.col("media").alias("y"))

    def means(table: str, where, columns: list[str]) -> DataFrame:
        wide = read_table(spark, root, table).where(where).groupBy(*keys).agg(*[F.avg(c).alias(c) for c in columns])
        return wide.unpivot(keys, columns, "outcome", "y").select("outcome", *keys, "y")

    quality = means("quality_index", F.col("rede").isin(PUBLIC_NETWORKS) & F.col("anos_escolares").isin(PRIMARY_STAGE_LABELS),
                    ["taxa_aprovacao", "ideb"])
    teaching = means("teaching_indicators", (F.col("localizacao") == "total") & F.col("rede").isin(REAL_NETWORKS),
                     ["tdi_ef", "had_ef"])
    # Copies go by the enrolment id, which spreads the largest unit evenly.
    pupils = read_table(spark, root, "enrolments").where(
        F.col("rede").isin(list(NETWORK_CODES)) & F.col("etapa_ensino").isin(PRIMARY_STAGE_CODES)
    ).select(*keys, "id_matricula").distinct().groupBy(*keys).agg(F.log(F.count("id_matricula")).alias("y"))
    parts = [scores, quality, teaching, pupils.select(F.lit("log_enrolments").alias("outcome"), *keys, "y")]
    return reduce(DataFrame.unionByName, parts).where(F.col("y").isNotNull() & (F.col("ano") != CLOSURE_YEAR))


def did_outcome_battery(spark: SparkSession, root: str) -> DataFrame:
    """Pooled DiD on seven school outcomes, fitted in one job with the outcome
    as the segment, and p-values adjusted by Holm's method for testing many."""
    rows = materialize(add_did_flags(flag_cohort(outcome_values(spark, root), treated_units(spark, root))))
    effects = pooled_did(rows, "y", "sem_estrategia", "pos", "id_municipio", by=["outcome"]).where(F.col("term") == "did")
    sizes = rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_obs"))
    names = spark.range(1).select(F.explode(F.array(*[F.lit(o) for o in OUTCOMES])).alias("outcome"))
    table = names.join(sizes, "outcome", "left").join(effects, "outcome", "left")
    # Seven rows in all, so one window over those with a p-value is small.
    tested = Window.partitionBy(F.col("p_value").isNull())
    ranked = tested.orderBy("p_value", "outcome")
    adjusted = F.least(F.lit(1.0), F.col("p_value") * (F.count(F.lit(1)).over(tested) - F.row_number().over(ranked) + 1))
    return table.withColumn("_adjusted", adjusted).select(
        "outcome", F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"), "estimate", "std_error", "p_value",
        F.when(F.col("p_value").isNotNull(), F.max("_adjusted").over(ranked)).alias("p_holm"))


# DuckDB statement of the staggered estimates, over views named as the tables.
STAGGERED_ADOPTION_SQL = f"""
WITH input AS ({DID_MODEL_INPUT_SQL}),
reopened AS (SELECT co_municipio, year(max(dt_retorno)) AS reopening_year FROM school_reopening GROUP BY co_municipio),
changes AS (
  SELECT l.disciplina, l.ano, l.id_municipio, l.sem_estrategia, l.media - b.media AS change
  FROM input l JOIN input b ON b.disciplina = l.disciplina AND b.id_municipio = l.id_municipio AND b.ano = 2019
  WHERE l.ano <> 2019),
treated AS (
  SELECT disciplina, reopening_year, ano, count(*) AS n, avg(change) AS mean, var_samp(change) AS v
  FROM changes JOIN reopened ON co_municipio = id_municipio
  WHERE sem_estrategia = 1 AND reopening_year IS NOT NULL GROUP BY ALL),
control AS (
  SELECT disciplina, ano, count(*) AS n, avg(change) AS mean, var_samp(change) AS v
  FROM changes WHERE sem_estrategia = 0 GROUP BY ALL)
SELECT t.disciplina, CAST(reopening_year AS INTEGER) AS reopening_year, t.ano,
       CAST(t.ano - reopening_year AS INTEGER) AS years_open, t.n AS n_treated, coalesce(c.n, 0) AS n_control,
       t.mean - c.mean AS estimate, sqrt(t.v / t.n + c.v / c.n) AS std_error
FROM treated t LEFT JOIN control c ON c.disciplina = t.disciplina AND c.ano = t.ano
"""
