"""Survey jobs: cleaning the remote-teaching survey and deriving the cohort.

The survey sheet has one row per unit, location and network, with subtotal
rows (networks ``Total`` and ``Pública``) and note rows (no unit) mixed in.
Cleaning keeps unit-level rows of real networks at location ``Total``; the
treated cohort is every unit where at least one network had fewer than 20
percent of schools answering yes (the alternative rule: 90 percent or more
answering no).  One qualifying network flags the whole unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.scalar import is_present, nan_to_null
from panelspark.operators.aggregates import histogram, label_frequencies
from panelspark.operators.cleaning import not_in, threshold_rows
from panelspark.session import new_table_path
from panelspark.sources.files import store, write_parquet
from panelspark.sources.tables import read_table

# Location kept by cleaning and network labels that are subtotals.
KEPT_LOCATION = "Total"
SUBTOTAL_NETWORKS = ["Total", "Pública"]

# Treatment rules: percent answering yes below 20 (default), or percent
# answering no at or above 90.
YES_CUTOFF = 20.0
NO_CUTOFF = 90.0

PERCENT_COLUMNS = ["perc_quest_3_s", "perc_quest_3_n"]


def clean_survey(survey: DataFrame) -> DataFrame:
    """Unit-level rows of real networks at location Total, NaN turned to NULL.

    Labels compare exactly; a NULL network label is kept; repeated rows are
    kept as often as they occur.
    """
    cond = (F.col("co_municipio").isNotNull() & (F.col("tp_localizacao") == KEPT_LOCATION)
            & not_in("tp_dependencia", SUBTOTAL_NETWORKS))
    return survey.where(cond).withColumns({c: nan_to_null(c) for c in PERCENT_COLUMNS})


def cohort(clean: DataFrame, column: str = "perc_quest_3_s", op: str = "<",
           cutoff: float = YES_CUTOFF) -> DataFrame:
    """Distinct units with at least one cleaned row passing the rule."""
    return threshold_rows(clean, column, op, cutoff).select("co_municipio").distinct()


def treated_units(spark: SparkSession, root: str, rule: str = "yes", survey: DataFrame | None = None) -> DataFrame:
    """The treated cohort under ``rule`` ('yes' or 'no'), of the survey sheet in
    ``root`` or of ``survey``."""
    clean = clean_survey(read_table(spark, root, "survey_sheet") if survey is None else survey)
    if rule == "yes":
        return cohort(clean, "perc_quest_3_s", "<", YES_CUTOFF)
    if rule == "no":
        return cohort(clean, "perc_quest_3_n", ">=", NO_CUTOFF)
    raise ValueError(f"unknown treatment rule: {rule}")


# --- jobs -----------------------------------------------------------------

def survey_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean the survey sheet and store it as the table ``survey_clean``."""
    return store(spark, clean_survey(read_table(spark, root, "survey_sheet")), "survey_clean")


def treated_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Units with a network below 20 percent 'yes'; stored as ``treated_cohort``."""
    return store(spark, treated_units(spark, root, "yes"), "treated_cohort")


def treated_cohort_no_rule(spark: SparkSession, root: str) -> DataFrame:
    """Units with a network at or above 90 percent 'no'; stored as ``treated_cohort_no_rule``."""
    return store(spark, treated_units(spark, root, "no"), "treated_cohort_no_rule")


def cohort_size(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct units and columns of the qualifying survey rows."""
    survey = read_table(spark, root, "survey_sheet")
    rows = threshold_rows(clean_survey(survey), "perc_quest_3_s", "<", YES_CUTOFF)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("co_municipio").alias("n_units"),
    ).withColumn("n_columns", F.lit(len(survey.columns)).cast("int"))


def survey_histogram_yes(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of the percent answering yes over cleaned rows."""
    clean = clean_survey(read_table(spark, root, "survey_sheet"))
    return histogram(clean, "perc_quest_3_s", bins=10)


def survey_histogram_no(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of the percent answering no over cleaned rows."""
    clean = clean_survey(read_table(spark, root, "survey_sheet"))
    return histogram(clean, "perc_quest_3_n", bins=10)


def survey_label_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every location and network label of the raw sheet."""
    survey = read_table(spark, root, "survey_sheet")
    return label_frequencies(survey, ["tp_localizacao", "tp_dependencia"])


def survey_distinct_networks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct network labels surviving cleaning, NULL included."""
    return clean_survey(read_table(spark, root, "survey_sheet")).select("tp_dependencia").distinct()


def validation_reasons(survey: DataFrame) -> DataFrame:
    """Each survey row with the first reason it is dropped, or 'kept'."""
    reason = (
        F.when(F.col("co_municipio").isNull(), F.lit("no_unit"))
        .when(~F.coalesce(F.col("tp_localizacao") == KEPT_LOCATION, F.lit(False)), F.lit("location"))
        .when(~not_in("tp_dependencia", SUBTOTAL_NETWORKS), F.lit("subtotal"))
        .when(~is_present("perc_quest_3_s"), F.lit("missing_share"))
        .otherwise(F.lit("kept"))
    )
    return survey.withColumn("reason", reason)


def survey_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per keep/drop reason; dropped rows go to ``survey_quarantine``.

    The reasons are computed once and persisted to storage with the
    quarantine, so the report and the quarantine agree row for row.
    """
    tagged = validation_reasons(read_table(spark, root, "survey_sheet"))
    path = new_table_path(spark, "survey_validation")
    write_parquet(tagged, path, partition_by=["reason"])
    stored = spark.read.parquet(path)
    quarantine = stored.where(~F.col("reason").isin("kept", "missing_share"))
    write_parquet(quarantine, new_table_path(spark, "survey_quarantine"))
    return stored.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def treated_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed and treated units per state (a unit's state is the smallest
    non-NULL state of its cleaned rows)."""
    clean = clean_survey(read_table(spark, root, "survey_sheet"))
    units = clean.groupBy("co_municipio").agg(
        F.min("sg_uf").alias("sg_uf"),
        F.max(F.when(is_present("perc_quest_3_s") & (F.col("perc_quest_3_s") < YES_CUTOFF), 1)
              .otherwise(0)).alias("_treated"),
    )
    return units.groupBy("sg_uf").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("_treated").cast("long").alias("n_treated"),
    ).withColumn("share", F.col("n_treated") / F.col("n_units"))


# DuckDB statement of the cleaning rule, over a view named survey_sheet.
SURVEY_CLEAN_SQL = """
SELECT co_municipio, no_municipio, sg_uf, tp_localizacao, tp_dependencia, qt_escolas,
       CASE WHEN isnan(perc_quest_3_s) THEN NULL ELSE perc_quest_3_s END AS perc_quest_3_s,
       CASE WHEN isnan(perc_quest_3_n) THEN NULL ELSE perc_quest_3_n END AS perc_quest_3_n
FROM survey_sheet
WHERE co_municipio IS NOT NULL AND tp_localizacao = 'Total'
  AND (tp_dependencia IS NULL OR tp_dependencia NOT IN ('Total', 'Pública'))
"""

# DuckDB statement of the treated cohort (percent yes below 20).
TREATED_COHORT_SQL = f"""
SELECT DISTINCT co_municipio FROM ({SURVEY_CLEAN_SQL}) c
WHERE perc_quest_3_s IS NOT NULL AND perc_quest_3_s < 20
"""

# DuckDB statement of the alternative cohort (percent no at least 90).
TREATED_COHORT_NO_RULE_SQL = f"""
SELECT DISTINCT co_municipio FROM ({SURVEY_CLEAN_SQL}) c
WHERE perc_quest_3_n IS NOT NULL AND perc_quest_3_n >= 90
"""

# DuckDB statement of the cohort size report.
COHORT_SIZE_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT co_municipio) AS n_units, 8 AS n_columns
FROM ({SURVEY_CLEAN_SQL}) c
WHERE perc_quest_3_s IS NOT NULL AND perc_quest_3_s < 20
"""

# DuckDB statement of the raw label frequencies.
SURVEY_LABEL_FREQUENCIES_SQL = """
SELECT 'tp_localizacao' AS label_column, tp_localizacao AS label, count(*) AS n
FROM survey_sheet GROUP BY tp_localizacao
UNION ALL
SELECT 'tp_dependencia', tp_dependencia, count(*) FROM survey_sheet GROUP BY tp_dependencia
"""

# DuckDB statement of the validation report.
SURVEY_VALIDATION_REPORT_SQL = """
SELECT reason, count(*) AS n FROM (
  SELECT CASE
    WHEN co_municipio IS NULL THEN 'no_unit'
    WHEN tp_localizacao IS NULL OR tp_localizacao <> 'Total' THEN 'location'
    WHEN tp_dependencia IN ('Total', 'Pública') THEN 'subtotal'
    WHEN perc_quest_3_s IS NULL OR isnan(perc_quest_3_s) THEN 'missing_share'
    ELSE 'kept' END AS reason
  FROM survey_sheet) t
GROUP BY reason
"""

# DuckDB statement of the distinct networks surviving cleaning.
SURVEY_DISTINCT_NETWORKS_SQL = f"SELECT DISTINCT tp_dependencia FROM ({SURVEY_CLEAN_SQL}) c"

# DuckDB statement of the per-state cohort shares.
TREATED_SHARE_BY_STATE_SQL = f"""
WITH c AS ({SURVEY_CLEAN_SQL}),
u AS (SELECT co_municipio, min(sg_uf) AS sg_uf,
             max(CASE WHEN perc_quest_3_s < 20 THEN 1 ELSE 0 END) AS treated
      FROM c GROUP BY co_municipio)
SELECT sg_uf, count(*) AS n_units, sum(treated) AS n_treated,
       sum(treated) / count(*) AS share
FROM u GROUP BY sg_uf
"""
