"""School census jobs over enrolments (the largest, skewed table) and schools.

Enrolment rows repeat (exact copies share an enrolment id), and one capital
unit holds about a tenth of all rows.  Deduplication is keyed by enrolment
id, which hashes evenly whatever the unit, and every per-unit count after it
combines map-side before the shuffle, so the large unit costs one partial
row per task rather than one task for all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.covariates import PRIMARY_STAGE_CODES
from panelspark.session import source_table_path
from panelspark.sources.files import replace_partitions, store
from panelspark.sources.tables import read_table

# Enrolment stage codes by band.
INFANT_STAGES = ["1", "2", "3"]
EARLY_PRIMARY_STAGES = ["14", "15", "16", "17", "18"]
LATE_PRIMARY_STAGES = ["19", "20", "21", "41"]
# State and municipal network codes, and the municipal one.
STATE_AND_MUNICIPAL = ["2", "3"]
MUNICIPAL_CODE = "3"
# Race code counted by race_share_by_stage.
RACE_CODE = "1"


def stage_band(stage: str = "etapa_ensino"):
    """Stage band of an enrolment: infantil, anos iniciais, anos finais or outros."""
    c = F.col(stage)
    return (F.when(c.isin(INFANT_STAGES), F.lit("infantil"))
            .when(c.isin(EARLY_PRIMARY_STAGES), F.lit("anos iniciais"))
            .when(c.isin(LATE_PRIMARY_STAGES), F.lit("anos finais"))
            .otherwise(F.lit("outros")))


def distinct_enrolments(enrolments: DataFrame) -> DataFrame:
    """One row per enrolment id, for any projection that keeps the id.

    Rows sharing an id are identical, so dropping exact copies is the same
    as keeping one row per id.  ``distinct`` runs as a hash aggregation that
    combines copies map-side and shuffles on all columns (the id among them,
    so evenly), where keeping the first row per id would sort every task's
    rows to aggregate its string columns.
    """
    return enrolments.distinct()


def distinct_schools(census: DataFrame) -> DataFrame:
    """One row per (school, year): rows sharing both are identical, so this
    drops exact copies, as :func:`distinct_enrolments` does."""
    return census.distinct()


# --- jobs -----------------------------------------------------------------

def enrolments_clean_write(spark: SparkSession, root: str) -> DataFrame:
    """Distinct enrolments in a lasting table of the source folder, stored by
    year.  A run replaces the years that it has rows for and returns them."""
    enrolments = read_table(spark, root, "enrolments")
    return replace_partitions(distinct_enrolments(enrolments), source_table_path(spark, "enrolments_clean", root), ["ano"], enrolments)


def school_census_clean(spark: SparkSession, root: str) -> DataFrame:
    """One row per school and year, stored by year."""
    clean = distinct_schools(read_table(spark, root, "school_census"))
    return store(spark, clean, "school_census_clean", partition_by=["ano"])


def enrolment_counts_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct enrolments per unit, year, network code and stage band."""
    enr = read_table(spark, root, "enrolments").select("id_matricula", "ano", "id_municipio", "rede", "etapa_ensino")
    return (distinct_enrolments(enr).groupBy("ano", "id_municipio", "rede", stage_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("n")))


def _primary_public(spark: SparkSession, root: str) -> DataFrame:
    enr = read_table(spark, root, "enrolments").where(
        F.col("rede").isin(STATE_AND_MUNICIPAL) & F.col("etapa_ensino").isin(PRIMARY_STAGE_CODES)
    ).select("id_matricula", "ano", "id_municipio", "rede", "etapa_ensino", "raca_cor")
    band = F.when(F.col("etapa_ensino").isin(EARLY_PRIMARY_STAGES), F.lit("anos iniciais")).otherwise(
        F.lit("anos finais"))
    return distinct_enrolments(enr).withColumn("band", band)


def race_share_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Share of state and municipal primary enrolments with race code 1."""
    rows = _primary_public(spark, root)
    return rows.groupBy("ano", "id_municipio", "band").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("raca_cor") == RACE_CODE, 1).otherwise(0)).alias("_k"),
    ).select("ano", "id_municipio", "band", "n", (F.col("_k") / F.col("n")).alias("share"))


def municipal_network_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of public primary enrolments in the municipal network."""
    rows = _primary_public(spark, root)
    return rows.groupBy("ano", "id_municipio", "band").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("rede") == MUNICIPAL_CODE, 1).otherwise(0)).alias("_k"),
    ).select("ano", "id_municipio", "band", "n", (F.col("_k") / F.col("n")).alias("share"))


def enrolments_per_school(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments per school and year of the census, 0 for empty schools."""
    schools = distinct_schools(read_table(spark, root, "school_census").select(
        "id_escola", "ano", "id_municipio", "rede"))
    enr = distinct_enrolments(read_table(spark, root, "enrolments").select("id_matricula", "id_escola", "ano"))
    counts = enr.groupBy("id_escola", "ano").agg(F.count(F.lit(1)).alias("n_enrolments"))
    return schools.join(counts, ["id_escola", "ano"], "left").select(
        "id_escola", "ano", "id_municipio", "rede",
        F.coalesce(F.col("n_enrolments"), F.lit(0)).cast("long").alias("n_enrolments"))


def approx_distinct_schools(spark: SparkSession, root: str, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct schools with enrolments per unit and year.

    HyperLogLog sketches merge map-side, so the skewed unit costs one sketch
    per task and no enrolment is shuffled.  A unit with few schools has a
    sketch of a few bytes; the largest have ``2 ** log2_buckets`` buckets,
    with a standard error under one percent."""
    enr = read_table(spark, root, "enrolments").select("ano", "id_municipio", "id_escola")
    return enr.groupBy("ano", "id_municipio").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_escola", log2_buckets)).alias("n_schools"))


# DuckDB statements over views named as the tables.
ENROLMENT_COUNTS_BY_STAGE_SQL = """
SELECT ano, id_municipio, rede,
       CASE WHEN etapa_ensino IN ('1','2','3') THEN 'infantil'
            WHEN etapa_ensino IN ('14','15','16','17','18') THEN 'anos iniciais'
            WHEN etapa_ensino IN ('19','20','21','41') THEN 'anos finais'
            ELSE 'outros' END AS band,
       count(DISTINCT id_matricula) AS n
FROM enrolments GROUP BY ALL
"""


def _share_sql(numerator: str) -> str:
    return f"""
WITH e AS (SELECT DISTINCT id_matricula, ano, id_municipio, rede, etapa_ensino, raca_cor FROM enrolments
           WHERE rede IN ('2','3') AND etapa_ensino IN ('14','15','16','17','18','19','20','21','41'))
SELECT ano, id_municipio,
       CASE WHEN etapa_ensino IN ('14','15','16','17','18') THEN 'anos iniciais' ELSE 'anos finais' END AS band,
       count(*) AS n, sum(CASE WHEN {numerator} THEN 1 ELSE 0 END) / count(*) AS share
FROM e GROUP BY ALL
"""


RACE_SHARE_BY_STAGE_SQL = _share_sql("raca_cor = '1'")
MUNICIPAL_NETWORK_SHARE_SQL = _share_sql("rede = '3'")

ENROLMENTS_PER_SCHOOL_SQL = """
WITH s AS (SELECT DISTINCT id_escola, ano, id_municipio, rede FROM school_census),
e AS (SELECT id_escola, ano, count(DISTINCT id_matricula) AS n FROM enrolments GROUP BY id_escola, ano)
SELECT s.id_escola, s.ano, s.id_municipio, s.rede, coalesce(e.n, 0) AS n_enrolments
FROM s LEFT JOIN e USING (id_escola, ano)
"""

ENROLMENTS_CLEAN_WRITE_SQL = """
SELECT DISTINCT id_matricula, ano, id_municipio, id_escola, rede, etapa_ensino, raca_cor FROM enrolments
"""

SCHOOL_CENSUS_CLEAN_SQL = """
SELECT DISTINCT id_escola, ano, id_municipio, rede, tipo_localizacao, internet, banda_larga FROM school_census
"""
