"""Jobs about schools and their pupils from tables that are stored once.

Distinct schools do not add up: a school may have pupils of several networks and
moves between units.  So each area keeps a mergeable summary of its schools (an
exact bitmap or a sketch), and larger areas and longer spans are merged from the
smaller ones without another look at the pupils.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.ranking import global_row_number
from panelspark.plans.covariates import VALID_NETWORK_CODES
from panelspark.plans.did import unit_states
from panelspark.sources.files import store
from panelspark.sources.tables import read_table

# Schools in one bitmap.
BITMAP_BITS = 1 << 15
AREA = ["ano", "sigla_uf", "id_municipio", "rede"]
LEVELS = {"network": AREA, "unit": AREA[:3], "state": AREA[:2], "country": AREA[:1]}
# Sketches keep up to 2^14 schools exactly and are off by under 1 percent beyond.
LOG2_ENTRIES = 14


def pupil_areas(spark: SparkSession, root: str) -> DataFrame:
    """Pupils with and without internet per year, unit and network, and the
    schools they attend as a bitmap.

    Schools are numbered, and a row covers ``BITMAP_BITS`` numbers (``part``), so
    its pupil counts and its schools both add up over rows.  Pupils are counted
    per school first, which spreads the largest unit over its schools.
    """
    keys = ["id_escola", "ano"]
    pupils = read_table(spark, root, "enrolments").where(F.col("rede").isin(VALID_NETWORK_CODES)).select(
        "id_matricula", "id_municipio", "rede", *keys).distinct()
    attended = store(spark, pupils.groupBy("id_municipio", "rede", *keys).agg(F.count(F.lit(1)).alias("n")), "attended_schools")
    census = read_table(spark, root, "school_census").groupBy(*keys).agg(F.max("internet").alias("internet"))
    numbers = global_row_number(attended.select("id_escola").distinct(), ["id_escola"], "number")
    rows = attended.join(census, keys, "left").join(numbers, "id_escola").join(unit_states(spark, root), "id_municipio", "left")
    return rows.groupBy(*AREA, F.floor(F.col("number") / BITMAP_BITS).alias("part")).agg(
        F.expr(f"bitmap_construct_agg(number % {BITMAP_BITS})").alias("schools"), F.sum("n").alias("n_pupils"),
        F.sum(F.when(F.col("internet") == 0, F.col("n")).otherwise(0)).alias("n_without"),
        F.sum(F.when(F.col("internet").isNull(), F.col("n")).otherwise(0)).alias("n_unknown"))


def pupils_without_internet(spark: SparkSession, root: str) -> DataFrame:
    """Pupils in schools without internet per network, unit, state and country.

    All levels come from one stored table of networks."""
    areas = store(spark, pupil_areas(spark, root), "pupil_areas")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(c) if c in keys else F.lit(None).cast(areas.schema[c].dataType)).alias(c) for c in AREA]) for level, keys in LEVELS.items()])
    rows = areas.select(F.explode(levels).alias("_a"), "part", "schools", "n_pupils", "n_without", "n_unknown").select(
        "_a.*", "part", "schools", "n_pupils", "n_without", "n_unknown")
    counts = ["n_pupils", "n_without", "n_unknown"]
    merged = rows.groupBy("level", *AREA, "part").agg(F.bitmap_count(F.bitmap_or_agg("schools")).alias("n_schools"), *[F.sum(c).alias(c) for c in counts])
    table = merged.groupBy("level", *AREA).agg(*[F.sum(c).alias(c) for c in ("n_schools", *counts)])
    known = F.col("n_pupils") - F.col("n_unknown")
    return table.withColumn("pct_without", F.when(known > 0, 100 * F.col("n_without") / known))


def school_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Estimated schools that each two census years share, per unit.

    A theta sketch per unit and year is stored; years are compared by
    intersecting sketches, so no school is joined with itself."""
    census = read_table(spark, root, "school_census")
    sketches = store(spark, census.groupBy("id_municipio", "ano").agg(
        F.theta_sketch_agg("id_escola", LOG2_ENTRIES).alias("schools")), "school_sketches")
    a, b = (sketches.select("id_municipio", F.col("ano").alias(f"ano_{x}"), F.col("schools").alias(f"schools_{x}")) for x in "ab")
    both = a.join(b, "id_municipio").where("ano_a < ano_b")  # a unit has one row per census year
    return both.select("id_municipio", "ano_a", "ano_b", F.theta_sketch_estimate("schools_a").alias("n_a"), F.theta_sketch_estimate("schools_b").alias("n_b"),
                       F.theta_sketch_estimate(F.theta_intersection("schools_a", "schools_b")).alias("n_both"))


PUPILS_WITHOUT_INTERNET_SQL = """
WITH p AS (SELECT DISTINCT id_matricula, ano, id_municipio, rede, id_escola FROM enrolments WHERE rede IN ('1','2','3','4')),
c AS (SELECT id_escola, ano, max(internet) AS internet FROM school_census GROUP BY ALL),
u AS (SELECT id_municipio, min(sigla_uf) AS sigla_uf FROM population_total GROUP BY ALL),
r AS (SELECT p.*, internet, sigla_uf FROM p LEFT JOIN c USING (id_escola, ano) LEFT JOIN u USING (id_municipio)),
l AS (SELECT 'network' AS level, ano, sigla_uf, id_municipio, rede, id_escola, internet FROM r
      UNION ALL SELECT 'unit', ano, sigla_uf, id_municipio, NULL, id_escola, internet FROM r
      UNION ALL SELECT 'state', ano, sigla_uf, NULL, NULL, id_escola, internet FROM r
      UNION ALL SELECT 'country', ano, NULL, NULL, NULL, id_escola, internet FROM r)
SELECT level, ano, sigla_uf, id_municipio, rede, count(DISTINCT id_escola) AS n_schools, count(*) AS n_pupils,
       count(*) FILTER (internet = 0) AS n_without, count(*) FILTER (internet IS NULL) AS n_unknown,
       CASE WHEN count(internet) > 0 THEN 100 * count(*) FILTER (internet = 0) / count(internet) END AS pct_without
FROM l GROUP BY ALL
"""
