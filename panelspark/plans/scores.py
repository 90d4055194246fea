"""Assessment score jobs: current releases and the unit-by-year outcome panel.

Scores arrive as releases: a score key (year, unit, network, location,
grade, subject) can be published more than once, and the latest release
wins.  The outcome panel is the exact mean of the current scores over grades
5 and 9 and the four real networks at location ``total``, rounded half away
from zero to two decimals, per subject, year and unit.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.scalar import exact_mean_if, exact_mean_rounded
from panelspark.operators.aggregates import histogram
from panelspark.operators.cleaning import latest_per_key
from panelspark.session import materialize, new_table_path
from panelspark.sources.files import read_csv, store, write_csv
from panelspark.sources.schemas import SCORE_KEY
from panelspark.sources.tables import read_table

# Real school networks; the aggregates 'publica', 'total' and
# 'total - estadual e municipal' never enter a panel.
REAL_NETWORKS = ["federal", "estadual", "municipal", "privada"]
PANEL_GRADES = [5, 9]
SUBJECTS = ["LP", "MT"]
PANEL_LOCATION = "total"


def current_scores(scores: DataFrame) -> DataFrame:
    """The latest release of every score key (exact copies count once; a
    latest release with NULL media stays NULL)."""
    return latest_per_key(scores, SCORE_KEY, "published_at")


def panel_rows(current: DataFrame, grades=PANEL_GRADES, networks=REAL_NETWORKS,
               subjects=SUBJECTS, location: str = PANEL_LOCATION) -> DataFrame:
    """Current scores that enter the outcome panel."""
    return current.where(
        (F.col("localizacao") == location) & F.col("serie").isin(list(grades))
        & F.col("rede").isin(list(networks)) & F.col("disciplina").isin(list(subjects))
    )


def build_panel(current: DataFrame, keys=("disciplina", "ano", "id_municipio"), **filters) -> DataFrame:
    """Rounded exact mean score per key over the panel rows."""
    rows = panel_rows(current, **filters)
    return rows.groupBy(*keys).agg(exact_mean_rounded("media").alias("media"))


def score_panel_frame(spark: SparkSession, root: str) -> DataFrame:
    """The study's outcome panel: (disciplina, ano, id_municipio, media)."""
    current = current_scores(read_table(spark, root, "assessment_scores"))
    return build_panel(current)


def outcome_rows(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with a non-NULL outcome."""
    return score_panel_frame(spark, root).where(F.col("media").isNotNull())


# --- jobs -----------------------------------------------------------------

def score_releases_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every score key, stored as ``current_scores``."""
    current = current_scores(read_table(spark, root, "assessment_scores"))
    return store(spark, current, "current_scores", partition_by=["ano"])


def score_panel(spark: SparkSession, root: str) -> DataFrame:
    """Outcome panel stored as ``score_panel``, partitioned by subject."""
    return store(spark, score_panel_frame(spark, root), "score_panel", partition_by=["disciplina"])


def score_panel_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean per subject, year, unit and real network."""
    current = current_scores(read_table(spark, root, "assessment_scores"))
    return build_panel(current, keys=("disciplina", "ano", "id_municipio", "rede"))


def panel_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Score keys with more than one raw row, with their release span."""
    scores = read_table(spark, root, "assessment_scores")
    return (scores.groupBy(*SCORE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("published_at").alias("n_releases"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    ).where(F.col("n_rows") > 1))


def release_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys, revisions and release span per edition (copies count once).

    Distinct releases are first reduced per (key, release) with a map-side
    combine; counting keys then needs no second distinct over raw rows.
    """
    scores = read_table(spark, root, "assessment_scores").select(*SCORE_KEY, "published_at")
    releases = scores.distinct()
    per_key = releases.groupBy(*SCORE_KEY).agg(
        F.count(F.lit(1)).alias("_releases"),
        F.min("published_at").alias("_first"), F.max("published_at").alias("_last"))
    return per_key.groupBy("ano").agg(
        F.sum("_releases").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        (F.sum("_releases") - F.count(F.lit(1))).cast("long").alias("n_revisions"),
        F.min("_first").alias("first_release"),
        F.max("_last").alias("last_release"),
    )


def grade_subject_panel(spark: SparkSession, root: str) -> DataFrame:
    """Wide panel: one rounded mean per subject and grade (grade 12 rows
    create the unit-year row but no value)."""
    current = current_scores(read_table(spark, root, "assessment_scores"))
    rows = current.where((F.col("localizacao") == PANEL_LOCATION) & F.col("rede").isin(REAL_NETWORKS))
    cells = [(s, g) for s in SUBJECTS for g in PANEL_GRADES]
    return rows.groupBy("ano", "id_municipio").agg(*[
        exact_mean_if("media", (F.col("disciplina") == s) & (F.col("serie") == g)).alias(f"{s.lower()}_{g}")
        for s, g in cells
    ])


def panel_balance_report(spark: SparkSession, root: str) -> DataFrame:
    """Editions with an outcome per subject and unit, and whether the unit
    covers every edition of its subject's panel."""
    panel = outcome_rows(spark, root)
    per_unit = panel.groupBy("disciplina", "id_municipio").agg(
        F.count_distinct("ano").cast("int").alias("n_years"),
        F.min("ano").alias("first_year"), F.max("ano").alias("last_year"))
    editions = panel.groupBy("disciplina").agg(F.count_distinct("ano").cast("int").alias("_editions"))
    return (per_unit.join(F.broadcast(editions), "disciplina")
            .withColumn("balanced", F.col("n_years") == F.col("_editions")).drop("_editions"))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the outcome per subject and year (1% rank
    error, from mergeable sketches), with the exact count."""
    panel = outcome_rows(spark, root)
    q = F.percentile_approx("media", [0.25, 0.5, 0.75], 10000)
    return panel.groupBy("disciplina", "ano").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "disciplina", "ano", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of the outcome per subject."""
    # The panel is reduced from all releases, so it is written once and read twice.
    values = materialize(outcome_rows(spark, root).select("disciplina", "media"))
    return histogram(values, "media", bins=10, by=["disciplina"])


def saeb_subject_pivot(spark: SparkSession, root: str, year: int | Sequence[int] = 2019) -> DataFrame:
    """Per unit and real network in ``year`` (or several), the rounded mean of
    grades 5 and 9 for each subject, one column per subject."""
    years = [year] if isinstance(year, int) else list(year)
    current = current_scores(read_table(spark, root, "assessment_scores").where(F.col("ano").isin(years)))
    rows = current.where((F.col("localizacao") == PANEL_LOCATION) & F.col("serie").isin(PANEL_GRADES)
                         & F.col("rede").isin(REAL_NETWORKS))
    return rows.groupBy("ano", "id_municipio", "rede").agg(
        exact_mean_if("media", F.col("disciplina") == "LP").alias("media_saeb_lp"),
        exact_mean_if("media", F.col("disciplina") == "MT").alias("media_saeb_mt"),
    )


PANEL_CSV_SCHEMA = T.StructType([
    T.StructField("ano", T.IntegerType()),
    T.StructField("id_municipio", T.LongType()),
    T.StructField("media", T.DoubleType()),
])


def export_panel_csv(spark: SparkSession, panel: DataFrame, folder: str, subjects=SUBJECTS) -> DataFrame:
    """Write one CSV folder per subject (header, no index, overwriting) and
    read them back with a declared schema, subject taken from the folder."""
    frames = []
    for subject in subjects:
        path = os.path.join(folder, f"panel_{subject.lower()}")
        write_csv(panel.where(F.col("disciplina") == subject).select("ano", "id_municipio", "media"), path)
        frames.append(read_csv(spark, path, PANEL_CSV_SCHEMA).select(
            F.lit(subject).alias("disciplina"), "ano", "id_municipio", "media"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def score_panel_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Save each subject's panel as a CSV folder and read it back."""
    panel = store(spark, score_panel_frame(spark, root), "score_panel", partition_by=["disciplina"])
    return export_panel_csv(spark, panel, new_table_path(spark, "score_panel_csv"))


def exact_round_sql(expr: str, scale: int = 2) -> str:
    """DuckDB expression: exact mean of ``expr`` rounded half away from zero.

    Values are summed as integers in units of 1e-10, so a mean that lands
    exactly on a rounding tie is recognised as one.
    """
    s = f"sum(CAST(round(({expr}) * 1e10) AS HUGEINT))"
    n = f"count({expr})"
    u = 10 ** (10 - scale)
    return (f"(CAST(CASE WHEN {s} >= 0 THEN (2 * {s} + {n} * {u}) // (2 * {n} * {u}) "
            f"ELSE -((-2 * {s} + {n} * {u}) // (2 * {n} * {u})) END AS DOUBLE) / {10 ** scale})")


# DuckDB statement of the current scores, over a view named assessment_scores.
CURRENT_SCORES_SQL = """
SELECT ano, id_municipio, rede, localizacao, serie, disciplina, media, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ano, id_municipio, rede, localizacao, serie, disciplina
                               ORDER BY published_at DESC) AS rn
  FROM assessment_scores) t WHERE rn = 1
"""

# DuckDB statement of the outcome panel (exact decimal mean, rounded half up).
SCORE_PANEL_SQL = f"""
SELECT disciplina, ano, id_municipio,
       {exact_round_sql('media')} AS media
FROM ({CURRENT_SCORES_SQL}) c
WHERE localizacao = 'total' AND serie IN (5, 9)
  AND rede IN ('federal', 'estadual', 'municipal', 'privada') AND disciplina IN ('LP', 'MT')
GROUP BY disciplina, ano, id_municipio
"""

# DuckDB statement of the network-level panel.
SCORE_PANEL_BY_NETWORK_SQL = f"""
SELECT disciplina, ano, id_municipio, rede,
       {exact_round_sql('media')} AS media
FROM ({CURRENT_SCORES_SQL}) c
WHERE localizacao = 'total' AND serie IN (5, 9)
  AND rede IN ('federal', 'estadual', 'municipal', 'privada') AND disciplina IN ('LP', 'MT')
GROUP BY disciplina, ano, id_municipio, rede
"""

# DuckDB statement of the duplicate-key report.
PANEL_DUPLICATE_KEYS_SQL = """
SELECT ano, id_municipio, rede, localizacao, serie, disciplina, count(*) AS n_rows,
       count(DISTINCT published_at) AS n_releases, min(published_at) AS first_published,
       max(published_at) AS last_published
FROM assessment_scores
GROUP BY ano, id_municipio, rede, localizacao, serie, disciplina
HAVING count(*) > 1
"""

# DuckDB statement of the release audit.
RELEASE_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT ano, id_municipio, rede, localizacao, serie, disciplina, published_at
           FROM assessment_scores)
SELECT ano, count(*) AS n_rows,
       count(DISTINCT (id_municipio, rede, localizacao, serie, disciplina)) AS n_keys,
       count(*) - count(DISTINCT (id_municipio, rede, localizacao, serie, disciplina)) AS n_revisions,
       min(published_at) AS first_release, max(published_at) AS last_release
FROM r GROUP BY ano
"""

# DuckDB statement of the wide grade-by-subject panel.
GRADE_SUBJECT_PANEL_SQL = f"""
SELECT ano, id_municipio,
  {exact_round_sql("CASE WHEN disciplina = 'LP' AND serie = 5 THEN media END")} AS lp_5,
  {exact_round_sql("CASE WHEN disciplina = 'LP' AND serie = 9 THEN media END")} AS lp_9,
  {exact_round_sql("CASE WHEN disciplina = 'MT' AND serie = 5 THEN media END")} AS mt_5,
  {exact_round_sql("CASE WHEN disciplina = 'MT' AND serie = 9 THEN media END")} AS mt_9
FROM ({CURRENT_SCORES_SQL}) c
WHERE localizacao = 'total' AND rede IN ('federal', 'estadual', 'municipal', 'privada')
GROUP BY ano, id_municipio
"""

# DuckDB statement of the per-unit balance report.
PANEL_BALANCE_REPORT_SQL = f"""
WITH p AS (SELECT * FROM ({SCORE_PANEL_SQL}) s WHERE media IS NOT NULL),
e AS (SELECT disciplina, count(DISTINCT ano) AS editions FROM p GROUP BY disciplina)
SELECT p.disciplina, id_municipio, CAST(count(DISTINCT ano) AS INTEGER) AS n_years,
       min(ano) AS first_year, max(ano) AS last_year,
       count(DISTINCT ano) = max(e.editions) AS balanced
FROM p JOIN e USING (disciplina)
GROUP BY p.disciplina, id_municipio
"""

# DuckDB statement of the 2019 subject pivot.
SAEB_SUBJECT_PIVOT_SQL = f"""
SELECT ano, id_municipio, rede,
  {exact_round_sql("CASE WHEN disciplina = 'LP' THEN media END")} AS media_saeb_lp,
  {exact_round_sql("CASE WHEN disciplina = 'MT' THEN media END")} AS media_saeb_mt
FROM ({CURRENT_SCORES_SQL}) c
WHERE ano = 2019 AND localizacao = 'total' AND serie IN (5, 9)
  AND rede IN ('federal', 'estadual', 'municipal', 'privada')
GROUP BY ano, id_municipio, rede
"""
