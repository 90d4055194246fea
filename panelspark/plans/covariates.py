"""Baseline covariate jobs: one 2019 row per unit and public network.

Each source is filtered to its year and reduced to its grain before any
join: network grain is (ano, id_municipio, rede), unit grain is
(ano, id_municipio).  The covariate table starts from the quality-index
product of means, inner-joins four network-level and three unit-level
sources, recodes the network to an integer and adds the treated flag.
Private networks are absent because the starting table holds only public
ones; a unit or network missing from any source is dropped; several
matching spending rows repeat the row once per match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.scalar import NETWORK_CODES, decode_network, product_of_means_rounded, recode_network
from panelspark.operators.joins import flag_members
from panelspark.operators.regression import ols
from panelspark.plans.scores import SAEB_SUBJECT_PIVOT_SQL
from panelspark.plans.survey import TREATED_COHORT_SQL, treated_units
from panelspark.session import materialize, source_table_name
from panelspark.sources.bucketed import joins_by_bucket, store_bucketed
from panelspark.sources.files import store
from panelspark.sources.tables import read_table

BASELINE_YEAR = 2019
# Years that every covariate source covers.
COVARIATE_YEARS = (2019, 2021)
# Public networks of the quality index that start the covariate table.
PUBLIC_NETWORKS = ["municipal", "estadual", "federal"]
# School stages of the quality index: early and late primary.
PRIMARY_STAGE_LABELS = ["iniciais (1-5)", "finais (6-9)"]
# Enrolment stage codes of the primary grades.
PRIMARY_STAGE_CODES = ["14", "15", "16", "17", "18", "19", "20", "21", "41"]
# Age bands that make up the population aged 0 to 14.
CHILD_AGE_BANDS = ["0-4 anos", "5-9 anos", "10-14 anos"]
# Spending stage and account of committed education spending.
COMMITTED_STAGE = "Despesas Empenhadas"
EDUCATION_ACCOUNT = "3.12.000"
VALID_NETWORK_CODES = list(NETWORK_CODES)
# Location code of the socioeconomic index for all locations together.
INSE_TOTAL_LOCATION = "0"

MEASURES = ["ideb_media", "proporcao_ed_infantil", "pib_pc", "valor_despesas_educacao_pc", "prop_internet",
            "perc_docente_superior", "aluno_turma", "inse", "media_saeb_lp", "media_saeb_mt"]

# The sources that the covariate table joins to its starting pairs.
COVARIATE_SOURCES = ["internet_coverage", "teacher_indicators_2019", "inse_by_network", "saeb_subject_pivot",
                     "primary_enrolment_ratio", "gdp_per_capita", "education_spending_per_capita"]


Years = int | Sequence[int]


def of_year(year: Years) -> Column:
    """Rows of a year, or of several."""
    return F.col("ano").isin(list(year)) if isinstance(year, Sequence) else F.col("ano") == year


def safe_ratio(num: str, den: str):
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def ideb_frame(spark: SparkSession, root: str, year: Years = BASELINE_YEAR) -> DataFrame:
    q = read_table(spark, root, "quality_index").where(
        of_year(year) & F.col("rede").isin(PUBLIC_NETWORKS)
        & F.col("anos_escolares").isin(PRIMARY_STAGE_LABELS))
    return q.groupBy("ano", "id_municipio", "rede").agg(
        product_of_means_rounded("taxa_aprovacao", "ideb").alias("ideb_media"))


def child_population_frame(spark: SparkSession, root: str, year: Years | None = None) -> DataFrame:
    pop = read_table(spark, root, "population_age").where(F.col("grupo_idade").isin(CHILD_AGE_BANDS))
    if year is not None:
        pop = pop.where(of_year(year))
    return pop.groupBy("ano", "id_municipio").agg(F.sum("populacao").cast("long").alias("populacao"))


def primary_enrolment_frame(spark: SparkSession, root: str, year: Years = BASELINE_YEAR) -> DataFrame:
    """Distinct primary-grade enrolments per unit in ``year`` over the child
    population.  Counting is distinct per enrolment id, so repeated rows
    count once; the distinct step is keyed by enrolment, which spreads the
    largest unit evenly before the per-unit count."""
    enr = read_table(spark, root, "enrolments").where(
        of_year(year) & F.col("etapa_ensino").isin(PRIMARY_STAGE_CODES)
        & F.col("rede").isin(VALID_NETWORK_CODES)).select("ano", "id_municipio", "id_matricula")
    # Rows sharing an enrolment id are copies: distinct keeps one per id as a
    # hash aggregation on (ano, unit, id), which the id spreads evenly.
    counts = enr.distinct().groupBy("ano", "id_municipio").agg(
        F.count(F.lit(1)).alias("numero_alunos"))
    joined = counts.join(child_population_frame(spark, root, year), ["ano", "id_municipio"])
    return joined.select("ano", "id_municipio", "numero_alunos",
                         safe_ratio("numero_alunos", "populacao").alias("proporcao_ed_infantil"))


def population_total_frame(spark: SparkSession, root: str, year: Years) -> DataFrame:
    return read_table(spark, root, "population_total").where(of_year(year)).select(
        "ano", "id_municipio", "populacao")


def gdp_frame(spark: SparkSession, root: str, year: Years = BASELINE_YEAR) -> DataFrame:
    gdp = read_table(spark, root, "municipal_gdp").where(of_year(year)).select("ano", "id_municipio", "pib")
    joined = gdp.join(population_total_frame(spark, root, year), ["ano", "id_municipio"])
    return joined.select("ano", "id_municipio", safe_ratio("pib", "populacao").alias("pib_pc"))


def spending_frame(spark: SparkSession, root: str, year: Years = BASELINE_YEAR) -> DataFrame:
    sp = read_table(spark, root, "education_spending").where(
        of_year(year) & (F.col("estagio_bd") == COMMITTED_STAGE)
        & (F.col("id_conta_bd") == EDUCATION_ACCOUNT)).select("ano", "id_municipio", "valor")
    joined = sp.join(population_total_frame(spark, root, year), ["ano", "id_municipio"])
    return joined.select("ano", "id_municipio",
                         safe_ratio("valor", "populacao").alias("valor_despesas_educacao_pc"))


def internet_frame(spark: SparkSession, root: str, year: Years | None = BASELINE_YEAR) -> DataFrame:
    """Percent of schools with internet per unit, network and year.

    The numerator sums every row's flag (a repeated row adds again); the
    denominator counts distinct schools; NULL flags add nothing but count.
    """
    sc = read_table(spark, root, "school_census").where(F.col("rede").isin(VALID_NETWORK_CODES))
    if year is not None:
        sc = sc.where(of_year(year))
    agg = sc.groupBy("ano", "id_municipio", "rede").agg(
        (100 * F.sum("internet") / F.count_distinct("id_escola")).alias("prop_internet"))
    return agg.select("ano", "id_municipio", decode_network("rede").alias("rede"), "prop_internet")


def teacher_frame(spark: SparkSession, root: str, year: Years = BASELINE_YEAR) -> DataFrame:
    from panelspark.plans.scores import REAL_NETWORKS

    t = read_table(spark, root, "teaching_indicators").where(
        of_year(year) & (F.col("localizacao") == "total") & F.col("rede").isin(REAL_NETWORKS))
    return t.select("ano", "id_municipio", "rede", F.col("dsu_ef").alias("perc_docente_superior"),
                    F.col("atu_ef").alias("aluno_turma"))


def inse_frame(spark: SparkSession, root: str, year: Years = BASELINE_YEAR) -> DataFrame:
    s = read_table(spark, root, "socioeconomic_index").where(
        of_year(year) & (F.col("tipo_localizacao") == INSE_TOTAL_LOCATION)
        & F.col("rede").isin(VALID_NETWORK_CODES))
    return s.select("ano", "id_municipio", decode_network("rede").alias("rede"), "inse")


def saeb_frame(spark: SparkSession, root: str, year: Years = BASELINE_YEAR) -> DataFrame:
    from panelspark.plans.scores import saeb_subject_pivot

    return saeb_subject_pivot(spark, root, year)


def covariate_sources(spark: SparkSession, root: str, year: Years = BASELINE_YEAR) -> list[DataFrame]:
    """The sources of the covariate table in join order, each reduced to its
    grain; the first one has the pairs of unit and network to start from."""
    return [frame(spark, root, year) for frame in (ideb_frame, internet_frame, teacher_frame, inse_frame, saeb_frame)] + [
        primary_enrolment_frame(spark, root, year).drop("numero_alunos"), gdp_frame(spark, root, year), spending_frame(spark, root, year)]


def join_covariates(sources: Sequence[DataFrame], cohort: DataFrame) -> DataFrame:
    """Inner join of the covariate sources on the keys they have, flagged with
    the treated cohort."""
    keys = ["ano", "id_municipio", "rede"]
    base = reduce(lambda left, right: left.join(right, [k for k in keys if k in right.columns]), sources)
    flagged = flag_members(base, cohort, "id_municipio", "tratamento", member_key="co_municipio")
    return flagged.select("ano", "id_municipio", recode_network("rede").alias("rede"), *MEASURES, "tratamento")


def covariate_frame(spark: SparkSession, root: str, year: Years = BASELINE_YEAR) -> DataFrame:
    """The baseline covariate table (before storing)."""
    return join_covariates(covariate_sources(spark, root, year), treated_units(spark, root))


def covariates(spark: SparkSession, root: str) -> DataFrame:
    """The stored baseline covariate table, reading it back from storage."""
    return store(spark, covariate_frame(spark, root), "baseline_covariates")


# --- jobs -----------------------------------------------------------------

def baseline_covariates(spark: SparkSession, root: str) -> DataFrame:
    """2019 covariates per unit and public network, stored as ``baseline_covariates``."""
    return covariates(spark, root)


def covariates_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Covariates per unit and public network in 2019 and 2021, to see how the
    conditions of treated and control units changed over the closures.

    The reduced sources and the cohort are stored once, bucketed by unit, and
    the join of all nine reads them without a shuffle."""
    joined = join_covariates(*stored_covariate_sources(spark, root, COVARIATE_YEARS))
    with joins_by_bucket(spark):
        return store(spark, joined, "covariates_by_year")


def stored_covariate_sources(spark: SparkSession, root: str, years: Years) -> tuple[list[DataFrame], DataFrame]:
    """The reduced covariate sources and the treated cohort, written in buckets
    of the unit."""
    sources = [store_bucketed(source, source_table_name(f"covariates_{i}", root), "id_municipio")
               for i, source in enumerate(covariate_sources(spark, root, years))]
    cohort = store_bucketed(treated_units(spark, root), source_table_name("covariates_cohort", root), "co_municipio")
    return sources, cohort


def ideb_rate_product(spark: SparkSession, root: str) -> DataFrame:
    """Mean pass rate times mean quality index per unit and public network, 2019."""
    return ideb_frame(spark, root)


def child_population(spark: SparkSession, root: str) -> DataFrame:
    """Population aged 0 to 14 per unit and year."""
    return child_population_frame(spark, root)


def primary_enrolment_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Primary enrolments per child aged 0 to 14, per unit, 2019."""
    return primary_enrolment_frame(spark, root)


def gdp_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """GDP per resident per unit, 2019."""
    return gdp_frame(spark, root)


def education_spending_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Committed education spending per resident, one row per spending record, 2019."""
    return spending_frame(spark, root)


def internet_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Percent of schools with internet per unit and network, 2019."""
    return internet_frame(spark, root)


def internet_coverage_trend(spark: SparkSession, root: str) -> DataFrame:
    """Percent of schools with internet per unit, network and census year."""
    return internet_frame(spark, root, year=None)


def teacher_indicators_2019(spark: SparkSession, root: str) -> DataFrame:
    """Teachers with a degree and pupils per class per unit and network, 2019."""
    return teacher_frame(spark, root)


def inse_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Socioeconomic index per unit and decoded network, 2019, total location."""
    return inse_frame(spark, root)


def network_code_validation(spark: SparkSession, root: str) -> DataFrame:
    """Network codes the strict decoder would reject, per coded source table."""
    parts = []
    for table in ["enrolments", "school_census", "socioeconomic_index"]:
        r = read_table(spark, root, table).select("rede")
        bad = r.where(~F.coalesce(F.col("rede").isin(VALID_NETWORK_CODES), F.lit(False)))
        parts.append(bad.groupBy("rede").agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(table).alias("table_name"), "rede", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def covariate_pair_sources(spark: SparkSession, root: str) -> DataFrame:
    """The pairs of unit and network that start the covariate table, each with
    its treated flag and the sources that lack it (``missing``, sorted).

    Sources are stacked by grain and reduced to one row of flags per key, so
    seven sources cost two joins, and repeated matches count once.
    """
    by_network = {"internet_coverage": internet_frame, "teacher_indicators_2019": teacher_frame,
                  "inse_by_network": inse_frame, "saeb_subject_pivot": saeb_frame}
    by_unit = {"primary_enrolment_ratio": primary_enrolment_frame, "gdp_per_capita": gdp_frame,
               "education_spending_per_capita": spending_frame}

    def found(sources: dict, keys: list[str], out: str) -> DataFrame:
        stacked = reduce(DataFrame.unionByName, [
            frame(spark, root).select(*keys, F.lit(name).alias("_source")) for name, frame in sources.items()])
        return stacked.groupBy(*keys).agg(F.collect_set("_source").alias(out))

    none = F.array().cast("array<string>")
    pairs = (ideb_frame(spark, root).select("id_municipio", "rede")
             .join(found(by_network, ["id_municipio", "rede"], "_network"), ["id_municipio", "rede"], "left")
             .join(found(by_unit, ["id_municipio"], "_unit"), "id_municipio", "left"))
    every = F.array(*[F.lit(s) for s in COVARIATE_SOURCES])
    missing = F.array_except(every, F.concat(F.coalesce("_network", none), F.coalesce("_unit", none)))
    flagged = flag_members(pairs, treated_units(spark, root), "id_municipio", "tratamento", member_key="co_municipio")
    return flagged.select("id_municipio", "rede", "tratamento", missing.alias("missing"))


def covariate_join_loss(spark: SparkSession, root: str) -> DataFrame:
    """How many pairs of unit and network each source costs the covariate
    table, for treated and control units.

    The lost pairs are stored as ``lost_covariate_pairs`` with the sources
    that lack them.
    """
    pairs = materialize(covariate_pair_sources(spark, root))
    store(spark, pairs.where(F.size("missing") > 0), "lost_covariate_pairs")
    counts = pairs.groupBy("tratamento").agg(
        F.count(F.lit(1)).alias("n_base"), F.count_if(F.size("missing") == 0).alias("n_kept"),
        F.array(*[F.struct(F.lit(s).alias("source"), F.count_if(F.array_contains("missing", s)).alias("n_missing"),
                           F.count_if(F.col("missing") == F.array(F.lit(s))).alias("n_only_missing"))
                  for s in COVARIATE_SOURCES]).alias("_sources"))
    return counts.select("tratamento", "n_base", "n_kept", F.inline("_sources")).select(
        "source", "tratamento", "n_base", "n_kept", "n_missing", "n_only_missing")


def covariate_balance_table(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and standardized difference of each covariate by treatment."""
    cov = covariate_frame(spark, root)
    long = cov.select("tratamento", F.explode(F.array(*[
        F.struct(F.lit(m).alias("covariate"), F.col(m).cast("double").alias("value")) for m in MEASURES
    ])).alias("_m")).select("_m.covariate", "tratamento", "_m.value")
    stats = long.groupBy("covariate", "tratamento").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("_sd"))
    stats = stats.withColumn("sd", F.when(F.col("n") >= 2, F.col("_sd"))).drop("_sd")
    # Ten covariates times two groups: a bounded frame, pivoted by grouping.
    pair = stats.groupBy("covariate").agg(
        F.max(F.when(F.col("tratamento") == 1, F.col("mean"))).alias("_m1"),
        F.max(F.when(F.col("tratamento") == 0, F.col("mean"))).alias("_m0"),
        F.max(F.when(F.col("tratamento") == 1, F.col("sd"))).alias("_s1"),
        F.max(F.when(F.col("tratamento") == 0, F.col("sd"))).alias("_s0"),
        F.sum(F.when(F.col("tratamento") == 1, 1).otherwise(0)).alias("_has1"),
        F.sum(F.when(F.col("tratamento") == 0, 1).otherwise(0)).alias("_has0"),
    )
    pooled = F.sqrt((F.col("_s1") * F.col("_s1") + F.col("_s0") * F.col("_s0")) / 2)
    pair = pair.withColumn("std_diff", F.when(
        (F.col("_has1") > 0) & (F.col("_has0") > 0) & (pooled > 0), (F.col("_m1") - F.col("_m0")) / pooled))
    return stats.join(F.broadcast(pair.select("covariate", "std_diff")), "covariate").select(
        "covariate", "tratamento", "n", "mean", "sd", "std_diff")


OLS_REGRESSORS = ["inse", "prop_internet", "perc_docente_superior", "aluno_turma"]


def ols_clustered(spark: SparkSession, root: str) -> DataFrame:
    """2019 Portuguese score on school inputs, unit-clustered errors."""
    cov = covariate_frame(spark, root).where(
        F.col("media_saeb_lp").isNotNull() & F.col("inse").isNotNull() & F.col("prop_internet").isNotNull()
        & F.col("perc_docente_superior").isNotNull() & F.col("aluno_turma").isNotNull())
    fit = ols(cov, "media_saeb_lp", OLS_REGRESSORS, cluster="id_municipio")
    return fit.coefficients("z").select("term", "estimate", "std_error", "z", "p_value")


CONTROL_COLUMNS = ["pib_pc", "proporcao_ed_infantil"]


def did_with_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Pooled DiD per subject with 2019 unit-level controls."""
    from panelspark.plans.did import DID_REGRESSORS, model_input_frame

    controls = (gdp_frame(spark, root).select("id_municipio", "pib_pc")
                .join(primary_enrolment_frame(spark, root).select("id_municipio", "proporcao_ed_infantil"),
                      "id_municipio"))
    rows = model_input_frame(spark, root).join(controls, "id_municipio").where(
        F.col("pib_pc").isNotNull() & F.col("proporcao_ed_infantil").isNotNull())
    fit = ols(rows, "media", DID_REGRESSORS + CONTROL_COLUMNS, cluster="id_municipio", by=["disciplina"])
    return fit.coefficients("z").select("disciplina", "term", "estimate", "std_error", "z", "p_value")


# DuckDB statements of the covariate sources, over views named as the tables.
IDEB_RATE_PRODUCT_SQL = """
SELECT ano, id_municipio, rede,
       CAST(round(CAST(avg(CAST(taxa_aprovacao AS DECIMAL(16,6))) AS DECIMAL(20,10))
                  * CAST(avg(CAST(ideb AS DECIMAL(16,6))) AS DECIMAL(20,10)), 2) AS DOUBLE) AS ideb_media
FROM quality_index
WHERE ano = 2019 AND rede IN ('municipal', 'estadual', 'federal')
  AND anos_escolares IN ('iniciais (1-5)', 'finais (6-9)')
GROUP BY ano, id_municipio, rede
"""

CHILD_POPULATION_SQL = """
SELECT ano, id_municipio, CAST(sum(populacao) AS BIGINT) AS populacao
FROM population_age WHERE grupo_idade IN ('0-4 anos', '5-9 anos', '10-14 anos')
GROUP BY ano, id_municipio
"""

PRIMARY_ENROLMENT_RATIO_SQL = f"""
WITH e AS (SELECT ano, id_municipio, count(DISTINCT id_matricula) AS numero_alunos
           FROM enrolments
           WHERE ano = 2019 AND etapa_ensino IN ('14','15','16','17','18','19','20','21','41')
             AND rede IN ('1','2','3','4')
           GROUP BY ano, id_municipio)
SELECT e.ano, e.id_municipio, e.numero_alunos,
       CASE WHEN p.populacao <> 0 THEN e.numero_alunos / p.populacao END AS proporcao_ed_infantil
FROM e JOIN ({CHILD_POPULATION_SQL}) p USING (ano, id_municipio)
"""

GDP_PER_CAPITA_SQL = """
SELECT g.ano, g.id_municipio, CASE WHEN p.populacao <> 0 THEN g.pib / p.populacao END AS pib_pc
FROM municipal_gdp g JOIN population_total p USING (ano, id_municipio)
WHERE g.ano = 2019
"""

EDUCATION_SPENDING_PER_CAPITA_SQL = """
SELECT s.ano, s.id_municipio,
       CASE WHEN p.populacao <> 0 THEN s.valor / p.populacao END AS valor_despesas_educacao_pc
FROM education_spending s JOIN population_total p USING (ano, id_municipio)
WHERE s.ano = 2019 AND s.estagio_bd = 'Despesas Empenhadas' AND s.id_conta_bd = '3.12.000'
"""


def _internet_sql(where: str) -> str:
    return f"""
SELECT ano, id_municipio,
       CASE rede WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual' WHEN '3' THEN 'municipal'
                 WHEN '4' THEN 'privada' END AS rede,
       100 * sum(internet) / count(DISTINCT id_escola) AS prop_internet
FROM school_census WHERE rede IN ('1','2','3','4') {where}
GROUP BY ano, id_municipio, rede
"""


INTERNET_COVERAGE_SQL = _internet_sql("AND ano = 2019")
INTERNET_COVERAGE_TREND_SQL = _internet_sql("")

TEACHER_INDICATORS_2019_SQL = """
SELECT ano, id_municipio, rede, dsu_ef AS perc_docente_superior, atu_ef AS aluno_turma
FROM teaching_indicators
WHERE ano = 2019 AND localizacao = 'total' AND rede IN ('federal', 'estadual', 'municipal', 'privada')
"""

INSE_BY_NETWORK_SQL = """
SELECT ano, id_municipio,
       CASE rede WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual' WHEN '3' THEN 'municipal'
                 WHEN '4' THEN 'privada' END AS rede, inse
FROM socioeconomic_index
WHERE ano = 2019 AND tipo_localizacao = '0' AND rede IN ('1','2','3','4')
"""

BASELINE_COVARIATES_SQL = f"""
SELECT i.ano, i.id_municipio, CASE i.rede WHEN 'municipal' THEN 0 WHEN 'estadual' THEN 1 ELSE 2 END AS rede,
       ideb_media, proporcao_ed_infantil, pib_pc, valor_despesas_educacao_pc, prop_internet, perc_docente_superior,
       aluno_turma, inse, media_saeb_lp, media_saeb_mt,
       CASE WHEN i.id_municipio IN (SELECT co_municipio FROM ({TREATED_COHORT_SQL}) t) THEN 1 ELSE 0 END AS tratamento
FROM ({IDEB_RATE_PRODUCT_SQL}) i
JOIN ({INTERNET_COVERAGE_SQL}) n USING (ano, id_municipio, rede)
JOIN ({TEACHER_INDICATORS_2019_SQL}) d USING (ano, id_municipio, rede)
JOIN ({INSE_BY_NETWORK_SQL}) s USING (ano, id_municipio, rede)
JOIN ({SAEB_SUBJECT_PIVOT_SQL}) a USING (ano, id_municipio, rede)
JOIN ({PRIMARY_ENROLMENT_RATIO_SQL}) e USING (ano, id_municipio)
JOIN ({GDP_PER_CAPITA_SQL}) g USING (ano, id_municipio)
JOIN ({EDUCATION_SPENDING_PER_CAPITA_SQL}) v USING (ano, id_municipio)
"""

NETWORK_CODE_VALIDATION_SQL = """
SELECT 'enrolments' AS table_name, rede, count(*) AS n FROM enrolments
WHERE rede IS NULL OR rede NOT IN ('1','2','3','4') GROUP BY rede
UNION ALL
SELECT 'school_census', rede, count(*) FROM school_census
WHERE rede IS NULL OR rede NOT IN ('1','2','3','4') GROUP BY rede
UNION ALL
SELECT 'socioeconomic_index', rede, count(*) FROM socioeconomic_index
WHERE rede IS NULL OR rede NOT IN ('1','2','3','4') GROUP BY rede
"""
