"""Declared schemas of the study's source tables.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune to the requested columns.  Keys are 64-bit unit codes,
years and grades are integers, labels and codes are case- and
accent-sensitive strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SURVEY_SHEET = _schema(
    ("co_municipio", LongType()),
    ("no_municipio", StringType()),
    ("sg_uf", StringType()),
    ("tp_localizacao", StringType()),
    ("tp_dependencia", StringType()),
    ("qt_escolas", IntegerType()),
    ("perc_quest_3_s", DoubleType()),
    ("perc_quest_3_n", DoubleType()),
)

ASSESSMENT_SCORES = _schema(
    ("ano", IntegerType()),
    ("id_municipio", LongType()),
    ("rede", StringType()),
    ("localizacao", StringType()),
    ("serie", IntegerType()),
    ("disciplina", StringType()),
    ("media", DoubleType()),
    ("published_at", TimestampNTZType()),
)

QUALITY_INDEX = _schema(
    ("ano", IntegerType()),
    ("id_municipio", LongType()),
    ("rede", StringType()),
    ("anos_escolares", StringType()),
    ("taxa_aprovacao", DoubleType()),
    ("ideb", DoubleType()),
)

ENROLMENTS = _schema(
    ("id_matricula", LongType()),
    ("ano", IntegerType()),
    ("id_municipio", LongType()),
    ("id_escola", StringType()),
    ("rede", StringType()),
    ("etapa_ensino", StringType()),
    ("raca_cor", StringType()),
)

SCHOOL_CENSUS = _schema(
    ("id_escola", StringType()),
    ("ano", IntegerType()),
    ("id_municipio", LongType()),
    ("rede", StringType()),
    ("tipo_localizacao", StringType()),
    ("internet", IntegerType()),
    ("banda_larga", IntegerType()),
)

POPULATION_AGE = _schema(
    ("ano", IntegerType()),
    ("id_municipio", LongType()),
    ("sexo", StringType()),
    ("grupo_idade", StringType()),
    ("populacao", LongType()),
)

POPULATION_TOTAL = _schema(
    ("ano", IntegerType()),
    ("id_municipio", LongType()),
    ("sigla_uf", StringType()),
    ("populacao", LongType()),
)

MUNICIPAL_GDP = _schema(
    ("ano", IntegerType()),
    ("id_municipio", LongType()),
    ("pib", DoubleType()),
    ("impostos_liquidos", DoubleType()),
    ("va", DoubleType()),
)

EDUCATION_SPENDING = _schema(
    ("ano", IntegerType()),
    ("sigla_uf", StringType()),
    ("id_municipio", LongType()),
    ("estagio_bd", StringType()),
    ("id_conta_bd", StringType()),
    ("conta_bd", StringType()),
    ("valor", DoubleType()),
)

TEACHING_INDICATORS = _schema(
    ("ano", IntegerType()),
    ("id_municipio", LongType()),
    ("localizacao", StringType()),
    ("rede", StringType()),
    ("atu_ef", DoubleType()),
    ("had_ef", DoubleType()),
    ("tdi_ef", DoubleType()),
    ("dsu_ef", DoubleType()),
)

SOCIOECONOMIC_INDEX = _schema(
    ("ano", IntegerType()),
    ("id_municipio", LongType()),
    ("rede", StringType()),
    ("tipo_localizacao", StringType()),
    ("inse", DoubleType()),
    ("n_alunos", IntegerType()),
)

SCHOOL_REOPENING = _schema(
    ("co_municipio", LongType()),
    ("tp_dependencia", StringType()),
    ("dt_retorno", DateType()),
)

ASSESSMENT_PARTICIPATION = _schema(
    ("ano", IntegerType()),
    ("id_municipio", LongType()),
    ("rede", StringType()),
    ("serie", IntegerType()),
    ("alunos_avaliados", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "survey_sheet": SURVEY_SHEET,
    "assessment_scores": ASSESSMENT_SCORES,
    "quality_index": QUALITY_INDEX,
    "enrolments": ENROLMENTS,
    "school_census": SCHOOL_CENSUS,
    "population_age": POPULATION_AGE,
    "population_total": POPULATION_TOTAL,
    "municipal_gdp": MUNICIPAL_GDP,
    "education_spending": EDUCATION_SPENDING,
    "teaching_indicators": TEACHING_INDICATORS,
    "socioeconomic_index": SOCIOECONOMIC_INDEX,
    "school_reopening": SCHOOL_REOPENING,
    "assessment_participation": ASSESSMENT_PARTICIPATION,
}

# Score key: one assessment result before releases are reduced.
SCORE_KEY = ["ano", "id_municipio", "rede", "localizacao", "serie", "disciplina"]
