"""Counts of schools and pupils, trends of units, and score quantiles."""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.plans import schools
from panelspark.plans.scores import outcome_rows
from panelspark.sources.tables import table_file
from tests.helpers import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("job,sql", [
    (schools.pupils_without_internet, schools.PUPILS_WITHOUT_INTERNET_SQL),
])
def test_jobs_match_sql(spark, sf001, duck, job, sql):
    found = job(spark, sf001)
    columns = [c[0] for c in duck.execute(sql).description]
    assert_same_rows(rows_of(found.select(*columns)), duck_rows(duck, sql), abs_tol=2e-6)


def test_many_schools_fill_several_bitmaps(spark, sf001, monkeypatch):
    expected = rows_of(schools.pupils_without_internet(spark, sf001))
    monkeypatch.setattr(schools, "BITMAP_BITS", 64)
    assert_same_rows(rows_of(schools.pupils_without_internet(spark, sf001)), expected)


def test_turnover_is_within_five_percent(spark, sf001, tmp_path):
    census = spark.read.parquet(table_file(sf001, "school_census"))
    # A made-up unit with 30,000 schools, of which 10,000 close after 2019.
    large = spark.range(30_000).selectExpr("concat('x', id) as id_escola", "explode(if(id < 10000, array(2018, 2019), array(2019, 2020))) as ano",
                                           "7L as id_municipio", "'3' as rede", "'1' as tipo_localizacao", "1 as internet", "1 as banda_larga")
    census.unionByName(large).write.parquet(table_file(str(tmp_path), "school_census"))
    held = {}
    for r in census.unionByName(large).select("id_municipio", "ano", "id_escola").distinct().collect():
        held.setdefault(r["id_municipio"], {}).setdefault(r["ano"], set()).add(r["id_escola"])
    found = schools.school_turnover(spark, str(tmp_path)).collect()
    assert len(found) == sum(len(years) * (len(years) - 1) // 2 for years in held.values())
    for r in found:
        a, b = held[r["id_municipio"]][r["ano_a"]], held[r["id_municipio"]][r["ano_b"]]
        for value, exact in ((r["n_a"], len(a)), (r["n_b"], len(b)), (r["n_both"], len(a & b))):
            assert value == exact or (len(a | b) >= 20 and abs(value - exact) <= 0.05 * len(a | b))
