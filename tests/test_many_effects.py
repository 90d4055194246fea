"""Fixed effects for many groups against regressions with dummies."""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.operators.fixed_effects import absorb_slope, connected_sets
from panelspark.plans import fixed_effects
from panelspark.plans.did import model_input_frame
from panelspark.sources.tables import read_table

SCHEMA = "segment string, unit long, time string, y double, x double"


def dummy_slope(rows) -> float:
    """Slope of the last column net of dummies for the second and third."""
    units, times = (np.unique([r[i] for r in rows], return_inverse=True)[1] for i in (1, 2))
    design = np.column_stack([[r[4] for r in rows], np.eye(units.max() + 1)[units], np.eye(times.max() + 1)[times]])
    return np.linalg.lstsq(design, np.array([r[3] for r in rows]), rcond=None)[0][0]


def sparse_panel(seed: int, segment: str, units: int, times: int, each: int):
    random = np.random.default_rng(seed)
    rows = []
    for u in range(units):
        for t in random.integers(0, times, each):
            x = float(random.normal(u % 5 + t % 3, 1))
            rows.append((segment, u, f"t{t}", float(2 * x + u + t + random.normal(0, 3)), x))
    return rows


def test_slopes_with_hundreds_of_effects(spark):
    panels = {"a": sparse_panel(1, "a", 150, 400, 8), "b": sparse_panel(2, "b", 60, 5, 4)}
    table = spark.createDataFrame([r for rows in panels.values() for r in rows], SCHEMA)
    found = {r["segment"]: r for r in absorb_slope(table, "y", "x", "unit", "time", ["segment"]).collect()}
    for segment, rows in panels.items():
        assert found[segment]["estimate"] == pytest.approx(dummy_slope(rows), rel=1e-8) and found[segment]["converged"]


def test_sets_that_no_observation_links(spark):
    chain = [("chain", u, f"t{u + k:03}", 0.0, 0.0) for u in range(12) for k in range(2)]
    apart = [("apart", u, f"t{u % 3}{k}", 0.0, 0.0) for u in range(9) for k in range(2)]
    table = spark.createDataFrame(chain + apart, SCHEMA)
    assert {tuple(r) for r in connected_sets(table, "unit", "time", ["segment"]).collect()} == {("chain", 1), ("apart", 3)}


def test_states_with_their_own_years(spark, sf001):
    state = {r["id_municipio"]: r["sigla_uf"] for r in read_table(spark, sf001, "population_total").collect()}
    rows = [(r["disciplina"], r["id_municipio"], f"{state[r['id_municipio']]} {r['ano']}", r["media"], float(r["did"]))
            for r in model_input_frame(spark, sf001).collect() if r["id_municipio"] in state]
    for r in fixed_effects.twfe_state_years(spark, sf001).collect():
        mine = [x for x in rows if x[0] == r["disciplina"]]
        assert r["estimate"] == pytest.approx(dummy_slope(mine), rel=1e-7) and r["converged"]
        assert (r["n_effects"], r["n_sets"]) == (len({x[2] for x in mine}), len({x[2][:2] for x in mine}))
