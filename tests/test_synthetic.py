"""Synthetic DiD against dense solutions that try every set of weights."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from panelspark.operators.synthetic import simplex_least_squares
from panelspark.plans import synthetic
from panelspark.session import source_table_path

SCHEMA = "disciplina string, ano int, id_municipio long, media double, sem_estrategia int"
YEARS = [*synthetic.EARLIER, synthetic.EVENT_YEAR]


def best_weights(matrix, target, ridge):
    """Simplex weights that minimize |a + matrix w - target|^2 + ridge |w|^2."""
    n = matrix.shape[1]
    centred, aim = matrix - matrix.mean(axis=0), target - target.mean()
    best = (math.inf, None)
    for k in range(1, n + 1):
        for some in map(list, combinations(range(n), k)):
            m = centred[:, some]
            system = np.block([[m.T @ m + ridge * np.eye(k), np.ones((k, 1))], [np.ones((1, k)), np.zeros((1, 1))]])
            w = np.linalg.solve(system, np.append(m.T @ aim, 1))[:k]
            if w.min() >= 0:
                full = np.zeros(n)
                full[some] = w
                best = min(best, (((m @ w - aim) ** 2).sum() + ridge * w @ w, full), key=lambda x: x[0])
    return best[1]


def dense_effect(treated, controls):
    before, last = controls[:, :-1], controls[:, -1]
    ridge = 5 * math.sqrt(len(treated)) * np.diff(before, axis=1).var()
    v = best_weights(before, last, 0.0)
    w = best_weights(before.T, treated[:, :-1].mean(axis=0), ridge)

    def effect(t, c, weights):
        return (t[:, -1] - t[:, :-1] @ v).mean() - (weights / weights.sum()) @ (c[:, -1] - c[:, :-1] @ v)

    whole, n = effect(treated, controls, w), len(treated) + len(controls)
    without = [effect(np.delete(treated, i, 0), controls, w) for i in range(len(treated))]
    without += [effect(treated, np.delete(controls, i, 0), np.delete(w, i)) for i in range(len(controls))]
    return whole, math.sqrt((n - 1) / n * sum((x - whole) ** 2 for x in without)), w, v


def panel(spark, groups):
    return spark.createDataFrame([(s, y, 100 * int(t) + i, float(row[k]), int(t)) for s, treated, controls in groups for t, rows in ((True, treated), (False, controls))
                                  for i, row in enumerate(rows) for k, y in enumerate(YEARS)], SCHEMA)


def made_up_units(seed, n_treated, n_control):
    random = np.random.default_rng(seed)
    paths = 200 + random.normal(0, 12, (n_treated + n_control, 1)) + random.normal(0, 2, len(YEARS)) + random.normal(0, 5, (n_treated + n_control, len(YEARS)))
    return paths[:n_treated] - 15, paths[n_treated:]


def test_effects_and_weights_equal_dense_solutions(spark, tmp_path):
    groups = {"a": made_up_units(1, 3, 9), "b": made_up_units(2, 2, 10)}
    paths = str(tmp_path / "units"), str(tmp_path / "editions")
    found = {r["disciplina"]: r for r in synthetic.synthetic_did_table(panel(spark, [(s, *g) for s, g in groups.items()]), paths).collect()}
    for subject, (treated, controls) in groups.items():
        effect, error, w, v = dense_effect(treated, controls)
        assert tuple(found[subject])[1:] == (len(treated), len(controls), pytest.approx(effect, rel=1e-8), pytest.approx(error, rel=1e-7))
        mine = f"disciplina = '{subject}'"
        assert [r["weight"] for r in spark.read.parquet(paths[0]).where(mine).orderBy("id_municipio").collect()] == pytest.approx(w, abs=1e-9)
        assert [r["weight"] for r in spark.read.parquet(paths[1]).where(mine).orderBy("ano").collect()] == pytest.approx(v, abs=1e-8)


def test_subjects_without_an_effect(spark):
    treated, controls = made_up_units(3, 1, 6)
    flat = np.repeat([[1.0], [2.0], [4.0]], len(YEARS), axis=1)
    groups = [("one", treated, controls), ("none", treated[:0], controls), ("alone", treated, controls[:1]), ("flat", treated, flat)]
    found = {r["disciplina"]: tuple(r)[1:] for r in synthetic.synthetic_did_table(panel(spark, groups)).collect()}
    assert found["one"][:2] == (1, 6) and found["one"][2] is not None and found["one"][3] is None
    assert (found["none"], found["alone"], found["flat"]) == ((0, 6, None, None), (1, 1, None, None), (1, 3, None, None))


def test_ties_give_the_shortest_weights():
    gram = np.ones((3, 3))
    assert simplex_least_squares(gram, np.ones(3)) == pytest.approx([1 / 3] * 3, abs=1e-6)


def test_the_study_stores_its_weights(spark, sf001):
    rows = synthetic.synthetic_did(spark, sf001).collect()
    assert [r["disciplina"] for r in sorted(rows)] == ["LP", "MT"] and all(r["std_error"] > 0 for r in rows)
    for name in ("synthetic_unit_weights", "synthetic_edition_weights"):
        sums = spark.read.parquet(source_table_path(spark, name, sf001)).groupBy("disciplina").sum("weight").collect()
        assert [r[1] for r in sums] == [pytest.approx(1.0)] * 2
