"""Wild cluster bootstrap against refitting every replicate with NumPy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from panelspark.plans.did import model_input_frame
from panelspark.plans.resampling import rademacher_weight, wild_cluster_bootstrap

REPLICATES = 39
SEED = 77


def _did_t(y, d, p, cl):
    """Saturated DiD slope and its unit-clustered t statistic."""
    X = np.column_stack([np.ones(len(y)), d, p, d * p])
    inv = np.linalg.inv(X.T @ X)
    b = inv @ X.T @ y
    e = y - X @ b
    units = np.unique(cl)
    meat = sum(np.outer(X[cl == k].T @ e[cl == k], X[cl == k].T @ e[cl == k]) for k in units)
    n, g = len(y), len(units)
    V = g / (g - 1) * (n - 1) / (n - 4) * inv @ meat @ inv
    return b[3], b[3] / math.sqrt(V[3, 3])


def test_wild_bootstrap_matches_refitting_each_replicate(spark, sf001):
    pdf = model_input_frame(spark, sf001).toPandas()
    got = {r["disciplina"]: r for r in wild_cluster_bootstrap(spark, sf001, REPLICATES, SEED).collect()}
    units = spark.createDataFrame([(int(u),) for u in sorted(pdf["id_municipio"].unique())], "id_municipio long")
    draws = units.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(REPLICATES))))
    weights = {(r["replicate"], r["id_municipio"]): r["w"] for r in draws.select(
        "replicate", "id_municipio", rademacher_weight(SEED, F.col("replicate"), F.col("id_municipio")).alias("w")
    ).collect()}
    assert set(weights.values()) == {-1.0, 1.0}
    assert set(got) == set(pdf["disciplina"])
    for subject, part in pdf.groupby("disciplina"):
        y = part["media"].to_numpy(dtype=float)
        d = part["sem_estrategia"].to_numpy(dtype=float)
        p = part["pos"].to_numpy(dtype=float)
        cl = part["id_municipio"].to_numpy()
        estimate, t_obs = _did_t(y, d, p, cl)
        # Restricted fit: no DiD term.
        R = np.column_stack([np.ones(len(y)), d, p])
        fit = R @ np.linalg.lstsq(R, y, rcond=None)[0]
        resid = y - fit
        extreme = 0
        for r in range(1, REPLICATES + 1):
            w = np.array([weights[(r, int(u))] for u in cl])
            _, t_star = _did_t(fit + w * resid, d, p, cl)
            extreme += abs(t_star) >= abs(t_obs)
        row = got[subject]
        assert math.isclose(row["estimate"], estimate, rel_tol=1e-9)
        assert math.isclose(row["t_stat"], t_obs, rel_tol=1e-8)
        assert row["valid_replicates"] == REPLICATES
        assert math.isclose(row["p_value"], extreme / REPLICATES, abs_tol=1e-12)


def test_wild_bootstrap_keeps_unidentified_subjects(spark):
    from panelspark.plans.resampling import wild_bootstrap_table

    # Made-up model rows: LP has all four cells over three units; MT has no
    # treated row in the post period, so its DiD is not identified.
    rows = []
    for unit, treated in [(1, 1), (2, 0), (3, 0), (4, 1)]:
        for year, post in [(2017, 0), (2019, 0), (2021, 1)]:
            rows.append(("LP", unit, 200.0 + 3 * unit + 2 * post - 4 * treated * post + year % 7, treated, post))
            if not (treated and post):
                rows.append(("MT", unit, 210.0 + unit + year % 5, treated, post))
    df = spark.createDataFrame(rows, "disciplina string, id_municipio long, media double, "
                                     "sem_estrategia int, pos int")
    got = {r["disciplina"]: r for r in wild_bootstrap_table(df, replicates=19, seed=3).collect()}
    assert set(got) == {"LP", "MT"}
    assert got["LP"]["estimate"] is not None and got["LP"]["valid_replicates"] > 0
    assert got["MT"]["estimate"] is None and got["MT"]["p_value"] is None
    assert got["MT"]["valid_replicates"] == 0 and got["MT"]["replicates"] == 19
