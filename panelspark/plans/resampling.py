"""Resampling inference for the pooled DiD: cluster bootstrap and
randomization (permutation) inference over units.

Both work on unit-level sufficient statistics: per subject and unit, the
outcome sum and row count before and in the post period.  The DiD estimate
is a contrast of four cell means, so any reweighting or relabelling of units
only needs these sums; replicates never touch the row-level panel.  Every
replicate is a row of a (subject, replicate, unit) frame, generated with
``explode(sequence(...))`` and reduced by ordinary aggregations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.plans.did import model_input_frame
from panelspark.session import materialize

UNIT_STATS = ["s_pre", "n_pre", "s_post", "n_post"]
# Hash scale: 53-bit uniform numbers from a 64-bit hash.
_U53 = float(2 ** 53)


def unit_stats(model_input: DataFrame) -> DataFrame:
    """Per subject and unit: treated flag and outcome sums and counts by period group."""
    post = F.col("pos") == 1
    return model_input.groupBy("disciplina", "id_municipio").agg(
        F.max("sem_estrategia").alias("treated"),
        F.sum(F.when(~post, F.col("media")).otherwise(0.0)).alias("s_pre"),
        F.sum(F.when(~post, 1).otherwise(0)).alias("n_pre"),
        F.sum(F.when(post, F.col("media")).otherwise(0.0)).alias("s_post"),
        F.sum(F.when(post, 1).otherwise(0)).alias("n_post"))


def did_from_cells(df: DataFrame, keys, treated: str = "treated", weight: F.Column | None = None) -> DataFrame:
    """DiD estimate per key from (weighted) unit sums: (m11 - m10) - (m01 - m00)."""
    t = F.col(treated) == 1
    w = F.lit(1.0) if weight is None else weight

    def cell(is_t, s, n):
        num = F.sum(F.when(is_t, w * F.col(s)).otherwise(0.0))
        den = F.sum(F.when(is_t, w * F.col(n)).otherwise(0.0))
        return F.when(den > 0, num / den)

    out = df.groupBy(*keys).agg(
        cell(t, "s_post", "n_post").alias("_m11"), cell(t, "s_pre", "n_pre").alias("_m10"),
        cell(~t, "s_post", "n_post").alias("_m01"), cell(~t, "s_pre", "n_pre").alias("_m00"))
    return out.select(*keys, ((F.col("_m11") - F.col("_m10")) - (F.col("_m01") - F.col("_m00"))).alias("did"))


def uniform_hash(seed: int, *cols) -> F.Column:
    """Deterministic uniform number in [0, 1) from a hash of the columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(2 ** 53)).cast("double") / _U53


def poisson_one(u: F.Column, max_k: int = 20) -> F.Column:
    """Inverse CDF of the Poisson(1) distribution at ``u``.

    Values end at ``max_k``; a draw of 20 or more has a chance under 1e-18,
    less than the spacing of the uniform numbers that feed it."""
    expr = None
    cdf = 0.0
    for k in range(max_k):
        cdf += math.exp(-1.0) / math.factorial(k)
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(max_k))


def cluster_bootstrap_se(spark: SparkSession, root: str, replicates: int = 200, seed: int = 20210) -> DataFrame:
    """Bootstrap standard error of the DiD per subject, resampling units with
    replacement.

    Each unit enters replicate r with a Poisson(1) multiplicity (the Poisson
    bootstrap), which resamples units with replacement independently per
    unit, so replicates need no global draw and scale with the number of
    units.  Replicates where a cell ends up empty are left out and counted.
    """
    stats = unit_stats(model_input_frame(spark, root))
    full = did_from_cells(stats, ["disciplina"]).withColumnRenamed("did", "estimate")
    reps = stats.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    reps = reps.withColumn("_w", poisson_one(uniform_hash(seed, F.col("replicate"), F.col("id_municipio"))))
    per_rep = did_from_cells(reps.where(F.col("_w") > 0), ["disciplina", "replicate"], weight=F.col("_w"))
    summary = per_rep.groupBy("disciplina").agg(
        F.stddev_samp("did").alias("bootstrap_se"), F.count("did").alias("valid_replicates"))
    return full.join(summary, "disciplina").select(
        "disciplina", "estimate", "bootstrap_se", F.lit(replicates).alias("replicates"), "valid_replicates")


def permuted_labels(stats: DataFrame, permutations: int, seed: int, buckets: int = 1024) -> DataFrame:
    """For each subject and permutation, relabel exactly as many units as
    treated as the data has, chosen uniformly at random.

    Units get a hash key per permutation; the treated ones are those with
    the m smallest keys.  The cut is found from key-range counts (at most
    ``buckets`` rows per permutation), and only the units in the range that
    holds the cut are ranked individually, so no permutation is ever sorted
    as a whole.
    """
    m = stats.groupBy("disciplina").agg(F.sum("treated").alias("_m"))
    perm = stats.withColumn("permutation", F.explode(F.sequence(F.lit(1), F.lit(permutations))))
    perm = perm.withColumn("_h", F.pmod(F.xxhash64(F.lit(seed), F.col("permutation"), F.col("id_municipio")),
                                        F.lit(2 ** 62)))
    shift = 62 - int(math.log2(buckets))
    perm = perm.withColumn("_bucket", F.shiftright(F.col("_h"), shift).cast("int"))
    counts = perm.groupBy("disciplina", "permutation", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("disciplina", "permutation").orderBy("_bucket")
    counts = counts.withColumn("_cum", F.sum("_c").over(w)).join(F.broadcast(m), "disciplina")
    cut = counts.where((F.col("_cum") - F.col("_c") < F.col("_m")) & (F.col("_cum") >= F.col("_m"))).select(
        "disciplina", "permutation", F.col("_bucket").alias("_cut"), (F.col("_m") - (F.col("_cum") - F.col("_c")))
        .alias("_need"))
    perm = perm.join(cut, ["disciplina", "permutation"], "left")
    in_cut = F.col("_bucket") == F.col("_cut")
    rank = F.row_number().over(Window.partitionBy("disciplina", "permutation", "_bucket").orderBy("_h", "id_municipio"))
    perm = perm.withColumn("_rank", F.when(in_cut, rank))
    label = F.when(F.col("_cut").isNull(), 0).when(F.col("_bucket") < F.col("_cut"), 1).when(
        in_cut & (F.col("_rank") <= F.col("_need")), 1).otherwise(0)
    return perm.withColumn("treated", label)


def randomization_inference(spark: SparkSession, root: str, permutations: int = 500,
                            seed: int = 4242) -> DataFrame:
    """Permutation p-value of the DiD per subject: the share of random
    relabellings of treated units (same number treated) with an effect at
    least as large in absolute value, counting the observed labelling.  It is
    NULL where the effect is not identified."""
    # Written once: the observed fit and every permutation read these rows.
    stats = materialize(unit_stats(model_input_frame(spark, root)))
    observed = did_from_cells(stats, ["disciplina"]).withColumnRenamed("did", "estimate")
    per_perm = did_from_cells(permuted_labels(stats, permutations, seed), ["disciplina", "permutation"])
    joined = per_perm.join(F.broadcast(observed), "disciplina")
    extreme = F.when(F.abs(F.col("did")) >= F.abs(F.col("estimate")) - 1e-12, 1).otherwise(0)
    summary = joined.groupBy("disciplina", "estimate").agg(
        F.sum(extreme).alias("_ext"), F.count("did").alias("valid_permutations"))
    identified = F.col("estimate").isNotNull() & (F.col("valid_permutations") > 0)
    return summary.select("disciplina", "estimate",
                          F.when(identified, (F.col("_ext") + 1) / (F.col("valid_permutations") + 1)).alias("p_value"),
                          F.lit(permutations).alias("permutations"), "valid_permutations")


# DiD contrast over the cells (untreated pre, treated pre, untreated post,
# treated post): m11 - m10 - m01 + m00.
_DID_WEIGHTS = (1.0, -1.0, -1.0, 1.0)
_CELLS = range(4)


def rademacher_weight(seed: int, replicate: F.Column, unit: F.Column) -> F.Column:
    """+1 or -1 with equal probability per (replicate, unit), from a hash;
    replicate 0 always gets +1 (it reproduces the data)."""
    draw = F.when(uniform_hash(seed, replicate, unit) < 0.5, F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(replicate == 0, F.lit(1.0)).otherwise(draw)


def _det3(a, b, c, d, e, f, g, h, i):
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def wild_cluster_bootstrap(spark: SparkSession, root: str, replicates: int = 999,
                           seed: int = 5101) -> DataFrame:
    """Wild cluster bootstrap p-value of the DiD effect per subject, with the
    null of no effect imposed and Rademacher weights per unit (see
    :func:`wild_bootstrap_table`)."""
    return wild_bootstrap_table(model_input_frame(spark, root), replicates, seed)


def wild_bootstrap_table(model: DataFrame, replicates: int = 999, seed: int = 5101) -> DataFrame:
    """Wild cluster bootstrap of the DiD per subject over model rows
    (disciplina, id_municipio, media, sem_estrategia, pos), with the null of
    no effect imposed and Rademacher weights per unit.

    The restricted model ``media ~ 1 + treated + post`` is fitted per subject
    from the four cell counts and sums (a 3 x 3 system solved in closed
    form).  Replicate r rebuilds every unit's outcomes as restricted fit plus
    w_rg times restricted residual, which only needs the unit's cell counts
    k_cg and sums s_cg: the replicate's cell sum is k_cg r_c + w_rg (s_cg -
    k_cg r_c).  Each replicate's DiD and unit-clustered t statistic then
    follow from per-(subject, replicate) sums, expanded so that no replicate
    is joined back to its units.  Replicate 0 has every weight +1, which is
    the data itself, so the observed t statistic uses the same formula.  The
    p-value is the share of replicates with |t*| >= |t|.  Rows are (subject,
    replicate, unit) and every step is an aggregation with a map-side
    combine; no replicate touches row-level data.
    """
    cell = F.col("sem_estrategia") + 2 * F.col("pos")
    per_unit = model.groupBy("disciplina", "id_municipio").agg(
        *[F.count(F.when(cell == c, 1)).cast("double").alias(f"k{c}") for c in _CELLS],
        *[F.coalesce(F.sum(F.when(cell == c, F.col("media"))), F.lit(0.0)).alias(f"s{c}") for c in _CELLS])
    totals = per_unit.groupBy("disciplina").agg(
        F.count(F.lit(1)).alias("_G"),
        *[F.sum(f"k{c}").alias(f"_N{c}") for c in _CELLS],
        *[F.sum(f"s{c}").alias(f"_T{c}") for c in _CELLS])
    n = [F.col(f"_N{c}") for c in _CELLS]
    t = [F.col(f"_T{c}") for c in _CELLS]
    # Normal equations of the restricted model over (1, treated, post).
    n_all, n_d, n_p, n_dp = n[0] + n[1] + n[2] + n[3], n[1] + n[3], n[2] + n[3], n[3]
    t_all, t_d, t_p = t[0] + t[1] + t[2] + t[3], t[1] + t[3], t[2] + t[3]
    det = _det3(n_all, n_d, n_p, n_d, n_d, n_dp, n_p, n_dp, n_p)
    b0 = _det3(t_all, n_d, n_p, t_d, n_d, n_dp, t_p, n_dp, n_p) / det
    b1 = _det3(n_all, t_all, n_p, n_d, t_d, n_dp, n_p, t_p, n_p) / det
    b2 = _det3(n_all, n_d, t_all, n_d, n_d, t_d, n_p, n_dp, t_p) / det
    identified = (n[0] > 0) & (n[1] > 0) & (n[2] > 0) & (n[3] > 0) & (F.col("_G") >= 2)
    fitted = {0: b0, 1: b0 + b1, 2: b0 + b2, 3: b0 + b1 + b2}
    segments = totals.where(identified).select(
        "disciplina", "_G", *[f"_N{c}" for c in _CELLS], *[fitted[c].alias(f"_r{c}") for c in _CELLS])

    rows = per_unit.join(segments, "disciplina")
    rows = rows.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
    w = rademacher_weight(seed, F.col("replicate"), F.col("id_municipio"))
    star = {c: F.col(f"k{c}") * F.col(f"_r{c}") + w * (F.col(f"s{c}") - F.col(f"k{c}") * F.col(f"_r{c}"))
            for c in _CELLS}
    rows = rows.select("disciplina", "replicate", "_G", *[f"_N{c}" for c in _CELLS],
                       *[star[c].alias(f"_S{c}") for c in _CELLS],
                       *[(F.lit(_DID_WEIGHTS[c]) * F.col(f"k{c}") / F.col(f"_N{c}")).alias(f"_B{c}")
                         for c in _CELLS])
    a_g = sum((F.lit(_DID_WEIGHTS[c]) * F.col(f"_S{c}") / F.col(f"_N{c}") for c in _CELLS), F.lit(0.0))
    rows = rows.withColumn("_A", a_g)
    pairs = [(c, d) for c in _CELLS for d in _CELLS if c <= d]
    per_rep = rows.groupBy("disciplina", "replicate", "_G", *[f"_N{c}" for c in _CELLS]).agg(
        *[F.sum(f"_S{c}").alias(f"_TS{c}") for c in _CELLS],
        F.sum(F.col("_A") * F.col("_A")).alias("_AA"),
        *[F.sum(F.col("_A") * F.col(f"_B{c}")).alias(f"_AB{c}") for c in _CELLS],
        *[F.sum(F.col(f"_B{c}") * F.col(f"_B{d}")).alias(f"_BB{c}{d}") for c, d in pairs],
        F.count(F.lit(1)).alias("_units"))
    m = {c: F.col(f"_TS{c}") / F.col(f"_N{c}") for c in _CELLS}
    did = sum((F.lit(_DID_WEIGHTS[c]) * m[c] for c in _CELLS), F.lit(0.0))
    quad = F.col("_AA") - 2 * sum((m[c] * F.col(f"_AB{c}") for c in _CELLS), F.lit(0.0))
    quad = quad + sum(((1.0 if c == d else 2.0) * m[c] * m[d] * F.col(f"_BB{c}{d}") for c, d in pairs),
                      F.lit(0.0))
    g = F.col("_G").cast("double")
    n_obs = sum((F.col(f"_N{c}") for c in _CELLS), F.lit(0.0))
    scale = F.when(n_obs > 4, g / (g - 1) * (n_obs - 1) / (n_obs - 4))
    variance = scale * quad
    stats = per_rep.select("disciplina", "replicate", did.alias("did"),
                           F.when(variance > 0, did / F.sqrt(variance)).alias("t"))
    observed = stats.where(F.col("replicate") == 0).select(
        "disciplina", F.col("did").alias("estimate"), F.col("t").alias("t_stat"))
    draws = stats.where(F.col("replicate") > 0).join(observed, "disciplina")
    summary = draws.groupBy("disciplina").agg(
        F.count("t").alias("valid_replicates"),
        F.sum(F.when(F.abs(F.col("t")) >= F.abs(F.col("t_stat")), 1).otherwise(0)).alias("_extreme"))
    # A subject with an empty cell or a single unit is not identified: it
    # keeps its row, with NULL statistics and no valid replicate.
    out = totals.select("disciplina").join(observed.join(summary, "disciplina"), "disciplina", "left")
    return out.select("disciplina", "estimate", "t_stat",
                      F.when(F.col("valid_replicates") > 0,
                             F.col("_extreme") / F.col("valid_replicates")).alias("p_value"),
                      F.lit(replicates).alias("replicates"),
                      F.coalesce(F.col("valid_replicates"), F.lit(0)).alias("valid_replicates"))
