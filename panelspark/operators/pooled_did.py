"""Pooled two-by-two difference-in-differences in closed form.

The model ``y ~ 1 + treated + post + treated * post`` is saturated in the
four (treated, post) cells, so its least-squares fit is the table of cell
means m_c and every coefficient is a contrast of them:

    Intercept = m00            treated = m10 - m00
    post      = m01 - m00      did     = m11 - m10 - m01 + m00

Each row's residual is its outcome minus its cell mean, so the residuals of
cluster g in cell c sum to E_cg = S_cg - n_cg m_c, where n_cg and S_cg are
the cluster's row count and outcome sum in that cell.  A contrast
sum_c a_c m_c has the cluster score u_g = sum_c a_c E_cg / N_c (N_c rows in
cell c), and the unit-clustered covariance is V = s sum_g u_g u_g' with
s = G/(G-1) (n-1)/(n-k), k = 4.  This equals the Liang-Zeger sandwich of the
same regression.

The job therefore needs only per-cluster cell counts and sums:

1. ``groupBy(segment, cluster)``: n_cg and S_cg, combined map-side, so the
   shuffle carries at most one row per cluster and task;
2. ``groupBy(segment)`` over those rows: N_c and m_c;
3. the per-cluster scores against the segment's means, summed as u_g^2.

Steps 2 and 3 read the same per-cluster exchange, which Spark computes once,
so the input is scanned once and nothing is written or cached.  The means
are one row per segment; adaptive execution broadcasts them when their
measured size is small and shuffle-joins them otherwise.  Only the normal
tail probability of the z values runs in Python (a vectorised UDF over one
row per term).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.distributions import NORMAL_CRIT_95, normal_p_value
from panelspark.operators.regression import OlsFit, infer_from_sums, solve_sums
from panelspark.session import materialize

SEGMENT = "_segment"
K = 4

# Contrast weights over the cells in the order (00, 10, 01, 11), where the
# first digit is treated and the second is post.
CONTRASTS = [
    (1.0, 0.0, 0.0, 0.0),
    (-1.0, 1.0, 0.0, 0.0),
    (-1.0, 0.0, 1.0, 0.0),
    (1.0, -1.0, -1.0, 1.0),
]


def _cell() -> Column:
    return F.col("_d") + 2 * F.col("_p")


def _join_segments(left: DataFrame, right: DataFrame, seg: list[str], how: str = "inner") -> DataFrame:
    """Join on the segment columns with NULL-safe equality.

    A NULL segment is a segment like any other.  NULL-safe equality also
    adds no inferred NOT NULL filter to one side only, so both reads of the
    per-cluster rows keep the same plan and Spark computes them once.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in seg],
                           *[c for c in right.columns if c not in seg])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in seg]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in seg])


def _model_rows(df: DataFrame, y: str, treated: str, post: str, cluster: str, by: list[str],
                group: str | None = None, weight: str | None = None) -> DataFrame:
    """Complete model rows: the segment, cluster ``_g``, outcome ``_y``, flags
    ``_d`` and ``_p``, and ``_group`` and weight ``_w`` if asked for."""
    seg = [F.col(c) for c in by] if by else [F.lit(0).alias(SEGMENT)]
    extra = [] if group is None else [F.col(group).alias("_group")]
    extra += [] if weight is None else [F.col(weight).cast("double").alias("_w")]
    return df.select(*seg, F.col(cluster).alias("_g"), F.col(y).cast("double").alias("_y"),
                     F.col(treated).cast("int").alias("_d"), F.col(post).cast("int").alias("_p"), *extra
                     ).dropna(subset=["_g", "_y", "_d", "_p"])


def _cluster_sums(base: DataFrame, keys: list[str]) -> DataFrame:
    """Each cluster's rows ``_r`` and, per cell, the row counts ``_k`` and
    outcome sums ``_s``; both are weighted if the rows have a weight."""
    weighted = "_w" in base.columns
    size = F.col("_w") if weighted else F.lit(1)
    value = F.col("_w") * F.col("_y") if weighted else F.col("_y")
    return base.groupBy(*keys, "_g").agg(
        F.count(F.lit(1)).alias("_r"),
        *[F.coalesce(F.sum(F.when(_cell() == c, size)), F.lit(0)).alias(f"_k{c}") for c in range(K)],
        *[F.coalesce(F.sum(F.when(_cell() == c, value)), F.lit(0.0)).alias(f"_s{c}") for c in range(K)])


def _cell_means(per_cluster: DataFrame, seg: list[str]) -> DataFrame:
    """Clusters ``_G``, rows ``_n`` and per cell size ``_n{c}`` and mean ``_m{c}``."""
    return per_cluster.groupBy(*seg).agg(
        F.count(F.lit(1)).alias("_G"), F.sum("_r").alias("_n"),
        *[F.sum(f"_k{c}").alias(f"_n{c}") for c in range(K)],
        *[F.sum(f"_s{c}").alias(f"_t{c}") for c in range(K)],
    ).select(*seg, "_G", "_n", *[f"_n{c}" for c in range(K)],
             *[F.when(F.col(f"_n{c}") > 0, F.col(f"_t{c}") / F.col(f"_n{c}")).alias(f"_m{c}")
               for c in range(K)])


def _term_table(fit: DataFrame, seg: list[str], by: list[str], terms: Sequence[str], with_interval: bool) -> DataFrame:
    """One row per segment and term from cell means and the summed squares
    ``_v{j}`` of the cluster scores."""
    identified = F.lit(True)
    for c in range(K):
        identified = identified & (F.col(f"_n{c}") > 0)
    n = F.col("_n").cast("double")
    g = F.col("_G").cast("double")
    scale = F.when((F.col("_G") >= 2) & (F.col("_n") > K), g / (g - 1) * (n - 1) / (n - K))
    rows = []
    for j, term in enumerate(terms):
        estimate = sum((F.lit(a) * F.col(f"_m{c}") for c, a in enumerate(CONTRASTS[j]) if a), F.lit(0.0))
        variance = scale * F.col(f"_v{j}")
        # Below this share of the squared means a variance is rounding noise.
        noise = 1e-26 * sum((F.col(f"_m{c}") * F.col(f"_m{c}") for c in range(K)), F.lit(0.0))
        se = F.when(variance > noise, F.sqrt(variance)).when(variance.isNotNull(), 0.0)
        rows.append(F.struct(F.lit(term).alias("term"),
                             F.when(identified, estimate).alias("estimate"),
                             F.when(identified, se).alias("std_error")))
    table = fit.select(*seg, F.explode(F.array(*rows)).alias("_t")).select(
        *seg, "_t.term", "_t.estimate", "_t.std_error")
    table = table.withColumn("z", F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error")))
    table = table.withColumn("p_value", normal_p_value("z"))
    cols = [*by, "term", "estimate", "std_error", "z", "p_value"]
    if with_interval:
        table = table.withColumn("ci_lower", F.col("estimate") - NORMAL_CRIT_95 * F.col("std_error"))
        table = table.withColumn("ci_upper", F.col("estimate") + NORMAL_CRIT_95 * F.col("std_error"))
        cols += ["ci_lower", "ci_upper"]
    return table.select(*cols)


def pooled_did(df: DataFrame, y: str, treated: str, post: str, cluster: str, by: Sequence[str] = (),
               terms: Sequence[str] = ("Intercept", "treated", "post", "did"),
               with_interval: bool = True, weight: str | None = None) -> DataFrame:
    """Coefficient table (``by``..., term, estimate, std_error, z, p_value
    [, ci_lower, ci_upper]) of the pooled DiD per segment, clustered by
    ``cluster``.

    Rows with a missing outcome, flag or cluster are dropped before n and G
    are counted.  A segment with an empty cell is not identified and gets
    NULL everywhere; standard errors are NULL with fewer than two clusters.
    With ``weight``, a column of positive numbers, the fit minimizes the
    weighted squares; only the weights' proportions matter.
    """
    by = list(by)
    seg = by or [SEGMENT]
    per_cluster = _cluster_sums(_model_rows(df, y, treated, post, cluster, by, weight=weight), seg)
    cells = _cell_means(per_cluster, seg)

    # The cell means are NULL for an empty cell, and such a segment is not
    # identified: its scores are then NULL too and only feed NULL errors.
    scored = _join_segments(per_cluster, cells.select(*seg, *[f"_n{c}" for c in range(K)],
                                                      *[f"_m{c}" for c in range(K)]), seg)
    scaled = [F.when(F.col(f"_n{c}") > 0, (F.col(f"_s{c}") - F.col(f"_k{c}") * F.col(f"_m{c}")) / F.col(f"_n{c}"))
              for c in range(K)]
    scores = scored.select(*seg, *[
        sum((F.lit(a) * scaled[c] for c, a in enumerate(CONTRASTS[j]) if a), F.lit(0.0)).alias(f"_u{j}")
        for j in range(K)])
    meat = scores.groupBy(*seg).agg(
        *[F.sum(F.col(f"_u{j}") * F.col(f"_u{j}")).alias(f"_v{j}") for j in range(K)])

    fit = _join_segments(cells, meat, seg, "left")
    return _term_table(fit, seg, by, terms, with_interval)


def pooled_did_without_each(df: DataFrame, y: str, treated: str, post: str, cluster: str, group: str, out: str,
                            by: Sequence[str], terms: Sequence[str] = ("Intercept", "treated", "post", "did"),
                            with_interval: bool = True) -> DataFrame:
    """:func:`pooled_did` per segment, refitted once for each value of ``group``
    with that value's clusters left out (column ``out``).

    Each cluster belongs to one group; clusters with a NULL group take part in
    every fit.  Every fit follows from sums over clusters, so a fit without a
    group is the segment's sums less that group's, and no row is repeated.
    Outcomes are centred on the segment's cell means first, which keeps the
    differences precise.  A segment left without rows has no fit.
    """
    by = list(by)
    per_cluster = _cluster_sums(_model_rows(df, y, treated, post, cluster, by, group), [*by, "_group"])
    means = [f"_m{c}" for c in range(K)]
    centred = _join_segments(per_cluster, _cell_means(per_cluster, by).select(*by, *means), by)
    z = [F.coalesce(F.col(f"_s{c}") - F.col(f"_k{c}") * F.col(f"_m{c}"), F.lit(0.0)) for c in range(K)]
    z += [F.col(f"_k{c}").cast("double") for c in range(K)]
    pairs = [(a, b) for a in range(2 * K) for b in range(a, 2 * K)]
    names = ["_G", *[f"_z{a}" for a in range(2 * K)], *[f"_z{a}_{b}" for a, b in pairs]]
    sums = materialize(centred.groupBy(*by, "_group", *means).agg(
        F.count(F.lit(1)).alias("_G"), *[F.sum(z[a]).alias(f"_z{a}") for a in range(2 * K)],
        *[F.sum(z[a] * z[b]).alias(f"_z{a}_{b}") for a, b in pairs]))  # one row per segment and group

    total = sums.groupBy(*by, *means).agg(*[F.sum(n).alias(f"_all{n}") for n in names])
    groups = sums.agg(F.lit(1).alias("_one"), F.collect_set("_group").alias("_groups"))  # a single row
    grid = total.withColumn("_one", F.lit(1)).join(F.broadcast(groups), "_one").withColumn(
        "_group", F.explode("_groups")).drop("_groups", "_one")
    both = _join_segments(grid, sums.drop(*means), [*by, "_group"], "left")
    rest = both.select(*by, F.col("_group").alias(out), *means, *[f"_all{n}" for n in names],
                       *[(F.col(f"_all{n}") - F.coalesce(n, F.lit(0))).alias(n) for n in names])

    n = [F.col(f"_z{K + c}") for c in range(K)]
    shift = [F.when(n[c] > 0, F.col(f"_z{c}") / n[c]) for c in range(K)]

    def squares(weights: Sequence[float], prefix: str) -> Column:
        """Summed squares of the cluster scores of a contrast."""
        w = {c: a / n[c] for c, a in enumerate(weights) if a}
        w |= {K + c: -w[c] * shift[c] for c in list(w)}
        return sum(((1 if a == b else 2) * w[a] * w[b] * F.col(f"{prefix}_z{a}_{b}")
                    for a, b in pairs if a in w and b in w), F.lit(0.0))

    identified = (n[0] > 0) & (n[1] > 0) & (n[2] > 0) & (n[3] > 0)
    # What remains of a difference between equal sums is rounding noise.
    scores = [F.when(identified, F.when(squares(a, "") > 1e-13 * squares(a, "_all"), squares(a, "")).otherwise(0.0))
              for a in CONTRASTS]
    fit = rest.select(*by, out, "_G", sum(n, F.lit(0.0)).alias("_n"), *[n[c].alias(f"_n{c}") for c in range(K)],
                      *[(F.col(f"_m{c}") + shift[c]).alias(f"_m{c}") for c in range(K)],
                      *[scores[j].alias(f"_v{j}") for j in range(K)]).where("_n > 0")
    keys = [out, *by]
    return _term_table(fit, keys, keys, terms, with_interval)


# The cells in which each regressor (intercept, treated, post, did) is 1.
_ONES = [{0, 1, 2, 3}, {1, 3}, {2, 3}, {3}]


def pooled_did_fit(df: DataFrame, y: str, treated: str, post: str, cluster: str, by: Sequence[str],
                   terms: Sequence[str] = ("Intercept", "treated", "post", "did")) -> OlsFit:
    """The same regression with its whole covariance and its fit statistics.

    The input is read once and reduced to the size, mean and central moments of
    each cluster's cells.  Only those are written; shifted to the cell means,
    they give the moments of the residuals without a pass over the rows.
    """
    by = list(by)
    n, var = F.col("_n"), F.col("_var")
    cell = (_model_rows(df, y, treated, post, cluster, by).groupBy(*by, "_g", _cell().alias("_c"))
            .agg(F.count(F.lit(1)).alias("_n"), F.avg("_y").alias("_mean"), F.var_pop("_y").alias("_var"),
                 F.skewness("_y").alias("_skew"), F.kurtosis("_y").alias("_kurt")))
    cell = materialize(cell.select(
        *by, "_g", "_c", "_n", "_mean", (n * var).alias("_p2"),
        F.when(var > 0, n * F.col("_skew") * F.pow(var, F.lit(1.5))).otherwise(0.0).alias("_p3"),
        F.when(var > 0, n * (F.col("_kurt") + 3) * var * var).otherwise(0.0).alias("_p4")))
    means = cell.groupBy(*by, "_c").agg((F.sum(n * F.col("_mean")) / F.sum("_n")).alias("_m"))
    d, p2, p3, p4 = F.col("_mean") - F.col("_m"), F.col("_p2"), F.col("_p3"), F.col("_p4")
    per_cluster = _join_segments(cell, means, [*by, "_c"]).groupBy(*by, "_g").agg(
        *[F.sum(F.when(F.col("_c").isin(*ones), n * d).otherwise(0.0)).alias(f"_s{i}") for i, ones in enumerate(_ONES)],
        *[F.sum(F.when(F.col("_c") == c, n).otherwise(0)).alias(f"_k{c}") for c in range(K)],
        *[F.sum(F.when(F.col("_c") == c, n * F.col("_mean")).otherwise(0.0)).alias(f"_y{c}") for c in range(K)],
        F.sum(n * d).alias("_e1"), F.sum(p2 + n * d * d).alias("_e2"),
        F.sum(p3 + 3 * d * p2 + n * d * d * d).alias("_e3"),
        F.sum(p4 + 4 * d * p3 + 6 * d * d * p2 + n * d * d * d * d).alias("_e4"))
    pairs = [(i, j) for i in range(K) for j in range(i, K)]
    sums = per_cluster.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_G"), *[F.sum(f"_k{c}").alias(f"_k{c}") for c in range(K)],
        *[F.sum(f"_y{c}").alias(f"_y{c}") for c in range(K)], *[F.sum(f"_e{q}").alias(f"_e{q}") for q in range(1, 5)],
        *[F.sum(F.col(f"_s{i}") * F.col(f"_s{j}")).alias(f"_m{i}_{j}") for i, j in pairs])

    def over(cells: set[int], name: str) -> Column:
        return sum((F.col(f"{name}{c}") for c in sorted(cells)), F.lit(0))

    gram = sums.select(*by, over(_ONES[0], "_k").alias("_n"), over(_ONES[0], "_y").alias("_sy"),
                       *[over(_ONES[i] & _ONES[j], "_k").cast("double").alias(f"_g{i}_{j}") for i, j in pairs],
                       *[over(_ONES[i], "_y").alias(f"_gy{i}") for i in range(K)])
    mean = over(_ONES[0], "_y") / over(_ONES[0], "_k")

    def between(centre: Column) -> Column:
        """Squared distances of the cell means from ``centre``, over rows."""
        return sum((F.when(F.col(f"_k{c}") > 0, F.col(f"_k{c}") * F.pow(F.col(f"_y{c}") / F.col(f"_k{c}") - centre, F.lit(2)))
                    .otherwise(0.0) for c in range(K)), F.lit(0.0))

    meat = sums.select(*by, "_G", *[f"_m{i}_{j}" for i, j in pairs], *[f"_e{q}" for q in range(1, 5)],
                       F.col("_e2").alias("_ssr"), (F.col("_e2") + between(mean)).alias("_tss"),
                       (F.col("_e2") + between(F.lit(0.0))).alias("_syy"))
    return OlsFit(infer_from_sums(solve_sums(gram, K, by), meat, K, by), None, list(terms), by)
