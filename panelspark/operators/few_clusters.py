"""Inference for a pooled difference-in-differences with few treated clusters.

With few treated clusters the usual clustered errors are too small and the
normal distribution is too narrow.  Here each cluster's residuals are corrected
for its leverage (the bias-reduced covariance of Bell and McCaffrey, CR2), and
Student's t gets Satterthwaite's degrees of freedom.

Both need each cluster's block of the hat matrix.  The model is saturated in its
four cells, so the block is known: rows i and j of cluster g have the entry
1 / N_c if both are in cell c, and 0 otherwise.  A vector that is constant on the
cluster's n_gc rows of a cell is an eigenvector of I - H_g with the value
1 - n_gc / N_c, and the effect's weight a_c / N_c is such a vector.  So

    v_gc = a_c / N_c / sqrt(1 - n_gc / N_c)     weight of the cluster's residuals
    variance = sum_g (sum_c v_gc E_gc)^2        E_gc: residual sum in the cell

and with s_gc = n_gc v_gc / sqrt(N_c) and q_g = sum_c n_gc a_c^2 / N_c^2 the
degrees of freedom are

    (sum_g q_g)^2 / (sum_g q_g^2 + sum_cd (sum_g s_gc s_gd)^2 - sum_g (sum_c s_gc^2)^2).

Everything is a sum over clusters: no matrix is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.distributions import t_half_width, t_p_value
from panelspark.operators.pooled_did import CONTRASTS, K, SEGMENT, _cell_means, _cluster_sums, _join_segments, _model_rows

# The effect's weight of each cell mean.
EFFECT = CONTRASTS[3]


def few_cluster_did(df: DataFrame, y: str, treated: str, post: str, cluster: str, by: Sequence[str] = ()) -> DataFrame:
    """Effect of ``treated * post`` on ``y`` per segment with its CR2 error.

    Returns ``by``, ``n_treated`` (treated clusters), ``estimate``,
    ``std_error``, ``df``, ``p_value``, ``ci_lower`` and ``ci_upper``.  If a cell
    is empty there is no estimate; if one cluster alone fills a cell there is no
    error.  An error of 0 has no p-value.
    """
    by = list(by)
    seg = by or [SEGMENT]
    per_cluster = _cluster_sums(_model_rows(df, y, treated, post, cluster, by), seg)
    joined = _join_segments(per_cluster, _cell_means(per_cluster, seg), seg)

    cells = range(K)
    mean, rows = ([F.col(f"{name}{c}") for c in cells] for name in ("_m", "_k"))
    size = [F.nullif(F.col(f"_n{c}"), F.lit(0)) for c in cells]
    # A cluster that fills a cell alone has no weight there, and no error.
    left = [F.nullif(1 - rows[c] / size[c], F.lit(0.0)) for c in cells]
    weight = [F.coalesce(F.when(rows[c] > 0, EFFECT[c] / size[c] / F.sqrt(left[c])), F.lit(0.0)) for c in cells]
    scaled = joined.select(
        *seg, *[f"_n{c}" for c in cells], *[f"_m{c}" for c in cells],
        ((rows[1] + rows[3]) > 0).cast("long").alias("_treated"),
        F.greatest(*[F.when(rows[c] == size[c], 1).otherwise(0) for c in cells]).alias("_alone"),
        sum((weight[c] * (F.col(f"_s{c}") - rows[c] * F.coalesce(mean[c], F.lit(0.0))) for c in cells), F.lit(0.0)).alias("_score"),
        sum((rows[c] * F.coalesce(EFFECT[c] ** 2 / size[c] / size[c], F.lit(0.0)) for c in cells), F.lit(0.0)).alias("_q"),
        *[F.coalesce(rows[c] * weight[c] / F.sqrt(size[c]), F.lit(0.0)).alias(f"_u{c}") for c in cells])
    own = sum((F.col(f"_u{c}") * F.col(f"_u{c}") for c in cells), F.lit(0.0))
    products = [(c, d) for c in cells for d in range(c, K)]
    sums = scaled.groupBy(*seg).agg(
        F.sum("_treated").alias("n_treated"), F.max("_alone").alias("_alone"), F.sum(F.col("_score") * F.col("_score")).alias("_v"),
        F.sum("_q").alias("_q"), F.sum(F.col("_q") * F.col("_q") - own * own).alias("_own"),
        *[F.first(f"{name}{c}").alias(f"{name}{c}") for name in ("_n", "_m") for c in cells],
        *[F.sum(F.col(f"_u{c}") * F.col(f"_u{d}")).alias(f"_u{c}{d}") for c, d in products])
    crossed = sum(((1 if c == d else 2) * F.col(f"_u{c}{d}") * F.col(f"_u{c}{d}") for c, d in products), F.lit(0.0))
    filled = F.least(*[F.col(f"_n{c}") for c in cells]) > 0
    sure = filled & (F.col("_alone") == 0)
    # Below this share of the squared means a variance is rounding noise.
    noise = 1e-26 * sum((m * m for m in mean), F.lit(0.0))
    table = sums.select(
        *by, "n_treated", F.when(filled, sum((a * m for a, m in zip(EFFECT, mean)), F.lit(0.0))).alias("estimate"),
        F.when(sure, F.when(F.col("_v") > noise, F.sqrt("_v")).otherwise(0.0)).alias("std_error"),
        F.when(sure, F.try_divide(F.col("_q") * F.col("_q"), F.col("_own") + crossed)).alias("df"))
    t = F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))
    half = F.col("std_error") * t_half_width(F.col("df"))
    return table.withColumns({"p_value": t_p_value(t, F.col("df")), "ci_lower": F.col("estimate") - half, "ci_upper": F.col("estimate") + half})
