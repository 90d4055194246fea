"""Least squares with unit-clustered inference, as distributed aggregations.

A fit runs in three passes over the data, each a partial (map-side) then
final aggregation:

1. per segment, the Gram matrix X'X, X'y and sums of y;
2. per segment and cluster, the score s_g = sum of x * e and residual
   moments, after joining each row to its segment's coefficients;
3. per segment, the meat matrix sum_g s_g s_g' and the pooled moments.

Only one row per segment (k x k numbers) ever reaches Python: the solve and
the sandwich run in ``mapInPandas`` over those rows.  Segments (``by``
columns) let one job fit many subjects, networks or states at once.

The covariance is the Liang-Zeger sandwich
``V = c (X'X)^-1 (sum_g s_g s_g') (X'X)^-1`` with a choice of scale ``c``:

``cluster``  G/(G-1) * (n-1)/(n-k)
``df``       n / (n - k - absorbed), absorbed = G when unit effects were
             removed by demeaning
``none``     1
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.distributions import (
    NORMAL_CRIT_95,
    f_upper_tail,
    normal_two_sided,
    t_two_sided,
)
from panelspark.session import materialize as write_once

SEGMENT = "_segment"


@dataclass
class OlsFit:
    """Result of :func:`ols`.

    ``segments`` has one row per segment with sizes, status, coefficient
    arrays and fit statistics; ``residuals`` is the lazy row-level frame with
    the residual ``_e`` and any ``keep`` columns (None for a fit from sums
    alone); ``terms`` names the coefficients in array order.
    """

    segments: DataFrame
    residuals: DataFrame | None
    terms: list[str]
    by: list[str]

    def coefficients(self, stat_name: str = "z") -> DataFrame:
        """One row per segment and term: estimate, std_error, statistic,
        p_value and the 95% interval."""
        names = F.array(*[F.lit(t) for t in self.terms])
        cols = [F.col(c) for c in self.by]
        exploded = self.segments.select(
            *cols, F.posexplode(F.col("beta")).alias("_pos", "estimate"),
            "std_errors", "stats", "p_values",
        )
        return exploded.select(
            *cols,
            names[F.col("_pos")].alias("term"),
            F.col("estimate"),
            F.col("std_errors")[F.col("_pos")].alias("std_error"),
            F.col("stats")[F.col("_pos")].alias(stat_name),
            F.col("p_values")[F.col("_pos")].alias("p_value"),
            (F.col("estimate") - NORMAL_CRIT_95 * F.col("std_errors")[F.col("_pos")]).alias("ci_lower"),
            (F.col("estimate") + NORMAL_CRIT_95 * F.col("std_errors")[F.col("_pos")]).alias("ci_upper"),
        )


def _segment_cols(by: Sequence[str]) -> list[str]:
    return list(by) if by else [SEGMENT]


def _gram_schema(seg_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(seg_fields + [
        T.StructField("_n", T.LongType()),
        T.StructField("_ybar", T.DoubleType()),
        T.StructField("_bfit", T.ArrayType(T.DoubleType())),
        T.StructField("_beta", T.ArrayType(T.DoubleType())),
        T.StructField("_xtx_inv", T.ArrayType(T.DoubleType())),
        T.StructField("_kept", T.IntegerType()),
        T.StructField("_cond", T.DoubleType()),
        T.StructField("_status", T.StringType()),
    ])


def _select_columns(gram: np.ndarray, mode: str) -> list[int]:
    """Columns used in the solve.  ``null`` keeps all or none; ``drop``
    keeps, in order, each column that is not a combination of earlier ones."""
    k = gram.shape[0]
    diag = np.diag(gram).copy()
    if mode == "null":
        if np.any(diag <= 0):
            return []
        scale = 1.0 / np.sqrt(diag)
        corr = gram * np.outer(scale, scale)
        eig = np.linalg.eigvalsh(corr)
        return list(range(k)) if eig.min() > 1e-10 * max(eig.max(), 1.0) else []
    kept: list[int] = []
    for j in range(k):
        if diag[j] <= 0:
            continue
        if kept:
            gkk = gram[np.ix_(kept, kept)]
            gkj = gram[kept, j]
            resid = diag[j] - gkj @ np.linalg.solve(gkk, gkj)
        else:
            resid = diag[j]
        if resid > 1e-9 * diag[j]:
            kept.append(j)
    return kept


def _solve_segments(k: int, seg: list[str], mode: str):
    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                n = int(rec["_n"])
                gram = np.zeros((k, k))
                for i in range(k):
                    for j in range(i, k):
                        gram[i, j] = gram[j, i] = rec[f"_g{i}_{j}"]
                xy = np.array([rec[f"_gy{i}"] for i in range(k)])
                out = {c: rec[c] for c in seg}
                out["_n"] = n
                out["_ybar"] = rec["_sy"] / n if n else None
                eig = np.linalg.eigvalsh(gram) if n else np.zeros(k)
                out["_cond"] = (math.sqrt(eig.max() / eig.min())
                                if eig.min() > 1e-12 * max(eig.max(), 1e-300) else None)
                kept = _select_columns(gram, mode) if n else []
                if not kept:
                    out.update(_bfit=None, _beta=[None] * k, _xtx_inv=None, _kept=0,
                               _status="not identified")
                    rows.append(out)
                    continue
                gkk = gram[np.ix_(kept, kept)]
                inv_kk = np.linalg.inv(gkk)
                b_kk = np.linalg.solve(gkk, xy[kept])
                bfit = np.zeros(k)
                bfit[kept] = b_kk
                beta = [None] * k
                inv = np.full((k, k), np.nan)
                for a, i in enumerate(kept):
                    beta[i] = float(b_kk[a])
                    for b, j in enumerate(kept):
                        inv[i, j] = inv_kk[a, b]
                out.update(_bfit=bfit.tolist(), _beta=beta,
                           _xtx_inv=[None if math.isnan(v) else float(v) for v in inv.ravel()],
                           _kept=len(kept), _status="ok" if len(kept) == k else "reduced")
                rows.append(out)
            yield pd.DataFrame(rows, columns=[*seg, "_n", "_ybar", "_bfit", "_beta", "_xtx_inv",
                                              "_kept", "_cond", "_status"])
    return solve


SEGMENT_RESULT_FIELDS = [
    T.StructField("n_obs", T.LongType()),
    T.StructField("n_clusters", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("df_resid", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("std_errors", T.ArrayType(T.DoubleType())),
    T.StructField("stats", T.ArrayType(T.DoubleType())),
    T.StructField("p_values", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.DoubleType())),
    T.StructField("xtx_inv_diag", T.ArrayType(T.DoubleType())),
    T.StructField("ssr", T.DoubleType()),
    T.StructField("tss", T.DoubleType()),
    T.StructField("uncentered_tss", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()),
    T.StructField("adj_r_squared", T.DoubleType()),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("bic", T.DoubleType()),
    T.StructField("skew", T.DoubleType()),
    T.StructField("kurtosis", T.DoubleType()),
    T.StructField("condition_number", T.DoubleType()),
]


def _finish_segments(k: int, seg: list[str], scale: str, dist: str, absorbed_units: bool):
    names = [f.name for f in SEGMENT_RESULT_FIELDS]

    def finish(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                out = {c: rec[c] for c in seg}
                n = int(rec["_n"])
                g = int(rec["_G"]) if rec["_G"] is not None and not pd.isna(rec["_G"]) else 0
                kept = int(rec["_kept"])
                absorbed = g if absorbed_units else 0
                df_resid = n - kept - absorbed
                identified = kept > 0
                out.update(n_obs=n, n_clusters=g, k=k, df_resid=df_resid, status=rec["_status"],
                           condition_number=rec["_cond"] if identified else None)
                beta = list(rec["_beta"]) if rec["_beta"] is not None else [None] * k
                beta = [None if b is None or (isinstance(b, float) and math.isnan(b)) else float(b)
                        for b in beta]
                se = [None] * k
                stats = [None] * k
                pvals = [None] * k
                cov_out = None
                if identified and g >= 2 and df_resid > 0:
                    inv = np.array([np.nan if v is None else v for v in rec["_xtx_inv"]],
                                   dtype=float).reshape(k, k)
                    meat = np.zeros((k, k))
                    for i in range(k):
                        for j in range(i, k):
                            meat[i, j] = meat[j, i] = rec[f"_m{i}_{j}"]
                    idx = [i for i in range(k) if beta[i] is not None]
                    a = inv[np.ix_(idx, idx)]
                    if scale == "cluster":
                        c = g / (g - 1) * (n - 1) / (n - kept - absorbed)
                    elif scale == "df":
                        c = n / df_resid
                    else:
                        c = 1.0
                    v = c * a @ meat[np.ix_(idx, idx)] @ a
                    cov = np.full((k, k), np.nan)
                    cov[np.ix_(idx, idx)] = v
                    cov_out = [None if math.isnan(x) else float(x) for x in cov.ravel()]
                    for pos, i in enumerate(idx):
                        var = v[pos, pos]
                        if var > 0:
                            se[i] = math.sqrt(var)
                            stats[i] = beta[i] / se[i]
                            pvals[i] = (normal_two_sided(stats[i]) if dist == "normal"
                                        else t_two_sided(stats[i], df_resid))
                inv_diag = None
                if identified and rec["_xtx_inv"] is not None:
                    flat = rec["_xtx_inv"]
                    inv_diag = [None if flat[i * k + i] is None or pd.isna(flat[i * k + i])
                                else float(flat[i * k + i]) for i in range(k)]
                out.update(beta=beta, std_errors=se, stats=stats, p_values=pvals, cov=cov_out,
                           xtx_inv_diag=inv_diag)
                ssr = rec["_ssr"]
                tss = rec["_tss"]
                if identified and ssr is not None and not pd.isna(ssr) and n > 0:
                    r2 = 1 - ssr / tss if tss and tss > 0 else None
                    adj = (1 - (1 - r2) * (n - 1) / (n - kept)) if r2 is not None and n > kept else None
                    ll = -n / 2 * (math.log(2 * math.pi * ssr / n) + 1) if ssr > 0 else None
                    aic = -2 * ll + 2 * kept if ll is not None else None
                    bic = -2 * ll + kept * math.log(n) if ll is not None else None
                    mu = rec["_e1"] / n
                    m2 = rec["_e2"] / n - mu * mu
                    m3 = rec["_e3"] / n - 3 * mu * rec["_e2"] / n + 2 * mu ** 3
                    m4 = (rec["_e4"] / n - 4 * mu * rec["_e3"] / n + 6 * mu * mu * rec["_e2"] / n
                          - 3 * mu ** 4)
                    skew = m3 / m2 ** 1.5 if m2 > 0 else None
                    kurt = m4 / (m2 * m2) if m2 > 0 else None
                    out.update(ssr=float(ssr), tss=float(tss), uncentered_tss=float(rec["_syy"]),
                               r_squared=r2, adj_r_squared=adj, log_likelihood=ll, aic=aic,
                               bic=bic, skew=skew, kurtosis=kurt)
                else:
                    out.update(ssr=None, tss=None, uncentered_tss=None, r_squared=None,
                               adj_r_squared=None, log_likelihood=None, aic=None, bic=None,
                               skew=None, kurtosis=None)
                rows.append(out)
            yield pd.DataFrame(rows, columns=[*seg, *names])
    return finish


def solve_sums(gram: DataFrame, k: int, seg: list[str], on_singular: str = "null") -> DataFrame:
    """Coefficients of each segment from ``_n``, ``_sy``, X'X (``_g{i}_{j}``)
    and X'y (``_gy{i}``)."""
    return gram.mapInPandas(_solve_segments(k, seg, on_singular), _gram_schema([gram.schema[c] for c in seg]))


def infer_from_sums(solution: DataFrame, meat: DataFrame, k: int, seg: list[str], scale: str = "cluster",
                    dist: str = "normal", absorbed_units: bool = False) -> DataFrame:
    """Covariance and fit statistics of each segment from its coefficients and
    from ``meat``: clusters ``_G``, score products ``_m{i}_{j}``, residual power
    sums ``_e1`` to ``_e4`` (``_ssr`` is the second), ``_tss`` and ``_syy``."""
    schema = T.StructType([solution.schema[c] for c in seg] + SEGMENT_RESULT_FIELDS)
    return solution.join(meat, seg, "left").mapInPandas(_finish_segments(k, seg, scale, dist, absorbed_units), schema)


def ols(df: DataFrame, y: str, xs: Sequence[str], cluster: str, by: Sequence[str] = (),
        intercept: bool = True, on_singular: str = "null", scale: str = "cluster",
        dist: str = "normal", absorbed_units: bool = False, keep: Sequence[str] = (),
        materialize: bool = True) -> OlsFit:
    """Least squares of ``y`` on ``xs`` (plus an intercept) per segment, with
    standard errors clustered by ``cluster``.

    Rows with a missing outcome, regressor or cluster are dropped once,
    before n and G are counted.  ``on_singular='null'`` returns NULL for every
    coefficient of a singular design; ``'drop'`` drops collinear columns in
    order and returns NULL only for them.  ``keep`` columns are carried to
    the residual frame (for ordering-based diagnostics).

    With ``materialize`` (the default) the design rows, a few numeric columns
    per row, are written once with a reliable checkpoint.  Every later pass
    (Gram matrix, residuals, cluster scores) then reads those rows instead of
    recomputing the input's scans, joins and shuffles in each branch of the
    plan, and a lost executor recomputes from the checkpoint.
    """
    by = list(by)
    seg = _segment_cols(by)
    terms = (["Intercept"] if intercept else []) + list(xs)
    k = len(terms)
    xcols = [F.lit(1.0).alias("_x0")] if intercept else []
    offset = 1 if intercept else 0
    xcols += [F.col(x).cast("double").alias(f"_x{j + offset}") for j, x in enumerate(xs)]
    base_cols = [F.col(c) for c in by] if by else [F.lit(0).alias(SEGMENT)]
    data = df.select(*base_cols, F.col(cluster).alias("_g"), F.col(y).cast("double").alias("_y"),
                     *xcols, *[F.col(c) for c in keep if c not in by])
    data = data.dropna(subset=["_y", "_g", *[f"_x{j}" for j in range(k)]])
    if materialize:
        data = write_once(data)
    x = [F.col(f"_x{j}") for j in range(k)]
    yv = F.col("_y")

    gram_aggs = [F.count(F.lit(1)).alias("_n"), F.sum(yv).alias("_sy")]
    gram_aggs += [F.sum(x[i] * x[j]).alias(f"_g{i}_{j}") for i in range(k) for j in range(i, k)]
    gram_aggs += [F.sum(x[i] * yv).alias(f"_gy{i}") for i in range(k)]
    gram = data.groupBy(*seg).agg(*gram_aggs)
    solution = solve_sums(gram, k, seg, on_singular)

    joined = data.join(F.broadcast(solution.select(*seg, "_bfit", "_ybar")), seg)  # one row per segment
    fitted = F.lit(0.0)
    for j in range(k):
        fitted = fitted + F.col("_bfit")[j] * x[j]
    resid = joined.withColumn("_e", yv - fitted)
    e = F.col("_e")

    per_cluster = resid.groupBy(*seg, "_g").agg(
        *[F.sum(x[j] * e).alias(f"_s{j}") for j in range(k)],
        F.sum(e).alias("_c1"), F.sum(e * e).alias("_c2"), F.sum(e * e * e).alias("_c3"),
        F.sum(e * e * e * e).alias("_c4"),
        F.sum((yv - F.col("_ybar")) * (yv - F.col("_ybar"))).alias("_ctss"),
        F.sum(yv * yv).alias("_cyy"),
    )
    s = [F.col(f"_s{j}") for j in range(k)]
    meat = per_cluster.groupBy(*seg).agg(
        F.count(F.lit(1)).alias("_G"),
        *[F.sum(s[i] * s[j]).alias(f"_m{i}_{j}") for i in range(k) for j in range(i, k)],
        F.sum("_c1").alias("_e1"), F.sum("_c2").alias("_ssr"), F.sum("_c2").alias("_e2"),
        F.sum("_c3").alias("_e3"), F.sum("_c4").alias("_e4"), F.sum("_ctss").alias("_tss"),
        F.sum("_cyy").alias("_syy"),
    )
    segments = infer_from_sums(solution, meat, k, seg, scale, dist, absorbed_units)
    if not by:
        segments = segments.drop(SEGMENT)
        resid = resid.drop(SEGMENT)
    return OlsFit(segments=segments, residuals=resid, terms=terms, by=by)


def wald_test(fit: OlsFit, terms: Sequence[str], skip_missing: bool = False) -> DataFrame:
    """Robust F test that the named coefficients are all zero, per segment:
    F = b' V^-1 b / q with (q, G - 1) degrees of freedom.  NULL when a
    coefficient or the covariance is missing, unless ``skip_missing``, which
    tests only the coefficients that were estimated (q counts them)."""
    all_idx = [fit.terms.index(t) for t in terms]
    k = len(fit.terms)
    by = fit.by
    schema = T.StructType([fit.segments.schema[c] for c in by] + [
        T.StructField("f_stat", T.DoubleType()),
        T.StructField("df_num", T.IntegerType()),
        T.StructField("df_den", T.LongType()),
        T.StructField("p_value", T.DoubleType()),
    ])

    def test(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                out = {c: rec[c] for c in by}
                g = rec["n_clusters"]
                beta = rec["beta"]
                cov = rec["cov"]
                idx = all_idx
                if skip_missing and beta is not None:
                    idx = [i for i in all_idx if beta[i] is not None and not pd.isna(beta[i])]
                q = len(idx)
                out.update(f_stat=None, df_num=q, df_den=int(g) - 1 if g is not None else None,
                           p_value=None)
                if q and beta is not None and cov is not None and g is not None and g >= 2:
                    b = np.array([beta[i] for i in idx], dtype=float)
                    v = np.array(cov, dtype=float).reshape(k, k)[np.ix_(idx, idx)]
                    if not (np.isnan(b).any() or np.isnan(v).any()):
                        try:
                            f = float(b @ np.linalg.solve(v, b) / q)
                            out.update(f_stat=f, p_value=f_upper_tail(f, q, g - 1))
                        except np.linalg.LinAlgError:
                            pass
                rows.append(out)
            yield pd.DataFrame(rows, columns=[*by, "f_stat", "df_num", "df_den", "p_value"])

    return fit.segments.select(*by, "beta", "cov", "n_clusters").mapInPandas(test, schema)


def with_omnibus(df: DataFrame, n: str, skew: str, kurtosis: str) -> DataFrame:
    """Add ``omnibus`` and ``omnibus_p_value``: D'Agostino-Pearson K^2 from
    population skew and (non-excess) kurtosis; NULL for fewer than 8
    observations.

    The formula reuses its intermediate terms many times.  Each stage is its
    own projection, so the optimizer keeps those terms as columns instead of
    inlining them into every use (which would grow one generated method past
    the JVM's size limit and lose whole-stage code generation).
    """
    nn = F.col("_om_n")
    # Below 8 observations the test is undefined (and a term divides by
    # zero); a NULL size makes every later term NULL instead.
    staged = df.withColumn("_om_n", F.when(F.col(n) >= 8, F.col(n).cast("double")))
    staged = staged.withColumns({
        "_om_y": F.col(skew) * F.sqrt((nn + 1) * (nn + 3) / (6 * (nn - 2))),
        "_om_beta2": 3 * (nn * nn + 27 * nn - 70) * (nn + 1) * (nn + 3)
        / ((nn - 2) * (nn + 5) * (nn + 7) * (nn + 9)),
        "_om_x": (F.col(kurtosis) - 3 * (nn - 1) / (nn + 1))
        / F.sqrt(24 * nn * (nn - 2) * (nn - 3) / ((nn + 1) * (nn + 1) * (nn + 3) * (nn + 5))),
        "_om_r": 6 * (nn * nn - 5 * nn + 2) / ((nn + 7) * (nn + 9))
        * F.sqrt(6 * (nn + 3) * (nn + 5) / (nn * (nn - 2) * (nn - 3))),
    })
    staged = staged.withColumn("_om_w2", F.sqrt(2 * (F.col("_om_beta2") - 1)) - 1)
    r = F.col("_om_r")
    staged = staged.withColumn("_om_a", 6 + (8 / r) * (2 / r + F.sqrt(1 + 4 / (r * r))))
    a = F.col("_om_a")
    w2 = F.col("_om_w2")
    staged = staged.withColumns({
        "_om_z1": F.asinh(F.col("_om_y") * F.sqrt((w2 - 1) / 2)) / F.sqrt(F.log(w2) / 2),
        "_om_z2": (1 - 2 / (9 * a) - F.cbrt((1 - 2 / a) / (1 + F.col("_om_x") * F.sqrt(2 / (a - 4)))))
        / F.sqrt(2 / (9 * a)),
    })
    staged = staged.withColumn("_om_k2", F.col("_om_z1") * F.col("_om_z1") + F.col("_om_z2") * F.col("_om_z2"))
    k2 = F.col("_om_k2")
    out = staged.withColumns({"omnibus": k2, "omnibus_p_value": F.exp(-k2 / 2)})
    return out.drop(*[c for c in out.columns if c.startswith("_om_")])


def durbin_watson(fit: OlsFit, order_by: Sequence[str], buckets: int = 1024) -> DataFrame:
    """Durbin-Watson statistic per segment with residuals in ``order_by``
    order, consecutive pairs running across group boundaries.

    Rows are split into ``buckets`` ranges of the first ordering key; pairs
    inside a range come from a window over that range only, and the pairs
    that straddle two ranges come from each range's first and last residual.
    No task ever holds a whole segment.
    """
    by = fit.by
    seg = _segment_cols(by)
    res = fit.residuals.where(F.col("_e").isNotNull())
    if not by:
        res = res.withColumn(SEGMENT, F.lit(0))
    first = order_by[0]
    bounds = res.groupBy(*seg).agg(F.min(first).alias("_lo"), F.max(first).alias("_hi"))
    res = res.join(F.broadcast(bounds), seg)  # one row per segment
    width = (F.col("_hi") - F.col("_lo") + 1).cast("double") / buckets
    res = res.withColumn("_bucket", F.floor((F.col(first) - F.col("_lo")) / width).cast("int"))
    order = F.struct(*[F.col(c) for c in order_by])
    w = Window.partitionBy(*seg, "_bucket").orderBy(*[F.col(c) for c in order_by])
    res = res.withColumn("_d", F.col("_e") - F.lag("_e").over(w))
    per_bucket = res.groupBy(*seg, "_bucket").agg(
        F.sum(F.col("_d") * F.col("_d")).alias("_num"),
        F.sum(F.col("_e") * F.col("_e")).alias("_den"),
        F.min_by("_e", order).alias("_first_e"),
        F.max_by("_e", order).alias("_last_e"),
    )
    wb = Window.partitionBy(*seg).orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_cross", F.col("_first_e") - F.lag("_last_e").over(wb))
    out = per_bucket.groupBy(*seg).agg(
        ((F.coalesce(F.sum("_num"), F.lit(0.0)) + F.coalesce(F.sum(F.col("_cross") * F.col("_cross")), F.lit(0.0)))
         / F.sum("_den")).alias("durbin_watson")
    )
    # A segment without residuals is not identified and keeps its row.
    return fit.segments.select(*by).join(out, list(by), "left") if by else out.drop(SEGMENT)
