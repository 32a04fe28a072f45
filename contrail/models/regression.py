"""Ordinary least squares over a distributed table.

The fit never brings rows to the driver. Each task reduces its rows to the R factor of
a QR decomposition of ``[X | y]`` (a (k+1) x (k+1) triangle); the triangles are then
stacked and reduced again, a tall-skinny QR (TSQR). Only the final triangle, whose
size depends on the number of terms and not on the data, reaches the driver. QR keeps
full precision on near-collinear data such as the delay causes, which add up to the
label; the normal equations would square the condition number.

Everything else (predictions, residual moments, Durbin-Watson, normal quantiles)
stays in column expressions or per-partition NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.distributions import (
    chi2_sf_2, f_sf, norm_ppf_column, t_ppf, t_two_sided_p)
from contrail.functions.expressions import nan_to_null
from contrail.operators.cleaning import add_surrogate_key

LABEL = "arrival_delay"
PREDICTORS = ["departure_delay", "distance", "air_system_delay", "airline_delay",
              "weather_delay", "late_aircraft_delay", "security_delay"]
FRAME_COLUMNS = [LABEL] + PREDICTORS
CONST = "const"


def regression_frame(flights: DataFrame) -> DataFrame:
    """Complete cases for explaining arrival delay: operated flights (cancelled = 0)
    with all eight columns present (a stored NaN counts as missing). No sampling."""
    f = flights.where((F.col("cancelled") == 0) & F.col(LABEL).isNotNull())
    f = f.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in FRAME_COLUMNS])
    return f.na.drop(how="any")


def _r_factor(block: np.ndarray, width: int) -> np.ndarray:
    if block.shape[0] == 0:
        return np.zeros((0, width))
    r = np.linalg.qr(block, mode="r")
    return r[: min(block.shape[0], width)]


def _qr_rows(x_cols: list[str], y_col: str, intercept: bool):
    width = len(x_cols) + (1 if intercept else 0) + 1

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((0, width))
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            cols = [pdf[c].to_numpy(dtype=float) for c in x_cols]
            if intercept:
                cols = [np.ones(len(pdf))] + cols
            block = np.column_stack(cols + [pdf[y_col].to_numpy(dtype=float)]) \
                if len(pdf) else np.zeros((0, width))
            acc = _r_factor(np.vstack([acc, block]), width)
        if len(acc):
            out = pd.DataFrame(acc, columns=[f"c{i}" for i in range(width)])
            out["n"] = [rows] + [0] * (len(acc) - 1)
            yield out

    return reduce_partition, width


def qr_triangle(df: DataFrame, x_cols: list[str], y_col: str, intercept: bool = True,
                fan_in: int = 64) -> tuple[np.ndarray, int]:
    """R factor of ``[1 | X | y]`` by TSQR: per-task QR; with more than ``fan_in`` tasks a
    second QR level over ``fan_in`` coalesced tasks; the final few triangles (each
    (k+1) x (k+1)) are combined on the driver. Also returns the number of rows."""
    fn, width = _qr_rows(x_cols, y_col, intercept)
    names = [f"c{i}" for i in range(width)]
    schema = ", ".join(f"{c} double" for c in names) + ", n long"
    level1 = df.select(*x_cols, y_col).mapInPandas(fn, schema)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((0, width))
        rows = 0
        for pdf in batches:
            if len(pdf):
                rows += int(pdf["n"].sum())
                acc = _r_factor(np.vstack([acc, pdf[names].to_numpy(dtype=float)]), width)
        if len(acc):
            out = pd.DataFrame(acc, columns=names)
            out["n"] = [rows] + [0] * (len(acc) - 1)
            yield out

    if df.rdd.getNumPartitions() > fan_in:
        level1 = level1.repartition(fan_in).mapInPandas(combine, schema)
    collected = level1.collect()
    n = sum(r.n for r in collected)
    rows = [[r[c] for c in names] for r in collected]
    stacked = np.array(rows, dtype=float) if rows else np.zeros((0, width))
    r = _r_factor(stacked, width)
    if r.shape[0] < width:
        r = np.vstack([r, np.zeros((width - r.shape[0], width))])
    return r, n


@dataclass
class OlsFit:
    terms: list[str]
    coefficients: np.ndarray
    r: np.ndarray  # R factor of [X | y]
    n: int

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def ssr_qr(self) -> float:
        return float(self.r[self.k, self.k] ** 2)

    def xtx_inverse(self) -> np.ndarray:
        rx = self.r[: self.k, : self.k]
        rinv = np.linalg.pinv(rx)
        return rinv @ rinv.T


def ols_fit(df: DataFrame, y_col: str = LABEL, x_cols: list[str] | None = None) -> OlsFit:
    """Least-squares fit of ``y_col`` on a constant and ``x_cols``; the minimum-norm
    solution when the design is rank-deficient."""
    x_cols = list(x_cols or PREDICTORS)
    r, n = qr_triangle(df, x_cols, y_col)
    k = len(x_cols) + 1
    rx, qty = r[:k, :k], r[:k, k]
    coef, *_ = np.linalg.lstsq(rx, qty, rcond=None)
    return OlsFit([CONST] + x_cols, coef, r, n)


def coefficients_frame(spark: SparkSession, fit: OlsFit) -> DataFrame:
    rows = [(t, float(c)) for t, c in zip(fit.terms, fit.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def prediction_column(fit: OlsFit) -> Column:
    pred = F.lit(float(fit.coefficients[0]))
    for term, c in zip(fit.terms[1:], fit.coefficients[1:]):
        pred = pred + F.lit(float(c)) * F.col(term)
    return pred


def ols_predict(df: DataFrame, fit: OlsFit, y_col: str = LABEL) -> DataFrame:
    """Every row with its fitted value and residual (column expressions, no Python)."""
    out = df.withColumn("prediction", prediction_column(fit))
    return out.withColumn("residual", F.col(y_col) - F.col("prediction"))


def residual_sums(predicted: DataFrame, y_col: str = LABEL) -> dict[str, float]:
    """n, SSR, total sum of squares and residual moments, in one aggregation."""
    e = F.col("residual")
    row = predicted.agg(
        F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("ssr"),
        (F.var_pop(y_col) * F.count(F.lit(1))).alias("tss"),
        F.avg(e).alias("mean"), F.stddev_samp(e).alias("sd"),
        F.skewness(e).alias("skew"), F.kurtosis(e).alias("excess_kurtosis")).first()
    return row.asDict()


def ols_metrics(spark: SparkSession, predicted: DataFrame, y_col: str = LABEL) -> DataFrame:
    """n, R squared and RMSE (root of SSR / n)."""
    s = residual_sums(predicted, y_col)
    n = s["n"]
    r2 = 1.0 - s["ssr"] / s["tss"] if s["tss"] else None
    rmse = math.sqrt(s["ssr"] / n) if n else None
    return spark.createDataFrame([(n, r2, rmse)], "n bigint, r2 double, rmse double")


def ols_inference(spark: SparkSession, fit: OlsFit, ssr: float) -> DataFrame:
    """Standard error, t, two-sided p and 95% interval per coefficient."""
    df_resid = fit.n - fit.k
    s2 = ssr / df_resid if df_resid > 0 else float("nan")
    cov = s2 * fit.xtx_inverse()
    tq = t_ppf(0.975, df_resid) if df_resid > 0 else float("nan")
    rows = []
    for i, term in enumerate(fit.terms):
        coef = float(fit.coefficients[i])
        se = math.sqrt(cov[i, i]) if cov[i, i] >= 0 else float("nan")
        t = coef / se if se > 0 else float("nan")
        p = t_two_sided_p(t, df_resid) if df_resid > 0 else float("nan")
        rows.append((term, coef, se, t, p, coef - tq * se, coef + tq * se))
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, "
                                 "t_value double, p_value double, ci_low double, ci_high double")


def _durbin_watson_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within one sorted range: sum of squared successive differences, plus the first
    and last residual. Batches arrive in order and are streamed."""
    pid, ssd, first, last = None, 0.0, None, None
    for pdf in batches:
        if not len(pdf):
            continue
        e = pdf["residual"].to_numpy(dtype=float)
        if pid is None:
            pid, first = int(pdf["_pid"].iloc[0]), float(e[0])
        else:
            ssd += (float(e[0]) - last) ** 2
        ssd += float(np.sum(np.diff(e) ** 2))
        last = float(e[-1])
    if pid is not None:
        yield pd.DataFrame({"pid": [pid], "ssd": [ssd], "first": [first], "last": [last]})


def durbin_watson(predicted: DataFrame, order_by: list[str], ssr: float) -> float:
    """Durbin-Watson statistic of the residuals in the order of ``order_by``.

    Rows are range-partitioned and sorted by the order; each task streams its range,
    summing squared differences and reporting its first and last residual, and the few
    boundary terms are added on the driver. No window over the whole table.
    """
    spark = predicted.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A seeded random tiebreaker spreads rows that tie on the order over ranges; their
    # relative order is arbitrary either way.
    keys = [*order_by, "_tie"]
    ranged = (predicted.select(*order_by, "residual", F.rand(17).alias("_tie"))
              .repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
              .select(F.spark_partition_id().alias("_pid"), "residual"))
    parts = ranged.mapInPandas(_durbin_watson_parts,
                               "pid int, ssd double, first double, last double").collect()
    parts = sorted(parts, key=lambda r: r.pid)
    total = sum(p.ssd for p in parts)
    for prev, cur in zip(parts, parts[1:]):
        total += (cur.first - prev.last) ** 2
    return total / ssr if ssr else float("nan")


def _omnibus(skew: float, excess_kurtosis: float, n: int) -> tuple[float, float]:
    """D'Agostino-Pearson K^2 from sample skewness and kurtosis."""
    if n < 8 or skew is None or excess_kurtosis is None:
        return float("nan"), float("nan")
    b2 = excess_kurtosis + 3.0
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1.0 + math.sqrt(2.0 * (beta2 - 1.0))
    delta = 1.0 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1.0))
    y = y if y != 0 else 1e-300
    z_skew = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1.0))
    e_b2 = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (b2 - e_b2) / math.sqrt(var_b2)
    sqrt_beta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                  * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + math.sqrt(1.0 + 4.0 / sqrt_beta1 ** 2))
    term = (1.0 - 2.0 / a) / (1.0 + x * math.sqrt(2.0 / (a - 4.0)))
    z_kurt = ((1.0 - 2.0 / (9.0 * a)) - math.copysign(abs(term) ** (1.0 / 3.0), term)) \
        / math.sqrt(2.0 / (9.0 * a))
    k2 = z_skew ** 2 + z_kurt ** 2
    return k2, chi2_sf_2(k2)


def ols_diagnostics(spark: SparkSession, fit: OlsFit, predicted: DataFrame,
                    order_by: list[str] | None = None, y_col: str = LABEL) -> DataFrame:
    """The rest of the regression summary, one row."""
    s = residual_sums(predicted, y_col)
    n, k, ssr, tss = s["n"], fit.k, s["ssr"], s["tss"]
    df_model, df_resid = k - 1, n - k
    r2 = 1.0 - ssr / tss if tss else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if df_resid > 0 else float("nan")
    f_stat = ((tss - ssr) / df_model) / (ssr / df_resid) if ssr > 0 and df_resid > 0 \
        else float("inf")
    f_p = f_sf(f_stat, df_model, df_resid) if df_resid > 0 else float("nan")
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0) if ssr > 0 \
        else float("inf")
    aic, bic = -2 * llf + 2 * k, -2 * llf + k * math.log(n)
    skew = s["skew"] if s["skew"] is not None else float("nan")
    kurt = (s["excess_kurtosis"] + 3.0) if s["excess_kurtosis"] is not None else float("nan")
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    omni, omni_p = _omnibus(s["skew"], s["excess_kurtosis"], n)
    dw = durbin_watson(predicted, order_by or FRAME_COLUMNS, ssr)
    cond = float(np.linalg.cond(fit.r[:k, :k]))
    row = (n, df_model, df_resid, r2, adj, f_stat, f_p, llf, aic, bic, skew, kurt, jb,
           chi2_sf_2(jb), omni, omni_p, dw, cond)
    schema = ("n bigint, df_model int, df_resid bigint, r2 double, adj_r2 double, "
              "f_statistic double, f_pvalue double, log_likelihood double, aic double, "
              "bic double, skew double, kurtosis double, jarque_bera double, jb_pvalue double, "
              "omnibus double, omnibus_pvalue double, durbin_watson double, "
              "condition_number double")
    return spark.createDataFrame([tuple(float(v) if isinstance(v, float) else v for v in row)],
                                 schema)


def residual_qq(predicted: DataFrame) -> DataFrame:
    """Sorted residuals against standard normal quantiles at i / (n + 1).

    Positions come from a range-partitioned numbering (no global window); the quantile
    is a JVM expression.
    """
    stats = predicted.agg(F.count(F.lit(1)).alias("n"), F.avg("residual").alias("m"),
                          F.stddev_samp("residual").alias("sd")).first()
    n, mean, sd = stats.n, stats.m or 0.0, stats.sd or 0.0
    # Equal residuals are interchangeable; a seeded random tiebreaker lets the range
    # partitioning split a heavily repeated value over several tasks.
    tied = predicted.select("residual", F.rand(17).alias("_tie"))
    keyed = add_surrogate_key(tied, ["residual", "_tie"], name="i")
    theoretical = norm_ppf_column(F.col("i") / F.lit(float(n + 1)))
    return keyed.select("i", "residual", theoretical.alias("theoretical")).withColumn(
        "line", F.lit(float(mean)) + F.lit(float(sd)) * F.col("theoretical"))


def ols_by_group(df: DataFrame, group: str, y_col: str, x1: str, x2: str,
                 min_rows: int = 3) -> DataFrame:
    """Per-group OLS of ``y_col`` on a constant, ``x1`` and ``x2``, for all groups in one
    aggregation.

    Spark's covariance aggregates merge per-task partial moments (stable, and a hot
    group never meets in one task); the 2 x 2 centered system is solved in closed form.
    """
    g = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y_col).alias("my"),
        F.var_pop(x1).alias("v1"), F.var_pop(x2).alias("v2"), F.var_pop(y_col).alias("vy"),
        F.covar_pop(x1, x2).alias("c12"), F.covar_pop(x1, y_col).alias("c1y"),
        F.covar_pop(x2, y_col).alias("c2y"))
    det = F.col("v1") * F.col("v2") - F.col("c12") * F.col("c12")
    scale = F.col("v1") * F.col("v2")
    ok = (F.col("n") >= min_rows) & (det > F.lit(1e-12) * scale) & (scale > 0)
    b1 = (F.col("c1y") * F.col("v2") - F.col("c2y") * F.col("c12")) / det
    b2 = (F.col("c2y") * F.col("v1") - F.col("c1y") * F.col("c12")) / det
    intercept = F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")
    explained = b1 * F.col("c1y") + b2 * F.col("c2y")
    r2 = F.when(F.col("vy") > 0, explained / F.col("vy"))
    return g.select(group, "n",
                    F.when(ok, intercept).alias("intercept"),
                    F.when(ok, b1).alias(f"coef_{x1}"),
                    F.when(ok, b2).alias(f"coef_{x2}"),
                    F.when(ok, r2).alias("r2"))
