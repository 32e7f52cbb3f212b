"""Robust linear models fitted from aggregated sufficient statistics.

A least-squares fit of ``y ~ 1 + x1 + ... + xk`` needs only the sums of
cross products of the features and the target: one ``agg`` over the table,
combined partially on each executor, whatever the row count. The driver
solves the resulting (k+1) x (k+1) system. Robustness comes from refitting
on the rows whose residual lies within a few median absolute deviations of
the first fit; the median comes from Spark's quantile sketch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scale factor turning a median absolute deviation into a normal standard deviation.
MAD_TO_SIGMA = 1.4826
MEDIAN_ACCURACY = 10_000


@dataclass(frozen=True)
class LinearFit:
    features: tuple[str, ...]
    coefficients: tuple[float, ...]  # intercept first
    sigma: float  # robust residual scale
    rows: int

    def predict(self) -> Column:
        out = F.lit(self.coefficients[0])
        for name, b in zip(self.features, self.coefficients[1:], strict=True):
            out = out + F.lit(b) * F.col(name)
        return out


def least_squares(df: DataFrame, features: list[str], target: str) -> tuple[np.ndarray, int]:
    """OLS coefficients (intercept first) and the row count, from one aggregate pass."""
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no rows to fit")
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
        xty[i] = row[f"xy_{i}"]
    coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return coef, n


def residual_sigma(df: DataFrame, prediction: Column, target: str) -> float:
    mad = df.select(
        F.percentile_approx(F.abs(F.col(target) - prediction), 0.5, MEDIAN_ACCURACY)
    ).first()[0]
    return MAD_TO_SIGMA * float(mad or 0.0)


def robust_fit(df: DataFrame, features: list[str], target: str, trim_sigmas: float = 3.0) -> LinearFit:
    """Fit, then refit on rows within ``trim_sigmas`` robust deviations of the first fit."""
    coef, n = least_squares(df, features, target)
    first = LinearFit(tuple(features), tuple(float(c) for c in coef), 0.0, n)
    sigma = residual_sigma(df, first.predict(), target)
    inliers = df
    if sigma > 0:
        inliers = df.where(F.abs(F.col(target) - first.predict()) <= F.lit(trim_sigmas * sigma))
    coef, n = least_squares(inliers, features, target)
    fit = LinearFit(tuple(features), tuple(float(c) for c in coef), 0.0, n)
    sigma = residual_sigma(inliers, fit.predict(), target)
    return LinearFit(fit.features, fit.coefficients, sigma, n)


def score(df: DataFrame, fit: LinearFit, target: str, threshold: float) -> DataFrame:
    """Expected value, residual, robust z-score and an anomaly flag per row."""
    expected = fit.predict()
    residual = F.col(target) - expected
    z = residual / F.lit(fit.sigma) if fit.sigma > 0 else F.lit(None).cast("double")
    return df.select(
        "*",
        expected.alias("expected_total"),
        residual.alias("residual"),
        z.alias("score"),
    ).withColumn("is_anomaly", F.coalesce(F.abs(F.col("score")) > F.lit(threshold), F.lit(False)))
