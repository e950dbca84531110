"""RFM feature scaling for clustering, and two-dimensional PCA projection."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.numbers import signed_log
from tillframe.operators.distributions import quartiles
from tillframe.schemas import FEATURES, MEASURES
from tillframe.settings import SCALERS


@dataclass(frozen=True)
class ScalerModel:
    """A fitted scaler that applies ``(value - offset) / scale`` to each measure or its signed logarithm."""

    log_transform: bool
    offsets: tuple[float, ...]
    scales: tuple[float, ...]

    def columns(self) -> list[Column]:
        """Return expressions for the scaled recency, frequency and monetary value."""
        unscaled = _unscaled_features(self.log_transform)
        return [
            (value - offset) / scale
            for value, offset, scale in zip(unscaled, self.offsets, self.scales)
        ]

    def apply(self, rfm_df: DataFrame) -> DataFrame:
        """Add the three scaled feature columns."""
        return rfm_df.withColumns(dict(zip(FEATURES, self.columns())))


def _unscaled_features(log_transform: bool) -> list[Column]:
    values = [F.col(name).cast("double") for name in MEASURES]
    return [signed_log(value) for value in values] if log_transform else values


def fit_scaling(
    rfm_df: DataFrame, scaler: str = "standard", log_transform: bool = True
) -> ScalerModel:
    """Fit a scaler on all customers.

    'standard' uses the mean and population standard deviation, 'robust' the exact median and interquartile range.
    MLlib's scalers use the sample standard deviation and approximate quantiles, so their results differ.
    A measure with zero spread gets a scale of 1.
    """
    unscaled_df = rfm_df.select(
        [
            value.alias(name)
            for name, value in zip(MEASURES, _unscaled_features(log_transform))
        ]
    )
    values_df = unscaled_df.unpivot([], list(MEASURES), "measure", "value")
    if scaler == "standard":
        stats_df = values_df.groupBy("measure").agg(
            F.expr(
                "CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END"
            ),
            F.expr(
                "CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END"
            ),
        )
    elif scaler == "robust":
        stats_df = quartiles(values_df, ["measure"]).selectExpr(
            "measure", "median", "q3 - q1"
        )
    else:
        raise ValueError(f"scaler must be one of {', '.join(SCALERS)}, not {scaler!r}")
    scaling_params = {
        measure: (offset, scale or 1.0) for measure, offset, scale in stats_df.collect()
    }
    offsets, scales = zip(
        *[scaling_params.get(measure, (0.0, 1.0)) for measure in MEASURES]
    )
    return ScalerModel(log_transform, offsets, scales)


def feature_moments(rfm_df: DataFrame) -> DataFrame:
    """Compute each feature's mean and population standard deviation per scaler configuration, as a sanity check."""
    variants = [
        F.struct(
            F.lit(scaler).alias("scaler"),
            F.lit(log_transform).alias("log_transform"),
            F.lit(measure).alias("measure"),
            feature.alias("value"),
        )
        for scaler, log_transform in product(SCALERS, (True, False))
        for measure, feature in zip(
            MEASURES, fit_scaling(rfm_df, scaler, log_transform).columns()
        )
    ]
    return (
        rfm_df.select(F.inline(F.array(*variants)))
        .groupBy("scaler", "log_transform", "measure")
        .agg(
            F.expr("bround(avg(value), 3) AS mean"),
            F.expr("bround(stddev_pop(value), 3) AS std"),
        )
    )


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model: feature means, principal axes by descending variance, and explained variance ratios."""

    means: list[float]
    axes: list[list[float]]
    variance_ratios: list[float | None]

    def project(self, points_df: DataFrame, n_components: int = 2) -> DataFrame:
        """Add the coordinates ``pc1``, ``pc2``, ... and the variance ratios ``pc1_ratio``, ``pc2_ratio``, ..."""
        centred = [F.col(name) - mean for name, mean in zip(FEATURES, self.means)]
        coordinates, ratios = {}, {}
        for i in range(n_components):
            coordinates[f"pc{i + 1}"] = sum(
                value * weight for value, weight in zip(centred, self.axes[i])
            )
            ratios[f"pc{i + 1}_ratio"] = F.lit(self.variance_ratios[i]).cast("double")
        return points_df.withColumns(coordinates | ratios)


def fit_principal_axes(points_df: DataFrame) -> PrincipalAxes | None:
    """Fit PCA from the covariance matrix in one aggregation. Return None for fewer than two points.

    Each axis is oriented so that its largest-magnitude entry is positive, making the projection deterministic.
    """
    covariance_exprs = [F.covar_pop(x, y) for x, y in product(FEATURES, repeat=2)]
    moments_df = points_df.agg(
        F.count("*"),
        F.array(*[F.avg(name) for name in FEATURES]),
        F.array(*covariance_exprs),
    )
    count, means, covariance = moments_df.first()
    if count < 2:
        return None
    variances, eigenvectors = np.linalg.eigh(
        np.reshape(covariance, (len(FEATURES), -1))
    )
    variances, axes = variances[::-1].clip(min=0), eigenvectors.T[::-1]
    oriented_axes = [
        (axis * np.sign(axis[np.abs(axis).argmax()])).tolist() for axis in axes
    ]
    ratios = [
        float(variance / variances.sum()) if variances.any() else None
        for variance in variances
    ]
    return PrincipalAxes(means, oriented_axes, ratios)


def pca_projection(points_df: DataFrame) -> DataFrame:
    """Add the first two principal components. Return an empty DataFrame for fewer than two points."""
    model = fit_principal_axes(points_df)
    if model is None:
        null_cols = dict.fromkeys(
            ("pc1", "pc2", "pc1_ratio", "pc2_ratio"), F.lit(None).cast("double")
        )
        return points_df.withColumns(null_cols).where(F.lit(False))
    return model.project(points_df)
