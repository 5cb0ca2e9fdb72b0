"""Standard errors and collinearity diagnostics, computed from moments."""

import math
from dataclasses import dataclass

import numpy as np

from foldfit.solvers.linear import LinearModel
from foldfit.solvers.moments import Moments

# A feature is redundant if other features leave at most this fraction of its variance unexplained.
REDUNDANT_VARIANCE_RATIO = 1e-9

# Singular values below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class GaussianFit:
    """Result of a Gaussian GLM fit.

    Arrays hold the features, then the intercept. Aliased terms have NaN estimates.
    """

    aliased: np.ndarray
    coefficients: np.ndarray
    std_errors: np.ndarray
    dispersion: float


def find_independent_features(feature_moments: Moments) -> list[int]:
    """Return the indices of features that are neither constant nor collinear with earlier ones."""
    residual_cov = feature_moments.correlation
    independent_indices = []
    for index in range(len(residual_cov)):
        column = residual_cov[:, index]
        if column[index] > REDUNDANT_VARIANCE_RATIO:
            independent_indices.append(index)
            residual_cov = residual_cov - np.outer(column, column) / column[index]
    return independent_indices


def fit_gaussian(train: Moments) -> GaussianFit:
    """Fit a Gaussian GLM with identity link on the linearly independent features."""
    term_indices = [*find_independent_features(train.without_label()), -1]
    moments = train.select(term_indices)
    inverse_corr = np.linalg.inv(moments.correlation[:-1, :-1])
    model = LinearModel.from_effects(moments, inverse_corr @ moments.label_covariance)
    residual_dof = moments.n - len(term_indices)
    dispersion = (
        model.squared_error(moments) / residual_dof if residual_dof > 0 else math.nan
    )

    scale = moments.scale[:-1]
    mean = moments.mean[:-1]
    inverse_scatter = inverse_corr * np.outer(scale, scale) / max(moments.n - 1, 1)
    intercept_factor = 1 / max(moments.n, 1) + mean @ inverse_scatter @ mean
    aliased = np.ones(len(train.mean), dtype=bool)
    coefficients, std_errors = np.full((2, len(train.mean)), np.nan)
    aliased[term_indices] = False
    coefficients[term_indices] = np.append(model.coefficients, model.intercept)
    std_errors[term_indices] = np.sqrt(
        dispersion * np.append(np.diag(inverse_scatter), intercept_factor)
    )
    return GaussianFit(aliased, coefficients, std_errors, dispersion)


def unexplained_variance_ratios(feature_moments: Moments) -> np.ndarray:
    """Return the fraction of each feature's variance unexplained by the others; NaN if constant.

    Each feature is regressed on the others separately, so a linear dependency that holds only up
    to decimal rounding does not affect unrelated features.
    """
    correlation = feature_moments.correlation
    non_constant = np.flatnonzero(feature_moments.scale > 0)
    ratios = np.full(len(correlation), np.nan)
    for index in non_constant:
        predictors = non_constant[non_constant != index]
        cross_corr = correlation[predictors, index]
        fit = np.linalg.lstsq(
            correlation[np.ix_(predictors, predictors)], cross_corr, _RANK_TOLERANCE
        )
        ratios[index] = np.clip(1 - cross_corr @ fit[0], 0, 1)
    return ratios
