"""PCA and least-squares regression, computed from moments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from foldfit.solvers.moments import Moments, inverse_or_zero

# Thresholds as fractions of total variance. Below the first, a component is floating-point noise
# from exactly collinear features. Below the second, it is reported and treated as zero-variance.
COLLINEAR_VARIANCE_RATIO = 1e-13
EMPTY_COMPONENT_VARIANCE_RATIO = 1e-10

# Loadings whose magnitudes are within this tolerance are treated as tied.
_LOADING_TIE_TOLERANCE = 1e-12

_ROUNDING_TOLERANCE = 4 * np.finfo(float).eps


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and coefficients on the original feature scale."""

    coefficients: np.ndarray
    intercept: float

    @classmethod
    def from_effects(cls, train: Moments, effects: np.ndarray) -> LinearModel:
        """Build a model from standardized coefficients that passes through the training means."""
        coefficients = effects * (train.scale[:-1] if train.n else np.nan)
        return cls(coefficients, float(train.mean[-1] - train.mean[:-1] @ coefficients))

    @classmethod
    def constant(cls, train: Moments) -> LinearModel:
        """Build an intercept-only model that predicts the mean training label."""
        return cls.from_effects(train, np.zeros(len(train.mean) - 1))

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared errors over the rows summarized by ``moments``."""
        weights = np.append(self.coefficients, -1.0)
        bias = moments.mean @ weights + self.intercept
        centered_sse = weights @ moments.scatter @ weights
        # In an exact fit the terms cancel, but leftover rounding error would give an RMSE of 1e-7.
        noise_floor = (
            _ROUNDING_TOLERANCE
            * (np.abs(weights) @ np.sqrt(np.diag(moments.scatter))) ** 2
        )
        return float(
            (0.0 if centered_sse <= noise_floor else centered_sse) + moments.n * bias**2
        )

    def rmse(self, moments: Moments) -> float:
        return (
            math.sqrt(self.squared_error(moments) / moments.n)
            if moments.n
            else math.nan
        )


@dataclass(frozen=True)
class Components:
    """Principal components of standardized features, sorted by descending variance.

    Each column of ``loadings`` has unit length, and its largest-magnitude entry is positive.
    """

    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def of(cls, feature_moments: Moments) -> Components:
        variances, loadings = np.linalg.eigh(feature_moments.correlation)
        magnitudes = np.abs(loadings)
        max_indices = (
            magnitudes >= magnitudes.max(axis=0) - _LOADING_TIE_TOLERANCE
        ).argmax(axis=0)
        loadings = loadings * np.sign(loadings[max_indices, np.arange(len(variances))])
        return cls(np.maximum(variances[::-1], 0.0), loadings[:, ::-1])

    def variances_above(self, min_ratio: float) -> np.ndarray:
        """Return the variances, with those below ``min_ratio`` of the total set to 0."""
        return np.where(
            self.variances >= min_ratio * self.variances.sum(), self.variances, 0.0
        )

    def regress(
        self, train: Moments, min_ratio: float = EMPTY_COMPONENT_VARIANCE_RATIO
    ) -> np.ndarray:
        """Return the least-squares coefficient of each component's scores.

        Scores are uncorrelated, so the first k coefficients are the fit on the first k components.
        """
        inverse_variances = inverse_or_zero(self.variances_above(min_ratio))
        return (train.label_covariance @ self.loadings) * inverse_variances


def least_squares_effects(train: Moments) -> np.ndarray:
    """Return the least-squares coefficients of the standardized features.

    Collinear features allow many solutions. This returns the unique minimum-norm solution, in
    which a constant feature has a coefficient of 0.
    """
    if len(train.mean) == 1:
        return np.zeros(0)
    components = Components.of(train.without_label())
    effects = components.loadings @ components.regress(train, COLLINEAR_VARIANCE_RATIO)
    return np.where(train.scale[:-1] > 0, effects, 0.0)


def least_squares(train: Moments) -> LinearModel:
    return LinearModel.from_effects(train, least_squares_effects(train))


def holdout_errors(train: Moments, test: Moments) -> tuple[float, float]:
    """Fit least squares on the training set and return the training and test RMSE."""
    model = least_squares(train)
    return model.rmse(train), model.rmse(test)


def whitening_matrix(feature_moments: Moments) -> np.ndarray:
    """Return the matrix that maps centered features to uncorrelated, unit-variance scores.

    It has one column per linearly independent direction of the features.
    """
    components = Components.of(feature_moments)
    variances = components.variances_above(COLLINEAR_VARIANCE_RATIO)
    has_variance = variances > 0
    return (
        feature_moments.scale[:, None]
        * components.loadings[:, has_variance]
        / np.sqrt(variances[has_variance])
    )


def predict_each(models: Sequence[LinearModel], batch: np.ndarray) -> np.ndarray:
    """Return predictions as a matrix of shape (n_rows, n_models)."""
    coefficients = np.column_stack([model.coefficients for model in models])
    return batch @ coefficients + [model.intercept for model in models]
