"""Elastic net regression (Zou and Hastie, 2005), computed from moments."""

import numpy as np

from foldfit.solvers.moments import Moments

_OPTIMALITY_TOLERANCE = 1e-12
_MAX_ENTRIES_PER_FEATURE = 100


def elastic_net_effects(train: Moments, penalty: float, l1_ratio: float) -> np.ndarray:
    """Return the coefficients b of the standardized features that minimize

    ``mean(error**2) / 2 + penalty * (l1_ratio * sum|b| + (1 - l1_ratio) / 2 * sum(b**2))``.

    Uses an active-set method. Given the signs of the non-zero coefficients, the minimum solves a
    linear system, so features are added and removed until the signs are consistent. Unlike
    coordinate descent, this reaches the exact minimum regardless of collinearity.
    """
    if penalty <= 0 or not 0 <= l1_ratio < 1:
        raise ValueError(
            "a unique minimum needs a positive penalty and a mixing from 0 to below 1"
        )
    n_features = len(train.mean) - 1
    ddof_correction = (train.n - 1) / max(train.n, 1)
    gram = train.correlation[:-1, :-1] * ddof_correction + penalty * (
        1 - l1_ratio
    ) * np.eye(n_features)
    rhs = train.label_covariance * ddof_correction
    l1_penalty = penalty * l1_ratio

    effects = np.zeros(n_features)
    for _ in range(_MAX_ENTRIES_PER_FEATURE * n_features):
        neg_gradient = np.where(effects == 0, rhs - gram @ effects, 0.0)
        entering_index = np.abs(neg_gradient).argmax()
        if (
            abs(neg_gradient[entering_index])
            <= l1_penalty + _OPTIMALITY_TOLERANCE * np.abs(rhs).max()
        ):
            return effects
        signs = np.sign(effects)
        signs[entering_index] = np.sign(neg_gradient[entering_index])
        effects = _descend(gram, rhs - l1_penalty * signs, effects, signs)
    raise ArithmeticError("the elastic net did not settle on a set of features")


def _descend(
    gram: np.ndarray, rhs: np.ndarray, effects: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Minimize for the given signs, removing coefficients that reach 0 from the active set."""
    while True:
        active = np.flatnonzero(signs)
        candidate = np.zeros(len(signs))
        candidate[active] = np.linalg.solve(gram[np.ix_(active, active)], rhs[active])
        sign_changes = np.flatnonzero(candidate * signs < 0)
        if not len(sign_changes):
            return candidate
        step_sizes = effects[sign_changes] / (
            effects[sign_changes] - candidate[sign_changes]
        )
        effects = effects + step_sizes.min() * (candidate - effects)
        signs[sign_changes[step_sizes.argmin()]] = 0
