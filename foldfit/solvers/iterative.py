"""Damped least squares, following Levenberg (1944) and Marquardt (1963)."""

import numpy as np

from foldfit.solvers.linear import LinearModel
from foldfit.solvers.moments import Moments

_MIN_DAMPING = 1e-9
_CONVERGENCE_TOLERANCE = 1e-14


def damped_least_squares(
    train: Moments, max_iterations: int
) -> tuple[list[LinearModel], bool]:
    """Return each iteration's model, starting from intercept-only, and whether the fit converged.

    Damping keeps every step solvable when features are collinear, and no step increases the error.
    It decays tenfold per iteration, so low-variance directions also converge within a few steps.
    """
    gram = train.correlation[:-1, :-1]
    rhs = train.label_covariance
    label_variance = train.scatter[-1, -1] / max(train.n - 1, 1)
    effects = np.zeros(len(rhs))
    models = []
    for iteration in range(max_iterations + 1):
        models.append(LinearModel.from_effects(train, effects))
        neg_gradient = rhs - gram @ effects
        damping = max(0.1**iteration, _MIN_DAMPING)
        step = np.linalg.solve(gram + damping * np.eye(len(rhs)), neg_gradient)
        if neg_gradient @ step <= _CONVERGENCE_TOLERANCE * label_variance:
            return models, True
        effects = effects + step
    return models, False
