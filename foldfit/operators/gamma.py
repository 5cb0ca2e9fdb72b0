"""Gamma GLM with a log link, which models the expected target rather than its expected log."""

from dataclasses import dataclass

import numpy as np

from foldfit.operators.blocks import sum_blocks
from foldfit.operators.prepare import Examples
from foldfit.operators.regression import collect_training_moments
from foldfit.plans.recipes import FittedModel
from foldfit.solvers.linear import least_squares, whitening_matrix

# Newton's method converges quadratically, so after an improvement this small the next is negligible.
_CONVERGENCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class GammaFit:
    """Result of a gamma GLM fit. ``model`` predicts the logarithm of the expected target."""

    model: FittedModel
    mean_deviance: float
    iterations: int
    converged: bool


def fit_gamma(training: Examples, max_iterations: int = 100) -> GammaFit:
    """Fit the model by Newton's method, with one scan per iteration.

    The examples' label must be the log target. The solver is initialized with least squares on that
    label and uses whitened features. It therefore converges in few iterations and, for collinear
    features, finds the solution whose standardized coefficients have minimum norm.
    """
    moments = collect_training_moments(training)
    means = moments.mean[:-1]
    basis = whitening_matrix(moments.without_label())
    n_params = basis.shape[1] + 1

    def evaluate_objective(weights):
        """Return half the mean deviance, its negative gradient and its Hessian."""

        def evaluate_block(block):
            design = np.column_stack(
                [(block[:, :-1] - means) @ basis, np.ones(len(block))]
            )
            log_ratio = block[:, -1] - design @ weights
            with np.errstate(over="ignore", invalid="ignore"):
                residual = np.expm1(log_ratio)
                hessian = (design.T * (residual + 1)) @ design
                return np.hstack(
                    [(residual - log_ratio).sum(), residual @ design, hessian.ravel()]
                )

        averages = (
            sum_blocks(training.rows, training.columns, evaluate_block) / moments.n
        )
        return (
            averages[0],
            averages[1 : n_params + 1],
            averages[n_params + 1 :].reshape(n_params, n_params),
        )

    # For log-normal noise, the mean exceeds the median by half the variance on the log scale.
    intercept = moments.mean[-1] + least_squares(moments).rmse(moments) ** 2 / 2
    weights = np.append(
        moments.scatter[-1, :-1] @ basis / max(moments.n - 1, 1), intercept
    )
    step = np.zeros(n_params)
    loss = np.inf
    iterations = 0
    converged = False
    while iterations < max_iterations and not converged:
        iterations += 1
        new_loss, neg_gradient, hessian = evaluate_objective(weights + step)
        if not new_loss <= loss + _CONVERGENCE_TOLERANCE:
            step = step / 2
            continue
        weights, loss = weights + step, new_loss
        step = np.linalg.solve(hessian, neg_gradient)
        converged = bool(neg_gradient @ step < _CONVERGENCE_TOLERANCE)
    if converged:
        weights = weights + step

    coefficients = basis @ weights[:-1]
    model = FittedModel(
        training.features, coefficients, float(weights[-1] - means @ coefficients)
    )
    return GammaFit(model, 2 * float(loss), iterations, converged)
