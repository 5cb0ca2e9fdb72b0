"""Feature preprocessing recipes for the linear model: raw features, standardization or PCA."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from foldfit.solvers.linear import (
    Components,
    LinearModel,
    least_squares,
    least_squares_effects,
)
from foldfit.solvers.moments import Moments, inverse_or_zero

INTERCEPT = "intercept"


@dataclass(frozen=True)
class FittedModel:
    """The fitted stages of a recipe. Stages that the recipe does not use are ``None``.

    The coefficients apply to the output of the last preprocessing stage.
    """

    features: tuple[str, ...]
    coefficients: np.ndarray
    intercept: float
    means: np.ndarray | None = None
    stddevs: np.ndarray | None = None
    loadings: np.ndarray | None = None

    def by_term(self) -> dict[str, float]:
        """Return the coefficients keyed by feature or component name, followed by the intercept."""
        component_names = (f"pc{index + 1}" for index in range(len(self.coefficients)))
        terms = self.features if self.loadings is None else component_names
        return {
            **dict(zip(terms, self.coefficients.tolist())),
            INTERCEPT: self.intercept,
        }

    @property
    def linear(self) -> LinearModel:
        """All stages combined into a single linear model over the raw features."""
        if self.means is None:
            return LinearModel(self.coefficients, self.intercept)
        standardized_coefs = (
            self.coefficients
            if self.loadings is None
            else self.loadings @ self.coefficients
        )
        coefficients = standardized_coefs * inverse_or_zero(self.stddevs)
        return LinearModel(
            coefficients, float(self.intercept - self.means @ coefficients)
        )


@dataclass(frozen=True)
class Recipe:
    """Preprocessing options. Setting ``components`` standardizes regardless of ``standardize``."""

    standardize: bool = False
    components: int | None = None

    def fit(self, features: Sequence[str], train: Moments) -> FittedModel:
        features = tuple(features)
        if self.components is None and not self.standardize:
            model = least_squares(train)
            return FittedModel(features, model.coefficients, model.intercept)

        label_mean = float(train.mean[-1])
        means = train.mean[:-1]
        stddevs = train.stddev[:-1]
        if self.components is None:
            return FittedModel(
                features, least_squares_effects(train), label_mean, means, stddevs
            )

        if not 1 <= self.components <= len(features):
            raise ValueError(
                f"{len(features)} features cannot give {self.components} components"
            )
        pca = Components.of(train.without_label())
        coefficients = pca.regress(train)[: self.components]
        loadings = pca.loadings[:, : self.components]
        return FittedModel(features, coefficients, label_mean, means, stddevs, loadings)


COMPONENTS = 3

PLAIN = Recipe()
SCALED = Recipe(standardize=True)
PCA = Recipe(standardize=True, components=COMPONENTS)

VARIANTS = {"plain": PLAIN, "scaled": SCALED, "pca": PCA}


def get_recipe(variant: str) -> Recipe:
    if variant not in VARIANTS:
        raise ValueError(
            f"unknown variant {variant!r}; choose from {', '.join(VARIANTS)}"
        )
    return VARIANTS[variant]
