"""Property-based solver tests on random data with collinear, constant and badly scaled columns."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldfit.plans.recipes import PLAIN, SCALED, Recipe
from foldfit.solvers.elastic_net import elastic_net_effects
from foldfit.solvers.iterative import damped_least_squares
from foldfit.solvers.linear import Components, least_squares, least_squares_effects
from foldfit.solvers.moments import Moments
from tests import brute_force

NUM_FEATURES = 8
FEATURE_NAMES = [f"x{i}" for i in range(NUM_FEATURES)]

settings.register_profile("repeatable", derandomize=True, deadline=None)
settings.load_profile("repeatable")


@st.composite
def designs(draw):
    """Generate a matrix with ``NUM_FEATURES`` feature columns followed by a label column."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    n_rows = draw(st.integers(20, 200))
    base = rng.normal(size=(n_rows, NUM_FEATURES - 3))
    features = np.column_stack(
        [base, base[:, 0] + base[:, 1], 2 * base[:, 2], np.full(n_rows, 0.1)]
    )
    label = base @ rng.normal(size=NUM_FEATURES - 3) + rng.normal(size=n_rows)
    return np.column_stack(
        [features * 10.0 ** rng.integers(-4, 7, NUM_FEATURES), label]
    )


@given(designs(), st.integers(1, 20), st.randoms())
def test_merging_moments_is_order_independent(rows, n_partitions, rng):
    partials = [
        Moments.empty(NUM_FEATURES + 1),
        *map(Moments.of, np.array_split(rows, n_partitions)),
    ]
    rng.shuffle(partials)
    merged = sum(partials[1:], partials[0])
    expected = Moments.of(rows)
    assert merged.n == len(rows) and merged.mean == pytest.approx(rows.mean(axis=0))
    assert merged.stddev == pytest.approx(expected.stddev, rel=1e-12, abs=0)
    assert merged.correlation == pytest.approx(expected.correlation)


@pytest.mark.parametrize("value", [np.nan, np.inf])
def test_moments_reject_non_finite_values(value):
    with pytest.raises(ValueError, match="NaN or infinite"):
        Moments.of(np.array([[1.0, value]]))


@given(designs())
def test_least_squares_returns_scale_invariant_minimum_norm_solution(rows):
    expected = brute_force.fit(
        brute_force.Sample(None, rows[:, :-1], rows[:, -1])
    ).effects
    rescaled = rows * [*np.geomspace(1e-3, 1e3, NUM_FEATURES), 1]
    assert least_squares_effects(Moments.of(rescaled)) == pytest.approx(
        expected, abs=1e-9
    )


@given(designs())
def test_more_components_never_increase_rmse_and_full_pca_matches_ols(rows):
    train = Moments.of(rows)
    recipes = [*(Recipe(components=i + 1) for i in range(NUM_FEATURES)), SCALED, PLAIN]
    errors = [recipe.fit(FEATURE_NAMES, train).linear.rmse(train) for recipe in recipes]
    assert np.diff(errors).max() < 1e-10
    assert errors[-3:] == pytest.approx([errors[-1]] * 3)


@given(designs())
def test_components_are_orthonormal_and_explain_all_variance(rows):
    components = Components.of(Moments.of(rows).without_label())
    assert components.loadings.T @ components.loadings == pytest.approx(
        np.eye(NUM_FEATURES)
    )
    assert components.variances.sum() == pytest.approx(NUM_FEATURES - 1)


@given(designs(), st.floats(1e-4, 3), st.floats(0, 0.99))
def test_elastic_net_satisfies_kkt_conditions(rows, penalty, l1_ratio):
    effects = elastic_net_effects(Moments.of(rows), penalty, l1_ratio)
    scaled = brute_force.Scaler(rows[:, :-1])(rows[:, :-1])
    label = rows[:, -1]
    residuals = label - label.mean() - scaled @ effects
    neg_gradient = residuals @ scaled / len(rows) - penalty * (1 - l1_ratio) * effects
    active = effects != 0
    assert neg_gradient[active] == pytest.approx(
        penalty * l1_ratio * np.sign(effects[active]), abs=1e-9
    )
    assert (np.abs(neg_gradient[~active]) <= penalty * l1_ratio + 1e-9).all()


@given(designs())
def test_damped_least_squares_converges_monotonically_to_minimum(rows):
    train = Moments.of(rows)
    models, converged = damped_least_squares(train, max_iterations=20)
    errors = [model.rmse(train) for model in models]
    assert converged and np.diff(errors).max() < 1e-12
    assert errors[-1] == pytest.approx(least_squares(train).rmse(train))
