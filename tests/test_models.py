"""Tests for PCA and fitted models against brute-force reference implementations."""

import json

import numpy as np
import pytest

from foldfit.columns import FEATURES
from foldfit.operators.gamma import fit_gamma
from foldfit.operators.prepare import build_log_examples
from foldfit.operators.regression import fit_iteratively
from foldfit.queries import features, models
from foldfit.solvers.inference import unexplained_variance_ratios
from foldfit.solvers.moments import Moments
from tests import brute_force
from tests.brute_force import Sample, Scaler, principal_components
from tests.compare import new_work_folders


def test_pca_loadings(tables):
    _, train, _, model = tables.holdouts[0]
    loadings = principal_components(model.scaler(train.x))[1]
    expected = [
        (k + 1, *pair) for k in range(3) for pair in zip(FEATURES, loadings[:, k])
    ]
    tables.check(features.pca_loadings, expected)


def test_pca_scores(tables):
    _, train, test, model = tables.holdouts[0]
    loadings = principal_components(model.scaler(train.x))[1][:, :3]
    expected = [
        (article_id, fold is train, *scores)
        for fold in (train, test)
        for article_id, scores in zip(
            fold.rows.article_id, model.scaler(fold.x) @ loadings
        )
    ]
    tables.check(features.pca_scores, expected)


def test_pca_explained_variance(tables):
    expected = []
    for seed, train, _, model in tables.holdouts:
        variances = principal_components(model.scaler(train.x))[0]
        ratios = np.where(
            variances < 1e-10 * variances.sum(), 0, variances / variances.sum()
        )
        expected += zip([seed] * 55, range(1, 56), ratios, ratios.cumsum())
    tables.check(features.pca_explained_variance, expected, absolute=0)


def test_least_squares_coefficients(tables):
    expected = [
        (seed, *term)
        for seed, _, _, model in tables.holdouts
        for term in model.terms().items()
    ]
    tables.check(models.ols_coefficients, expected, absolute=0)


def test_coefficient_stability(tables):
    standardized_coefs = [
        np.where(np.isfinite(model.scaler.stddev), model.effects, 0)
        for *_, model in tables.holdouts
    ]
    expected = [
        (
            name,
            coefs.mean(),
            coefs.std(ddof=1),
            coefs.min(),
            coefs.max(),
            (coefs > 0).sum(),
        )
        for name, coefs in zip(FEATURES, np.transpose(standardized_coefs))
    ]
    tables.check(models.coefficient_stability, expected)


def _compute_unexplained_variance_ratio(sample, target_index, predictor_indices):
    target = sample.x[:, target_index]
    if not predictor_indices:
        return 1.0
    auxiliary_sample = Sample(sample.rows, sample.x[:, predictor_indices], target)
    return brute_force.fit(auxiliary_sample).rmse(auxiliary_sample) ** 2 / target.var()


def test_collinearity(tables):
    expected = []
    for i, name in enumerate(FEATURES):
        if np.ptp(tables.usable.x[:, i]) == 0:
            expected.append((name, None, True, None))
            continue
        unexplained_ratio = _compute_unexplained_variance_ratio(
            tables.usable, i, [j for j in range(55) if j != i]
        )
        expected.append(
            (
                name,
                1 - unexplained_ratio,
                unexplained_ratio < 1e-9,
                None if unexplained_ratio < 1e-9 else 1 / unexplained_ratio,
            )
        )
    tables.check(models.collinearity_report, expected)


@pytest.mark.parametrize(
    "decimals, stored_as, n_redundant",
    # At five decimals, rounding error alone puts the topics' unexplained variance above the
    # redundancy threshold.
    [(5, "float64", 8), (6, "float64", 13), (8, "float64", 13), (15, "float32", 13)],
)
def test_topic_rounding_does_not_make_other_features_redundant(
    typical, decimals, stored_as, n_redundant
):
    x = typical.usable.x.copy()
    topic_indices = [FEATURES.index(f"topic_{i}") for i in range(5)]
    weights = np.random.default_rng(0).dirichlet(np.ones(5), len(x))
    x[:, topic_indices] = weights.round(decimals).astype(stored_as)
    sample = Sample(typical.usable.rows, x, typical.usable.y)
    expected = [
        _compute_unexplained_variance_ratio(sample, i, [*range(i), *range(i + 1, 55)])
        for i in range(55)
    ]
    ratios = unexplained_variance_ratios(Moments.of(x))
    assert ratios == pytest.approx(expected, abs=2e-3)
    assert list(ratios < 1e-9) == [ratio < 1e-9 for ratio in expected]
    assert sum(ratios < 1e-9) == n_redundant


@pytest.mark.parametrize(
    "query, topics",
    [
        (models.gamma_glm_coefficients, {"iterations", "converged"}),
        (models.iterative_fit_history, {"hit_iteration_limit", "model"}),
    ],
)
def test_iterative_fits_report_convergence_status(spark, typical, query, topics):
    with new_work_folders(spark) as folders:
        typical.run(query)
    report = json.loads((folders[0] / "report.json").read_text())
    assert set(report) == topics
    assert report.get("converged", True) and len(report.get("model", range(56))) == 56


@pytest.mark.parametrize(
    "query", [features.model_table_prepare, features.assemble_features]
)
def test_prepared_tables_report_schema_and_skipped_rows(spark, odd, query):
    with new_work_folders(spark) as folders:
        prepared_df = query(spark, odd.folder)
    assert json.loads((folders[0] / "report.json").read_text()) == {
        "schema": dict(prepared_df.dtypes),
        "rows_written": len(odd.usable),
        "rows_skipped": len(odd.dicts("articles")) - len(odd.usable),
    }


def test_gaussian_glm_summary(tables):
    train = tables.holdouts[0][1]
    independent_indices = []
    for i in range(55):
        if (
            np.ptp(train.x[:, i]) > 0
            and _compute_unexplained_variance_ratio(train, i, independent_indices)
            > 1e-9
        ):
            independent_indices.append(i)
    design = np.column_stack([train.x[:, independent_indices], np.ones(len(train))])
    norms = np.linalg.norm(design, axis=0)
    pseudoinverse = np.linalg.pinv(design / norms) / norms[:, None]
    estimates = pseudoinverse @ train.y
    dispersion = np.sum((train.y - design @ estimates) ** 2) / (
        len(train) - len(estimates)
    )
    std_errors = np.sqrt(dispersion * (pseudoinverse**2).sum(axis=1))
    names = [*(FEATURES[i] for i in independent_indices), "intercept"]
    expected = [
        (name, False, coef, se, coef / se, dispersion)
        for name, coef, se in zip(names, estimates, std_errors)
    ]
    expected += [
        (name, True, None, None, None, dispersion)
        for name in set(FEATURES) - set(names)
    ]
    tables.check(models.gaussian_glm_summary, expected)


def test_influential_articles(tables):
    sample = tables.usable
    residuals = brute_force.fit(sample).residuals(sample)
    leverages, rank = brute_force.leverages(sample)
    variance = (residuals**2).sum() / (len(sample) - rank)
    influence_by_article = {
        article_id: (article_id, e, h, e**2 * h / (rank * variance * (1 - h) ** 2))
        for article_id, e, h in zip(sample.rows.article_id, residuals, leverages)
        if h <= 1 - 1e-9
    }
    expected = sorted(influence_by_article.values(), key=lambda row: (-row[3], row[0]))[
        :100
    ]
    tables.check(models.influential_articles, expected)


def test_elastic_net_converges_to_sparse_optimum(tables):
    model = brute_force.fit_elastic_net(tables.holdouts[0][1], 0.01)
    assert (model.effects == 0).any()
    expected = [*zip(FEATURES, model.effects), ("intercept", model.level)]
    tables.check(models.elastic_net_coefficients, expected, absolute=0)


def test_gamma_glm_finds_minimum_norm_stationary_point(tables):
    sample = tables.usable
    result = {
        term: values for term, *values in tables.run(models.gamma_glm_coefficients)
    }
    coefficients = np.array([result[name][0] for name in FEATURES])
    intercept, deviance = result["intercept"]
    ratio = np.exp(sample.y - sample.x @ coefficients - intercept)
    z = Scaler(sample.x)(sample.x)
    standardized_coefs = coefficients * sample.x.std(axis=0, ddof=1)

    assert len(result) == 56
    assert ratio.mean() == pytest.approx(1, abs=1e-10)
    assert (ratio - 1) @ z / len(z) == pytest.approx(0, abs=1e-10)
    assert deviance == pytest.approx(
        np.mean(2 * (ratio - 1 - np.log(ratio))), rel=1e-10
    )
    assert np.linalg.pinv(z, rcond=1e-9) @ (z @ standardized_coefs) == pytest.approx(
        standardized_coefs, abs=1e-10
    )
    assert not coefficients[np.ptp(sample.x, axis=0) == 0].any()


def test_gamma_glm_reports_non_convergence_at_max_iterations(odd):
    fit_result = fit_gamma(build_log_examples(odd.frame("articles")), max_iterations=2)
    assert (fit_result.iterations, fit_result.converged) == (2, False)


def test_iterative_fit_converges_monotonically_to_optimum(tables):
    _, train, _, model = tables.holdouts[0]
    iterations, train_rmses, optimal_rmses = zip(
        *sorted(tables.run(models.iterative_fit_history))
    )
    assert iterations == tuple(range(len(iterations))) and iterations[-1] <= 20
    assert optimal_rmses == pytest.approx([model.rmse(train)] * len(optimal_rmses))
    assert train_rmses[0] == pytest.approx(train.y.std())
    assert np.diff(train_rmses).max() < 1e-12
    assert train_rmses[-1] == pytest.approx(optimal_rmses[0], rel=1e-9)


@pytest.mark.parametrize("limit, hit", [(1, True), (20, False)])
def test_iterative_fit_reports_whether_iteration_limit_was_hit(odd, limit, hit):
    fit_result = fit_iteratively(build_log_examples(odd.frame("articles")), limit)
    predictions = (
        odd.usable.x @ fit_result.model.coefficients + fit_result.model.intercept
    )
    assert fit_result.hit_limit is hit
    assert fit_result.history.tail(1)[0].train_rmse == pytest.approx(
        brute_force.rms(predictions - odd.usable.y)
    )
