"""Test feature, component, label and penalty selection against a brute-force reference."""

import logging

import numpy as np

from foldfit.columns import FEATURES, MEASURES
from foldfit.queries import selection
from tests import brute_force
from tests.brute_force import Sample, holdout_errors, rms


def test_pca_k_sweep(tables):
    expected = []
    for seed, train, test, model in tables.holdouts:
        variances, loadings = brute_force.principal_components(model.scaler(train.x))
        loadings = loadings[:, variances >= 1e-10 * variances.sum()]
        scores = [
            Sample(fold.rows, model.scaler(fold.x) @ loadings, fold.y)
            for fold in (train, test)
        ]
        for k in range(1, 56):
            top_k = range(min(k, loadings.shape[1]))
            expected.append(
                (seed, k, *holdout_errors(*(fold.columns(top_k) for fold in scores)))
            )
    tables.check(selection.pca_k_sweep, expected)


def test_drop_list_comparison(tables):
    candidates = [*MEASURES, "shares"]
    sample = brute_force.usable(tables.pandas("articles"), candidates)
    expected = []
    for drop_unused in (False, True):
        for leak_label in (False, True):
            feature_names = (
                list(FEATURES if drop_unused else MEASURES) + ["shares"] * leak_label
            )
            subset = sample.columns(map(candidates.index, feature_names))
            expected += [
                (drop_unused, leak_label, seed, *holdout_errors(*subset.split(seed)))
                for seed in range(10)
            ]
    tables.check(selection.drop_list_comparison, expected)


def test_feature_ablation(tables):
    expected = []
    for dropped in ("none", *FEATURES):
        indices = [i for i, name in enumerate(FEATURES) if name != dropped]
        seed_errors = [
            holdout_errors(train.columns(indices), test.columns(indices))
            for _, train, test, _ in tables.holdouts
        ]
        expected.append((dropped, *np.mean(seed_errors, axis=0)))
    tables.check(selection.feature_ablation, expected)


def test_forward_selection(tables):
    _, train, test, _ = tables.holdouts[0]
    selected, expected = [], []
    for step in range(1, 11):
        errors = {
            i: holdout_errors(
                train.columns([*selected, i]), test.columns([*selected, i])
            )
            for i in range(55)
            if i not in selected
        }
        min_train_rmse = min(errors.values())[0]
        selected.append(
            min(i for i in errors if errors[i][0] <= min_train_rmse * (1 + 1e-10))
        )
        expected.append((step, FEATURES[selected[-1]], *errors[selected[-1]]))
    tables.check(selection.forward_selection, expected)


def test_raw_versus_log_label(tables):
    expected = []
    for seed, train, test, log_model in tables.holdouts:
        raw_model = brute_force.fit(
            Sample(train.rows, train.x, train.rows.shares.to_numpy(float))
        )
        forecasts = {
            "raw": raw_model.predict(test.x),
            "log": np.exp(log_model.predict(test.x)),
        }
        for label_scale, forecast in forecasts.items():
            errors = forecast - test.rows.shares.to_numpy(float)
            expected.append((seed, label_scale, rms(errors), np.abs(errors).mean()))
    tables.check(selection.raw_versus_log_label, expected)


def test_elastic_net_tuning_reports_errors_and_logs_best_penalty(tables, caplog):
    expected = []
    for step, penalty in enumerate((0.3, 0.1, 0.03, 0.01, 0.003, 0.001), 1):
        seed_errors = []
        for _, train, test, _ in tables.holdouts:
            model = brute_force.fit_elastic_net(train, penalty)
            seed_errors.append((model.rmse(train), model.rmse(test)))
        expected.append(
            (
                step,
                penalty,
                *np.mean(seed_errors, axis=0),
                np.max(seed_errors, axis=0)[1],
            )
        )
    with caplog.at_level(logging.INFO, "foldfit"):
        tables.check(selection.elastic_net_tuning, expected)
    assert (
        f"best penalty: {min(expected, key=lambda row: row[3])[1]}" in caplog.messages
    )
