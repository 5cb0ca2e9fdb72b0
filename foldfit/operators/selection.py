"""Select features, component counts and penalties by holdout error.

The moments of any feature subset can be extracted from those of the full set, so each operator
evaluates all its candidates from a single scan.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, explode, lit

from foldfit.operators.prepare import Examples
from foldfit.operators.regression import ELASTIC_NET_MIXING
from foldfit.operators.summaries import compute_fold_moments, solve_each
from foldfit.plans.recipes import Recipe
from foldfit.plans.splits import Splits
from foldfit.solvers.elastic_net import elastic_net_effects
from foldfit.solvers.linear import Components, LinearModel, holdout_errors
from foldfit.solvers.moments import Moments

PENALTIES = (0.3, 0.1, 0.03, 0.01, 0.003, 0.001)

_ERRORS_SCHEMA = "train_rmse double, test_rmse double"
_ERROR_TIE_TOLERANCE = 1e-10


def _subset_errors(
    train: Moments, test: Moments, positions: Sequence[int]
) -> tuple[float, float]:
    positions_with_label = [*positions, -1]
    return holdout_errors(
        train.select(positions_with_label), test.select(positions_with_label)
    )


def _evaluate_candidates(
    examples: Examples, splits: Splits, evaluate_split, schema: str
) -> DataFrame:
    """Apply ``evaluate_split`` to each split's train and test moments.

    It must yield one row per candidate: the ``schema`` fields, then the train and test RMSE.
    """
    fold_moments_df = compute_fold_moments(examples.rows, examples.columns, splits)
    return solve_each(fold_moments_df, evaluate_split, f"{schema}, {_ERRORS_SCHEMA}")


def _mean_errors() -> list:
    return [avg(name).alias(f"mean_{name}") for name in ("train_rmse", "test_rmse")]


def sweep_components(examples: Examples, splits: Splits) -> DataFrame:
    """Compute errors per split and ``k`` for a model fitted on the top k principal components."""

    def evaluate_split(train, test):
        components = Components.of(train.without_label())
        cumulative_effects = np.cumsum(
            components.loadings * components.regress(train), axis=1
        )
        for k, effects in enumerate(cumulative_effects.T, 1):
            model = LinearModel.from_effects(train, effects)
            yield k, model.rmse(train), model.rmse(test)

    return _evaluate_candidates(examples, splits, evaluate_split, "k int")


def compare_feature_sets(
    examples: Examples,
    splits: Splits,
    feature_sets: Mapping[tuple, Sequence[str]],
    schema: str,
) -> DataFrame:
    """Compute errors per split and feature set. ``schema`` describes the ``feature_sets`` keys."""
    subsets = {
        key: list(map(examples.features.index, names))
        for key, names in feature_sets.items()
    }

    def evaluate_split(train, test):
        for key, positions in subsets.items():
            yield (*key, *_subset_errors(train, test, positions))

    return _evaluate_candidates(examples, splits, evaluate_split, schema)


def run_feature_ablation(examples: Examples, splits: Splits) -> DataFrame:
    """Compute mean errors across splits per ``dropped_feature``, where 'none' is the full model."""
    features = examples.features
    feature_sets = {
        (dropped,): [name for name in features if name != dropped]
        for dropped in ("none", *features)
    }
    errors_df = compare_feature_sets(
        examples, splits, feature_sets, "dropped_feature string"
    )
    return errors_df.groupBy("dropped_feature").agg(*_mean_errors())


def forward_selection(examples: Examples, splits: Splits, steps: int) -> DataFrame:
    """For each split and ``step``, add the ``feature`` that reduces the training error most.

    Ties, such as between collinear features, are broken by taking the first in feature order.
    """
    features = examples.features

    def evaluate_split(train, test):
        selected = []
        remaining = list(range(len(features)))
        while train.n and remaining and len(selected) < steps:
            errors = {i: _subset_errors(train, test, [*selected, i]) for i in remaining}
            min_rmse = min(train_rmse for train_rmse, _ in errors.values())
            best = next(
                i
                for i in remaining
                if errors[i][0] <= min_rmse * (1 + _ERROR_TIE_TOLERANCE)
            )
            selected.append(best)
            remaining.remove(best)
            yield (len(selected), features[best], *errors[best])

    return _evaluate_candidates(
        examples, splits, evaluate_split, "step int, feature string"
    )


def sweep_penalties(
    examples: Examples,
    splits: Splits,
    penalties: Sequence[float] = PENALTIES,
    l1_ratio: float = ELASTIC_NET_MIXING,
) -> DataFrame:
    """Compute mean errors and the maximum test error across splits per elastic net ``penalty``."""

    def evaluate_split(train, test):
        for step, penalty in enumerate(penalties, 1):
            model = LinearModel.from_effects(
                train, elastic_net_effects(train, penalty, l1_ratio)
            )
            yield step, penalty, model.rmse(train), model.rmse(test)

    return (
        _evaluate_candidates(
            examples, splits, evaluate_split, "step int, penalty double"
        )
        .groupBy("step", "penalty")
        .agg(*_mean_errors(), F.max("test_rmse").alias("max_test_rmse"))
    )


def evaluate_configs(
    examples: Examples, splits: Splits, configs_df: DataFrame
) -> DataFrame:
    """Compute errors per split for each valid config from ``run_configs.validate_configs``."""
    features = examples.features

    def evaluate_config(positions, standardize, components, train, test):
        train = train.select([*positions, -1])
        test = test.select([*positions, -1])
        model = Recipe(standardize, components).fit(
            [features[i] for i in positions], train
        )
        yield model.linear.rmse(train), model.linear.rmse(test)

    runs_df = configs_df.select(
        "config_id",
        "positions",
        "standardize",
        "components",
        explode(lit(list(splits.ids))).alias(splits.name),
    )
    # The fold moments have one row per split, so they are safe to broadcast.
    fold_moments_df = broadcast(
        compute_fold_moments(examples.rows, examples.columns, splits)
    )
    return solve_each(
        runs_df.join(fold_moments_df, splits.name),
        evaluate_config,
        _ERRORS_SCHEMA,
        ["config_id", splits.name],
    )
