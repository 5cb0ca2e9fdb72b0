"""Fit linear models and report their coefficients. Each operator scans the examples once."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, when

from foldfit.functions.aggregates import stddev
from foldfit.operators.prepare import Examples
from foldfit.operators.summaries import (
    compute_fold_moments,
    compute_moments,
    solve_each,
    collect_total_moments,
)
from foldfit.plans.recipes import INTERCEPT, PLAIN, SCALED, FittedModel, Recipe
from foldfit.plans.splits import Splits
from foldfit.solvers.elastic_net import elastic_net_effects
from foldfit.solvers.inference import (
    REDUNDANT_VARIANCE_RATIO,
    fit_gaussian,
    unexplained_variance_ratios,
)
from foldfit.solvers.iterative import damped_least_squares
from foldfit.solvers.linear import least_squares
from foldfit.solvers.moments import Moments
from foldfit.sources.tables import create_small_dataframe

MAX_ITERATIONS = 20
ELASTIC_NET_MIXING = 0.8


def collect_training_moments(examples: Examples) -> Moments:
    """Collect the feature and label moments. Raise ``ValueError`` if there are no rows."""
    moments = collect_total_moments(examples.rows, examples.columns)
    if not moments.n:
        raise ValueError("there are no usable rows to fit a model on")
    return moments


def fit(examples: Examples, recipe: Recipe = PLAIN) -> FittedModel:
    """Fit one model on all the given rows."""
    return recipe.fit(examples.features, collect_training_moments(examples))


def coefficients(
    examples: Examples, splits: Splits, recipe: Recipe = PLAIN
) -> DataFrame:
    """Return the ``coefficient`` of each ``term`` per split, including the intercept."""
    features = examples.features

    def fit_coefficients(train, test):
        return recipe.fit(features, train).by_term().items()

    fold_moments_df = compute_fold_moments(examples.rows, examples.columns, splits)
    return solve_each(
        fold_moments_df, fit_coefficients, "term string, coefficient double"
    )


def coefficient_stability(examples: Examples, splits: Splits) -> DataFrame:
    """Summarize how each feature's effect (standardized coefficient) varies across splits."""
    effect = col("coefficient")
    return (
        coefficients(examples, splits, SCALED)
        .where(col("term") != INTERCEPT)
        .groupBy(col("term").alias("feature"))
        .agg(
            avg(effect).alias("mean_effect"),
            stddev(effect).alias("stddev_effect"),
            F.min(effect).alias("min_effect"),
            F.max(effect).alias("max_effect"),
            count_if(effect > 0).cast("int").alias("n_positive"),
        )
    )


def compute_collinearity(examples: Examples) -> DataFrame:
    """Compute each feature's R-squared against the others and its variance inflation factor."""
    features = examples.features
    variance_ratios_df = solve_each(
        compute_moments(examples.rows, features),
        lambda moments: zip(features, unexplained_variance_ratios(moments)),
        "feature string, unexplained double",
    )
    unexplained = col("unexplained")
    is_redundant = unexplained.isNull() | (unexplained < REDUNDANT_VARIANCE_RATIO)
    return variance_ratios_df.select(
        "feature",
        (1 - unexplained).alias("r_squared"),
        is_redundant.alias("is_redundant"),
        when(~is_redundant, 1 / unexplained).alias("vif"),
    )


def fit_gaussian_glm(examples: Examples) -> DataFrame:
    """Fit a Gaussian GLM with identity link and return its coefficient table.

    A feature that is linearly dependent on earlier ones is marked ``aliased`` and excluded from the
    fit, because standard errors are defined only for linearly independent features.
    """
    terms = (*examples.features, INTERCEPT)

    def fit_coefficients(moments):
        model = fit_gaussian(moments)
        for row in zip(
            terms, model.aliased.tolist(), model.coefficients, model.std_errors
        ):
            yield (*row, row[2] / row[3] if row[3] else math.nan, model.dispersion)

    schema = (
        "term string, aliased boolean, coefficient double, std_error double, t_value double, "
        "dispersion double"
    )
    return solve_each(
        compute_moments(examples.rows, examples.columns), fit_coefficients, schema
    )


def fit_elastic_net(
    examples: Examples, penalty: float, l1_ratio: float = ELASTIC_NET_MIXING
) -> DataFrame:
    """Fit an elastic net and return the ``coefficient`` of each standardized ``term``.

    Features eliminated by the penalty have a coefficient of exactly 0.
    """
    features = examples.features

    def fit_coefficients(moments):
        yield from zip(features, elastic_net_effects(moments, penalty, l1_ratio))
        yield INTERCEPT, moments.mean[-1]

    moments_df = compute_moments(examples.rows, examples.columns)
    return solve_each(moments_df, fit_coefficients, "term string, coefficient double")


@dataclass(frozen=True)
class IterativeFit:
    """The result of an iterative fit.

    ``history`` holds the ``train_rmse`` after each ``iteration``, along with the ``optimal_rmse``.
    """

    model: FittedModel
    hit_limit: bool
    history: DataFrame


def fit_iteratively(
    examples: Examples, max_iterations: int = MAX_ITERATIONS
) -> IterativeFit:
    """Fit by damped least squares, iterating on the moments without rescanning the rows."""
    moments = collect_training_moments(examples)
    models, converged = damped_least_squares(moments, max_iterations)
    optimal_rmse = least_squares(moments).rmse(moments)
    history_df = create_small_dataframe(
        examples.rows.sparkSession,
        (
            (iteration, model.rmse(moments), optimal_rmse)
            for iteration, model in enumerate(models)
        ),
        "iteration int, train_rmse double, optimal_rmse double",
    )
    final_model = FittedModel(
        examples.features, models[-1].coefficients, models[-1].intercept
    )
    return IterativeFit(final_model, not converged, history_df)
