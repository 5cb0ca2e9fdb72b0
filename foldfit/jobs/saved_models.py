"""Save the fitted model for every variant and seed as a ``PipelineModel``."""

import math
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from foldfit.jobs.holdout import summarize_folds
from foldfit.operators.prepare import Examples
from foldfit.operators.validation import ERRORS_SCHEMA
from foldfit.plans.recipes import VARIANTS, Recipe
from foldfit.plans.splits import SEEDS, holdouts
from foldfit.session import run_in_threads
from foldfit.sources.folders import require_paths_absent
from foldfit.sources.pipeline_models import from_pipeline_model, to_pipeline_model
from foldfit.sources.tables import create_small_dataframe

_SCHEMA = f"variant string, seed int, intercept double, coefficients array<double>, {ERRORS_SCHEMA}"


def save_variant_models(
    examples: Examples,
    output_folder: str,
    recipes: Mapping[str, Recipe] = VARIANTS,
    seeds: Iterable[int] = SEEDS,
) -> DataFrame:
    """Fit all models from one scan, and save each to ``<variant>/seed-<seed>`` in a new folder.

    Any Spark application can load one with ``PipelineModel.load`` and apply it to raw features.
    Each model is reloaded to check its train and test RMSE; the result describes the loaded models.
    """
    spark = examples.rows.sparkSession
    require_paths_absent(spark, output_folder)
    folds = summarize_folds(examples, holdouts(seeds))

    def save_and_reload(variant: str, seed: int) -> tuple:
        path, (train, test) = f"{output_folder}/{variant}/seed-{seed}", folds[seed]
        model = recipes[variant].fit(examples.features, train)
        to_pipeline_model(model, train).save(path)
        loaded = from_pipeline_model(PipelineModel.load(path))
        expected_rmse = model.linear.rmse(train), model.linear.rmse(test)
        loaded_rmse = loaded.linear.rmse(train), loaded.linear.rmse(test)
        if not all(
            math.isclose(*pair, abs_tol=1e-9)
            for pair in zip(expected_rmse, loaded_rmse)
        ):
            raise OSError(
                f"the model in {path} has errors {loaded_rmse}, but was saved with {expected_rmse}"
            )
        return (
            variant,
            seed,
            loaded.intercept,
            loaded.coefficients,
            train.n,
            test.n,
            *loaded_rmse,
        )

    tasks = [
        partial(save_and_reload, variant, seed) for variant in recipes for seed in folds
    ]
    return create_small_dataframe(spark, run_in_threads(spark, tasks), _SCHEMA)
