"""``pyspark.ml`` pipeline versions of the models, for callers that need a ``PipelineModel``.

A pipeline scans its input several times per fit, and with collinear features its solution depends
on where the optimizer stops. Prefer the other operators, which are faster and reproducible.
"""

import time
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, rand

from foldfit.functions.numeric import quoted
from foldfit.operators.prepare import Examples
from foldfit.operators.regression import ELASTIC_NET_MIXING, MAX_ITERATIONS
from foldfit.plans.recipes import PLAIN, Recipe
from foldfit.plans.splits import SEEDS, TRAIN_PERCENT
from foldfit.session import run_in_threads
from foldfit.sources.folders import require_paths_absent
from foldfit.sources.results import RESULT_SCHEMA
from foldfit.sources.tables import create_small_dataframe


def build_pipeline(
    features: Sequence[str],
    label: str,
    recipe: Recipe = PLAIN,
    penalty: float = 0.0,
    family: str | None = None,
) -> Pipeline:
    """Build the recipe's pipeline, ending in a linear regression, or a GLM if ``family`` is set."""
    stages = [VectorAssembler(inputCols=list(features), outputCol="assembled")]
    if recipe.standardize or recipe.components is not None:
        stages.append(
            StandardScaler(inputCol="assembled", outputCol="scaled", withMean=True)
        )
    if recipe.components is not None:
        stages.append(PCA(inputCol="scaled", outputCol="scores", k=recipe.components))
    params = {
        "featuresCol": stages[-1].getOutputCol(),
        "labelCol": label,
        "maxIter": MAX_ITERATIONS,
        "regParam": penalty,
    }
    if family is None:
        regressor = LinearRegression(elasticNetParam=ELASTIC_NET_MIXING, **params)
    else:
        regressor = GeneralizedLinearRegression(family=family, **params)
    return Pipeline(stages=[*stages, regressor])


def with_train_flags(df: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Add ``trains``, an array indicating for each seed whether the row is in the training fold."""
    # Spark adds the partition index to the seed, so shift the seeds to keep them from overlapping.
    train_flags = (rand(seed << 32) < TRAIN_PERCENT / 100 for seed in seeds)
    return df.withColumn("trains", array(*train_flags))


def random_split_errors(
    examples: Examples,
    recipe: Recipe = PLAIN,
    seeds: Iterable[int] = SEEDS,
    model_folder: str | None = None,
    parallelism: int = 5,
) -> DataFrame:
    """Run a random holdout per seed, ``parallelism`` at a time, and return the result table.

    The feature vectors and train flags are cached once and filtered for each fold. If
    ``model_folder`` is given, it must not exist yet, and each seed's full ``PipelineModel`` is
    saved under it as ``seed-<seed>``.
    """
    spark, seeds = examples.rows.sparkSession, tuple(seeds)
    if model_folder is not None:
        require_paths_absent(spark, model_folder)
    assembler, *estimators = build_pipeline(
        examples.features, examples.label, recipe
    ).getStages()
    assembled_df = assembler.transform(with_train_flags(examples.rows, seeds))
    vectors_df = assembled_df.select(
        quoted(examples.label), assembler.getOutputCol(), "trains"
    )
    evaluator = RegressionEvaluator(labelCol=examples.label)

    def run_holdout(seed):
        start_time = time.monotonic()
        is_train = col("trains")[seeds.index(seed)]
        model = Pipeline(stages=estimators).copy().fit(vectors_df.where(is_train))
        train_rmse = model.stages[-1].summary.rootMeanSquaredError
        test_rmse = evaluator.copy().evaluate(
            model.transform(vectors_df.where(~is_train))
        )
        time_ms = int(1000 * (time.monotonic() - start_time))
        if model_folder is not None:
            PipelineModel([assembler.copy(), *model.stages]).save(
                f"{model_folder}/seed-{seed}"
            )
        return train_rmse, test_rmse, time_ms, seed

    try:
        vectors_df.persist().count()
        results = run_in_threads(
            spark, (partial(run_holdout, seed) for seed in seeds), parallelism
        )
        return create_small_dataframe(spark, results, RESULT_SCHEMA)
    finally:
        vectors_df.unpersist()
