"""Model selection by holdout error: features, PCA components, label transform and penalty."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by

from foldfit.columns import FEATURES, MEASURES, SHARES
from foldfit.operators import selection
from foldfit.operators.errors import compare_label_transforms
from foldfit.plans.splits import holdouts
from foldfit.queries.inputs import read_examples
from foldfit.sources.folders import materialize

log = logging.getLogger(__name__)


def pca_k_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each seed's errors for every number of principal components."""
    return selection.sweep_components(read_examples(spark, sf_dir), holdouts())


def drop_list_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare errors with and without the four unused measures and target leakage from shares."""
    feature_sets = {
        (drops_measures, leaks_shares): (FEATURES if drops_measures else MEASURES)
        + ((SHARES,) if leaks_shares else ())
        for drops_measures in (False, True)
        for leaks_shares in (False, True)
    }
    # Add shares as a feature after the leakage check, since the goal is to measure that leakage.
    leaky_examples = replace(
        read_examples(spark, sf_dir, MEASURES), features=(*MEASURES, SHARES)
    )
    schema = "drops_measures boolean, leaks_shares boolean"
    errors_df = selection.compare_feature_sets(
        leaky_examples, holdouts(), feature_sets, schema
    )
    return errors_df.select(
        "drops_measures", "leaks_shares", "seed", "train_rmse", "test_rmse"
    )


def feature_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop each feature in turn and average errors over ten seeds to find removable features."""
    return selection.run_feature_ablation(read_examples(spark, sf_dir), holdouts())


def forward_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ten steps of greedy forward feature selection."""
    steps_df = selection.forward_selection(
        read_examples(spark, sf_dir), holdouts([0]), steps=10
    )
    return steps_df.drop("seed")


def raw_versus_log_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare models of raw and log shares, evaluating both on the raw scale."""
    return compare_label_transforms(read_examples(spark, sf_dir), holdouts(), SHARES)


def elastic_net_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return elastic net errors over the ten seeds for each of six penalties."""
    sweep_df = materialize(
        selection.sweep_penalties(read_examples(spark, sf_dir), holdouts())
    )
    log.info(
        "best penalty: %s", sweep_df.agg(min_by("penalty", "mean_test_rmse")).first()[0]
    )
    return sweep_df
