"""Preprocessing queries: data preparation, feature assembly, splitting, standardization and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, lit

from foldfit.columns import FEATURES
from foldfit.jobs.model_table import prepare_model_table, prepare_vector_table
from foldfit.operators import features
from foldfit.plans.recipes import COMPONENTS
from foldfit.plans.splits import SEEDS, holdouts, is_train
from foldfit.queries import sql_parts as sql
from foldfit.queries.inputs import read_articles, read_examples, read_training_examples
from foldfit.sources.folders import new_work_path
from foldfit.sources.tables import repartition_small_scan


def model_table_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the usable articles with only their features and log label."""
    return prepare_model_table(
        read_articles(spark, sf_dir), new_work_path(spark, "model-table")
    )


MODEL_TABLE_SQL = f"""
    SELECT article_id, {", ".join(FEATURES)}, ln(shares) AS nl_shares FROM {sql.USABLE_ARTICLES}
"""


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the feature vector and label of each usable article."""
    return prepare_vector_table(
        read_articles(spark, sf_dir), new_work_path(spark, "vector-table")
    )


FEATURE_VECTORS_SQL = f"""
    SELECT article_id, [{", ".join(FEATURES)}] AS features, ln(shares) AS label
    FROM {sql.USABLE_ARTICLES}
"""


def holdout_split_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the seeds that assign each row to the training fold and to the test fold."""
    seeds = lit(list(SEEDS))
    return (
        repartition_small_scan(read_articles(spark, sf_dir))
        .select(
            "article_id",
            F.filter(seeds, lambda seed: is_train(seed)).alias("train_seeds"),
        )
        .withColumn("test_seeds", array_except(seeds, "train_seeds"))
    )


FOLD_MEMBERSHIP_SQL = f"""
    SELECT article_id, list_filter({list(SEEDS)}, lambda s: {sql.trains("s")}) AS train_seeds,
        list_filter({list(SEEDS)}, lambda s: NOT {sql.trains("s")}) AS test_seeds
    FROM articles
"""


def scaler_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's mean and standard deviation in each seed's training fold."""
    return features.compute_scaler_statistics(read_examples(spark, sf_dir), holdouts())


TRAINING_STATISTICS_SQL = f"""
    WITH training AS (
        FROM (SELECT *, unnest({list(SEEDS)}) AS seed FROM {sql.USABLE_ARTICLES})
        WHERE {sql.trains("seed")}
    )
    SELECT seed, column_name AS feature, count(*) AS n_train, avg(value) AS mean,
        stddev_samp(value) AS stddev
    FROM {sql.unpivot("training", FEATURES, "seed")} GROUP BY 1, 2
"""


def standardize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize both folds of the first seed using the training fold's statistics."""
    examples = read_examples(spark, sf_dir)
    scaled_df = features.with_scaled_features(examples.rows, examples.where(is_train()))
    return scaled_df.select("article_id", is_train().alias("is_train"), "scaled")


STANDARDIZED_VECTORS_SQL = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id, {sql.trains(0)} AS is_train FROM {sql.USABLE_ARTICLES}
    ), cells AS {sql.unpivot("numbered", FEATURES, "id, article_id, is_train")},
    scaler AS (
        SELECT position, avg(value) AS mean, stddev_samp(value) AS stddev,
            min(value) < max(value) AS varies
        FROM cells WHERE is_train GROUP BY 1
    )
    SELECT article_id, is_train,
        list(CASE WHEN varies THEN (value - mean) / stddev ELSE 0 END ORDER BY position) AS scaled
    FROM cells LEFT JOIN scaler USING (position) GROUP BY id, article_id, is_train
"""


def pca_loadings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute loadings for the top three principal components of the first seed's training fold."""
    return features.loadings(read_training_examples(spark, sf_dir), COMPONENTS)


def pca_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the first seed's folds onto the training fold's top three principal components."""
    examples = read_examples(spark, sf_dir)
    score_columns = features.fit_components(examples.where(is_train()), COMPONENTS)
    return examples.rows.select(
        "article_id", is_train().alias("is_train"), *score_columns
    )


def pca_explained_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the explained variance ratio of each principal component for every seed."""
    return features.explained_variance(read_examples(spark, sf_dir), holdouts())
