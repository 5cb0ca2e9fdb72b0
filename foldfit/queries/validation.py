"""Out-of-sample evaluation queries for the log-shares model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldfit.functions.dates import utc_month
from foldfit.operators import errors, influence, validation
from foldfit.operators.ml_stages import random_split_errors
from foldfit.operators.prepare import build_log_examples
from foldfit.operators.scoring import predict_test_rows
from foldfit.plans import splits
from foldfit.plans.recipes import PCA
from foldfit.plans.splits import holdouts, is_train
from foldfit.queries.inputs import read_articles, read_examples, with_host
from foldfit.sources.folders import new_work_path


def holdout_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the label and prediction for each row in the first seed's test fold."""
    predictions_df = predict_test_rows(read_examples(spark, sf_dir), is_train())
    return predictions_df.select("article_id", "label", "prediction")


def holdout_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return error metrics for each seed's folds, along with a mean-prediction baseline."""
    return errors.compute_fold_metrics(read_examples(spark, sf_dir), holdouts())


def random_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate ten holdout splits that assign rows to folds at random and need no split key."""
    examples = build_log_examples(splits.with_row_address(read_articles(spark, sf_dir)))
    return validation.compute_split_and_full_errors(examples, splits.random_holdouts())


def kfold_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ten-fold cross-validation, with each row in exactly one test fold."""
    fold_errors_df = validation.compute_split_errors(
        read_examples(spark, sf_dir), splits.cross_validation_splits()
    )
    return fold_errors_df.where(col("n_test") > 0)


def leave_one_out_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the leave-one-out cross-validation error, which does not depend on a random split."""
    return influence.leave_one_out(read_examples(spark, sf_dir))


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return errors by training set size, to show whether more data would help."""
    curve_splits = splits.learning_curve_splits()
    curve_df = validation.compute_split_errors(
        read_examples(spark, sf_dir), curve_splits, validation.MIN_TRAINING_ROWS
    )
    return curve_df.drop("n_test")


def monthly_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an expanding-window backtest by publication month to simulate production use."""
    backtest_df = validation.backtest(
        read_examples(spark, sf_dir), utc_month("published_at")
    )
    return backtest_df.withColumnRenamed("period", "test_month")


def site_holdout_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each site's test error under a site-specific model and the global model."""
    site_errors_df = validation.evaluate_group_models(
        read_examples(spark, sf_dir), holdouts([0]), "site_id"
    )
    non_null_sites_df = site_errors_df.where(col("site_id").isNotNull())
    return non_null_sites_df.drop("seed").withColumnRenamed("group_rmse", "site_rmse")


def holdout_error_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate test errors by site across all ten seeds to find where the model is biased."""
    site_errors_df = errors.compute_group_errors(
        read_examples(spark, sf_dir), holdouts(), "site_id"
    )
    return with_host(site_errors_df, sf_dir)


def worst_test_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each seed's ten highest-error test articles and their fraction of its squared error."""
    examples = read_examples(spark, sf_dir)
    return influence.find_worst_test_errors(
        examples, holdouts(), "article_id", count=10
    )


def approx_error_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate test error quantiles per seed, which are robust to outliers."""
    return errors.compute_error_quantiles(read_examples(spark, sf_dir), holdouts())


def calibration_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare mean prediction and mean label by prediction decile on the first seed's test fold."""
    calibration_df = errors.compute_calibration(
        holdout_predictions(spark, sf_dir), "article_id", bins=10
    )
    return calibration_df.withColumnRenamed("bin", "decile")


def bootstrap_rmse_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for the first seed's test RMSE to quantify noise."""
    return errors.bootstrap_rmse(holdout_predictions(spark, sf_dir))


def ml_stage_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and evaluate a three-component pyspark.ml pipeline on ten random holdout splits."""
    models_dir = new_work_path(spark, "pipelines")
    return random_split_errors(
        read_examples(spark, sf_dir), PCA, model_folder=models_dir
    )
