"""Variants of the main job, which evaluates a linear model of log shares on ten 70/30 holdouts.

Unless noted otherwise, columns in the archived files are read by position, ignoring header names.
"""

from pyspark.sql import DataFrame, SparkSession

from foldfit.jobs.configured import run_configured
from foldfit.jobs.export import LABELLED, export_log_labels
from foldfit.jobs.holdout import (
    compare_saved_results,
    run_holdout,
    run_named_holdout,
    run_table_holdout,
    run_variants,
)
from foldfit.jobs.resume import read_completed_seeds, resume_holdout
from foldfit.jobs.saved_models import save_variant_models
from foldfit.plans.recipes import PCA, PLAIN, SCALED
from foldfit.queries.inputs import read_articles, csv_folder, read_examples
from foldfit.sources.csv_files import read_csv, unpack_files
from foldfit.sources.folders import scratch_folder, new_work_path
from foldfit.sources.results import read_results, read_summary
from foldfit.sources.tables import read_table

_INPUT_TABLE = "labelled_csv_lines"

# Recipes keyed by the short variant names used when comparing results.
_COMPARED_RECIPES = {"def": PLAIN, "std": SCALED, "pca": PCA}


def _run_holdout_job(spark: SparkSession, sf_dir: str, variant: str) -> str:
    output_dir = new_work_path(spark, f"holdout-{variant}")
    with csv_folder(spark, sf_dir, _INPUT_TABLE) as input_dir:
        run_holdout(spark, input_dir, output_dir, variant, any_header=True)
    return output_dir


def holdout_job_plain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job on raw features and return each seed's saved errors and runtime."""
    return read_results(spark, _run_holdout_job(spark, sf_dir, "plain"))


def holdout_job_scaled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job on standardized features and return each seed's saved errors and runtime."""
    return read_results(spark, _run_holdout_job(spark, sf_dir, "scaled"))


def holdout_job_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job on three principal components and return each seed's saved errors and runtime."""
    return read_results(spark, _run_holdout_job(spark, sf_dir, "pca"))


def holdout_job_from_raw_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run end to end: label the raw files, load with headers and schema inference, and evaluate."""
    output_dir = new_work_path(spark, "holdout-table")
    with csv_folder(spark, sf_dir, "raw_csv_lines") as input_dir, scratch_folder(
        spark
    ) as temp_dir:
        export_log_labels(spark, input_dir, f"{temp_dir}/export", any_header=True)
        run_table_holdout(read_csv(spark, f"{temp_dir}/export/{LABELLED}"), output_dir)
    return read_results(spark, output_dir)


def holdout_job_keyless(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ten random holdouts on all labelled files, in any layout, resolving columns by name."""
    output_dir = new_work_path(spark, "holdout-keyless")
    with scratch_folder(spark) as input_dir:
        for table_name in (_INPUT_TABLE, "mixed_csv_lines"):
            unpack_files(
                read_table(spark, sf_dir, table_name), f"{input_dir}/{table_name}"
            )
        return run_named_holdout(spark, input_dir, output_dir, skip_refused=True)


def saved_variant_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload a pipeline per variant and seed, and return its coefficients and errors."""
    return save_variant_models(
        read_examples(spark, sf_dir), new_work_path(spark, "models"), _COMPARED_RECIPES
    )


def holdout_job_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job and return the saved count, mean, stddev, min and max of the ten test errors."""
    return read_summary(spark, _run_holdout_job(spark, sf_dir, "plain"))


def holdout_job_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the job after five seeds, resume it, and return each seed's errors and attempt."""
    output_dir = new_work_path(spark, "holdout-resumed")
    with csv_folder(spark, sf_dir, _INPUT_TABLE) as input_dir:
        resume_holdout(spark, input_dir, output_dir, max_scans=1, any_header=True)
        resume_holdout(spark, input_dir, output_dir, any_header=True)
    return read_completed_seeds(spark, output_dir).select(
        "seed", "train_rmse", "test_rmse", "attempt"
    )


def saved_results_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all three variants and compare the errors in their saved result files."""
    output_dir = new_work_path(spark, "holdout-variants")
    with csv_folder(spark, sf_dir, _INPUT_TABLE) as input_dir:
        run_variants(spark, input_dir, output_dir, _COMPARED_RECIPES, any_header=True)
    return compare_saved_results(spark, output_dir, _COMPARED_RECIPES)


def configured_holdout_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each seed's errors for every valid stored config (scaling, PCA, dropped columns)."""
    configs_df = read_table(spark, sf_dir, "run_configs")
    output_dir = new_work_path(spark, "holdout-configured")
    return run_configured(read_articles(spark, sf_dir), configs_df, output_dir)
