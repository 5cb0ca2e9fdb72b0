"""Run repeated holdout evaluation for each row of a config table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev

from foldfit.columns import MEASURES
from foldfit.operators.prepare import build_log_examples
from foldfit.operators.selection import evaluate_configs
from foldfit.plans.run_configs import validate_configs, find_unknown_drop_names
from foldfit.plans.splits import SEEDS, holdouts
from foldfit.sources.csv_files import write_csv
from foldfit.sources.folders import require_paths_absent, write_table
from foldfit.sources.results import RESULTS_FOLDER, SUMMARY_FOLDER

PROBLEMS = "problems"


def run_configured(
    articles: DataFrame,
    configs: DataFrame,
    output_folder: str,
    seeds: Iterable[int] = SEEDS,
) -> DataFrame:
    """Evaluate all configs in a single scan of the articles and return the saved results.

    Writes the tables ``results`` (per config and seed) and ``summary`` (per config) to a new output
    folder. The CSV report ``problems`` lists each rejected config with its reason, and each
    drop-list entry that matches no column.
    """
    require_paths_absent(articles.sparkSession, output_folder)
    validated = validate_configs(configs, MEASURES)
    rejection = col("rejection")
    rejected = validated.where(rejection.isNotNull()).select(
        "config_id", lit("rejected").alias("problem"), rejection.alias("detail")
    )
    unknown_drop_names = find_unknown_drop_names(configs, articles.columns).select(
        "config_id",
        lit("unknown drop name").alias("problem"),
        col("name").alias("detail"),
    )
    write_csv(rejected.unionByName(unknown_drop_names), f"{output_folder}/{PROBLEMS}")

    examples = build_log_examples(articles, MEASURES)
    metrics = evaluate_configs(
        examples, holdouts(seeds), validated.where(rejection.isNull())
    )
    saved_results = write_table(metrics, f"{output_folder}/{RESULTS_FOLDER}")
    agg_funcs = {
        "count": count,
        "mean": avg,
        "stddev": stddev,
        "min": F.min,
        "max": F.max,
    }
    summary = saved_results.groupBy("config_id").agg(
        *(agg_func("test_rmse").alias(name) for name, agg_func in agg_funcs.items())
    )
    write_table(summary, f"{output_folder}/{SUMMARY_FOLDER}")
    return saved_results
