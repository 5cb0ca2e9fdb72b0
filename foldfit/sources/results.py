"""Read and write repeated holdout results, and write job reports."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from foldfit.sources import folders
from foldfit.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

RESULTS_FOLDER = "results"
SUMMARY_FOLDER = "summary"
FILES_FOLDER = "files"
REPORT = "report.json"

RESULT_COLUMNS = ("train_rmse", "test_rmse", "time_ms", "seed")
RESULT_SCHEMA = (
    "train_rmse double not null, test_rmse double not null, "
    "time_ms bigint not null, seed int not null"
)
SUMMARY_SCHEMA = "summary string, test_rmse double"


def write_results(results: DataFrame, folder: str) -> None:
    """Write a single headerless CSV file with one row per seed."""
    sorted_df = results.select(*RESULT_COLUMNS).coalesce(1).sortWithinPartitions("seed")
    write_csv(sorted_df, folder, header=False)


def write_summary(results: DataFrame, folder: str) -> None:
    """Write the count, mean, stddev, min and max of test RMSE to a single headerless CSV file."""
    write_csv(results.coalesce(1).describe("test_rmse"), folder, header=False)


def read_results(spark: SparkSession, output_folder: str) -> DataFrame:
    return read_csv(
        spark, f"{output_folder}/{RESULTS_FOLDER}", RESULT_SCHEMA, header=False
    )


def read_summary(spark: SparkSession, output_folder: str) -> DataFrame:
    return read_csv(
        spark, f"{output_folder}/{SUMMARY_FOLDER}", SUMMARY_SCHEMA, header=False
    )


def write_report(spark: SparkSession, output_folder: str, report: dict) -> dict:
    """Log a job's report and save it as JSON with the results, so it remains after logs expire."""
    for key, value in report.items():
        log.info("%s: %s", key, value)
    folders.write_text(
        spark, f"{output_folder}/{REPORT}", json.dumps(report, indent=2) + "\n"
    )
    return report
