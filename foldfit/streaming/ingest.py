"""Ingest CSV files exactly once: valid lines into a typed table, invalid ones into quarantine.

Both outputs are partitions of one Parquet dataset, so each line is parsed once and each
micro-batch is committed to both atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from foldfit.columns import LABEL, MEASURES, SHARES, URL, double_columns_ddl
from foldfit.operators import csv_lines
from foldfit.sources.csv_files import text_scan_settings
from foldfit.streaming.runner import StreamOptions, start, read_text_stream

LOADED = "loaded"
QUARANTINED = "quarantined"
IGNORED = "ignored"

_SCHEMA = (
    f"source_file string, status string, line string, {URL} string, {double_columns_ddl(*MEASURES, LABEL)}, "
    "outcome string"
)


def start_ingest(
    spark: SparkSession,
    inbox: str,
    output_folder: str,
    raw: bool,
    options: StreamOptions = StreamOptions(),
    any_header: bool = False,
) -> StreamingQuery:
    """Start a query that ingests the files in ``inbox`` that no earlier run has processed.

    If ``raw`` is set, the last field is the share count and is log-transformed; otherwise it is
    already the label. Unless ``any_header`` is set, a file with a mismatched header fails the job
    until it is removed from the inbox.
    """
    expected_target = None if any_header else SHARES if raw else LABEL
    parsed_df = csv_lines.parse_lines(
        read_text_stream(spark, inbox, options), expected_target
    )
    if raw:
        parsed_df = csv_lines.with_log_target(parsed_df)
    is_valid = csv_lines.is_loaded()
    is_ignored = col("status").isin(csv_lines.BLANK, csv_lines.HEADER)
    classified_df = parsed_df.withColumns(
        {
            "outcome": when(is_valid, LOADED)
            .when(is_ignored, IGNORED)
            .otherwise(QUARANTINED),
            "line": when(~is_valid, col("line")),
            URL: when(is_valid, col(URL)),
            "numbers": when(is_valid, col("numbers")),
        }
    )
    output_df = csv_lines.select_typed_columns(
        classified_df, LABEL, "outcome", "source_file", "status", "line"
    )
    writer = output_df.writeStream.format("parquet").partitionBy("outcome")
    return start(
        spark, writer.option("path", f"{output_folder}/lines"), output_folder, options
    )


def run_ingest(
    spark: SparkSession,
    inbox: str,
    output_folder: str,
    raw: bool,
    options: StreamOptions = StreamOptions(),
    any_header: bool = False,
) -> None:
    """Run ``start_ingest`` to termination, since every batch reads the session's scan settings."""
    with text_scan_settings(spark), csv_lines.naming_foreign_files():
        start_ingest(
            spark, inbox, output_folder, raw, options, any_header
        ).awaitTermination()


def read_all_lines(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read every line ingested so far, with its ``source_file``, ``status`` and ``outcome``."""
    return spark.read.schema(_SCHEMA).parquet(f"{output_folder}/lines")


def read_loaded(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the valid, typed rows: ``source_file``, the URL, the measures and the label."""
    lines_df = read_all_lines(spark, output_folder)
    return lines_df.where(col("outcome") == LOADED).drop("outcome", "status", "line")


def read_quarantine(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the quarantined lines: ``source_file``, ``status`` and the original ``line``."""
    lines_df = read_all_lines(spark, output_folder)
    return lines_df.where(col("outcome") == QUARANTINED).select(
        "source_file", "status", "line"
    )
