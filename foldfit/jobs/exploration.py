"""Profile raw CSV files or any table: shape, first rows, column statistics and covariances."""

import math

from pyspark.sql import DataFrame, SparkSession

from foldfit.columns import SHARES
from foldfit.operators.covariance import (
    select_target_covariances,
    find_weakest_covariance,
)
from foldfit.operators.csv_lines import (
    has_all_fields,
    parse_lines,
    select_typed_columns,
)
from foldfit.operators.overview import compute_overview
from foldfit.operators.prepare import (
    numeric_columns,
    require_numeric,
    trim_column_names,
)
from foldfit.operators.profile import first_rows
from foldfit.session import run_in_threads
from foldfit.sources.csv_files import (
    LINE_ORDER_COLUMNS,
    read_lines,
    text_scan_settings,
    with_line_order,
)
from foldfit.sources.folders import require_paths_absent, scratch_folder, write_table
from foldfit.sources.results import write_report

STATISTICS = "statistics"
COVARIANCES = "covariances"
PREVIEW_ROWS = 5


def explore_files(spark: SparkSession, input_folder: str, output_folder: str) -> dict:
    """Write the ``statistics`` and ``covariances`` tables to a new folder and return the report.

    The report contains the row and column counts, the first rows, and the column with the smallest
    absolute covariance with shares. Every line with the expected field count is included, and
    fields that are not finite numbers are treated as missing. The input is parsed only once.
    """
    require_paths_absent(spark, output_folder)
    with text_scan_settings(spark), scratch_folder(spark) as scratch:
        lines = parse_lines(with_line_order(read_lines(spark, input_folder)))
        rows = select_typed_columns(
            lines.where(has_all_fields()), SHARES, *LINE_ORDER_COLUMNS
        )
        parsed = write_table(rows, f"{scratch}/parsed")
        preview = first_rows(parsed, LINE_ORDER_COLUMNS, PREVIEW_ROWS).drop(
            *LINE_ORDER_COLUMNS
        )
        return _explore(
            parsed.drop(*LINE_ORDER_COLUMNS), preview, SHARES, output_folder
        )


def explore_table(table: DataFrame, output_folder: str, target: str = SHARES) -> dict:
    """Profile any table's numeric columns as in ``explore_files``. Column names are trimmed."""
    table = trim_column_names(table)
    target = target.strip()
    require_numeric(table, [target])
    require_paths_absent(table.sparkSession, output_folder)
    return _explore(table, table.limit(PREVIEW_ROWS), target, output_folder)


def _explore(
    table: DataFrame, first: DataFrame, target: str, output_folder: str
) -> dict:
    columns = numeric_columns(table)
    n_rows, cov_matrix, column_stats = compute_overview(table, columns)
    target_covariances = select_target_covariances(cov_matrix, target)
    statistics = column_stats.join(
        target_covariances.withColumnRenamed("covariance", f"cov_{target}"),
        "column_name",
    )
    actions = (
        first.collect,
        find_weakest_covariance(target_covariances, columns).first,
        lambda: cov_matrix.coalesce(1).write.parquet(f"{output_folder}/{COVARIANCES}"),
        lambda: statistics.coalesce(1).write.parquet(f"{output_folder}/{STATISTICS}"),
    )
    preview_rows, weakest, *_ = run_in_threads(table.sparkSession, actions)
    report = {
        "rows": n_rows,
        "columns": len(table.columns),
        "first_rows": [
            dict(zip(first.columns, map(_to_json_value, row))) for row in preview_rows
        ],
        f"weakest_covariance_with_{target}": weakest and weakest.asDict(),
    }
    return write_report(table.sparkSession, output_folder, report)


def _to_json_value(value: object) -> object:
    """Convert a column value to a JSON-serializable value."""
    if isinstance(value, float):
        return value if math.isfinite(value) else None
    return value if value is None or isinstance(value, int) else str(value)


def read_statistics(spark: SparkSession, output_folder: str) -> DataFrame:
    return spark.read.parquet(f"{output_folder}/{STATISTICS}")
