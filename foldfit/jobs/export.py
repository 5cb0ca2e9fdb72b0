"""Convert raw CSV files to the holdout job's input format, with log shares as the label."""

from pyspark.sql import DataFrame, SparkSession

from foldfit.columns import LABEL, MEASURES, SHARES, URL, double_columns_ddl
from foldfit.operators.csv_lines import (
    is_loaded,
    naming_foreign_files,
    observe_lines,
    parse_lines,
    select_typed_columns,
    with_log_target,
)
from foldfit.sources.csv_files import (
    read_csv,
    read_lines,
    text_scan_settings,
    write_csv,
)
from foldfit.sources.folders import require_paths_absent
from foldfit.sources.results import write_report

LABELLED = "labelled"


def export_log_labels(
    spark: SparkSession, input_folder: str, output_folder: str, any_header: bool = False
) -> dict:
    """Write valid lines to ``labelled`` in a new folder and report how many lines were skipped.

    Output files have a header and omit ``shares``. The input's ``name=value`` partitioning is
    preserved. A file is rejected if its header shows that it is already labelled or has reordered
    columns, unless ``any_header`` is set.
    """
    require_paths_absent(spark, output_folder)
    with text_scan_settings(spark), naming_foreign_files():
        lines = read_lines(spark, input_folder)
        partition_columns = lines.drop("source_file", "line").columns
        parsed = parse_lines(lines, None if any_header else SHARES)
        parsed, counts = observe_lines(with_log_target(parsed), SHARES)
        labelled = select_typed_columns(
            parsed.where(is_loaded()), LABEL, *partition_columns
        )
        write_csv(
            labelled, f"{output_folder}/{LABELLED}", partition_by=partition_columns
        )
    return write_report(spark, output_folder, counts.get)


def read_export(spark: SparkSession, output_folder: str) -> DataFrame:
    schema = f"{URL} string, {double_columns_ddl(*MEASURES, LABEL)}"
    return read_csv(spark, f"{output_folder}/{LABELLED}", schema)
