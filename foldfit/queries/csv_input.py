"""Validate, load, profile and convert the CSV files stored in the ``*_csv_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from foldfit.columns import LABEL, MEASURES, NUMERIC_COLUMNS, URL
from foldfit.functions.numeric import to_double_array
from foldfit.jobs.exploration import explore_files, read_statistics
from foldfit.jobs.export import export_log_labels, read_export
from foldfit.jobs.merge_layouts import merge_layouts
from foldfit.operators.csv_lines import check_headers, infer_schemas
from foldfit.queries import sql_parts as sql
from foldfit.queries.inputs import csv_folder
from foldfit.sources.csv_files import (
    concatenate_lines_in_order,
    unpack_files,
    unpack_lines,
    unpacked_file_id,
)
from foldfit.sources.folders import new_work_path
from foldfit.sources.tables import read_table
from foldfit.streaming.ingest import read_all_lines, run_ingest


def csv_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each file's header with the expected one and flag label leakage from ``shares``."""
    return check_headers(read_table(spark, sf_dir, "labelled_csv_lines"))


HEADER_FINDINGS_SQL = f"""
    WITH headers AS (
        SELECT file_id, {[URL, *MEASURES, LABEL]} AS expected,
            list_transform(string_split(line, ','), lambda name: trim(name, ' ')) AS names
        FROM labelled_csv_lines WHERE line_no = 1
    ), lengths AS (
        SELECT file_id, count(*) FILTER (line_no > 1) AS n_lines FROM labelled_csv_lines GROUP BY 1
    )
    SELECT file_id, len(names)::INT AS n_columns,
        list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing_names,
        list_filter(names, lambda name: NOT list_contains(expected, name)) AS extra_names,
        list_contains(names, 'shares') AS leaks_label, names = expected AS matches, n_lines
    FROM headers JOIN lengths USING (file_id)
"""


def csv_inferred_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's schema to identify columns that would not load as numeric."""
    return infer_schemas(read_table(spark, sf_dir, "labelled_csv_lines"))


INFERRED_TYPES_SQL = rf"""
    WITH cells AS (
        SELECT file_id, line_no, len(fields) AS width, fields[1] AS first_field,
            generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS field
        FROM {sql.split_lines("labelled_csv_lines")}
    ), fits AS (
        SELECT file_id, width, position,
            bool_and(regexp_full_match(field, '[+-]?\d+')) AS digits,
            bool_and(try_cast(field AS INT) IS NOT NULL) AS fits_int,
            bool_and(try_cast(field AS BIGINT) IS NOT NULL) AS fits_bigint,
            bool_and(regexp_full_match(field, ' *({sql.DECIMAL}|NaN|-?Infinity) *')) AS fits_double
        FROM cells WHERE line_no <> 1 AND first_field <> 'url' AND field <> '' GROUP BY ALL
    )
    SELECT file_id, position, field AS column_name, CASE
        WHEN digits AND fits_int THEN 'int' WHEN digits AND fits_bigint THEN 'bigint'
        WHEN fits_double THEN 'double' ELSE 'string' END AS data_type
    FROM cells LEFT JOIN fits USING (file_id, width, position) WHERE line_no = 1
"""


def csv_load_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid lines, quarantine invalid ones, and count the written lines by file and status."""
    output_dir = new_work_path(spark, "load")
    with csv_folder(spark, sf_dir, "labelled_csv_lines", unpack_lines) as input_dir:
        run_ingest(spark, input_dir, output_dir, raw=False, any_header=True)
    ingested_df = read_all_lines(spark, output_dir).withColumn(
        "file_id", unpacked_file_id()
    )
    return ingested_df.groupBy("file_id", "status").agg(count("*").alias("n_lines"))


LINE_STATUS_COUNTS_SQL = f"""
    SELECT file_id, status, count(*) AS n_lines
    FROM {sql.parsed_lines("labelled_csv_lines")} GROUP BY 1, 2
"""


def log_label_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the raw files to labelled files and read back the exported URLs and labels."""
    output_dir = new_work_path(spark, "export")
    with csv_folder(spark, sf_dir, "raw_csv_lines", unpack_lines) as input_dir:
        export_log_labels(spark, input_dir, output_dir, any_header=True)
    file_id = unpacked_file_id("_metadata.file_path").alias("file_id")
    return read_export(spark, output_dir).select(file_id, URL, LABEL)


EXPORTED_LABELS_SQL = f"""
    SELECT file_id, url, ln(numbers[60]) AS nl_shares
    FROM {sql.parsed_lines("raw_csv_lines")} WHERE status = 'loaded' AND numbers[60] > 0
"""


def merge_csv_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the labelled rows of files with different schemas, matching columns by name."""
    with csv_folder(spark, sf_dir, "mixed_csv_lines", unpack_files) as input_dir:
        merged_df = merge_layouts(
            spark, input_dir, new_work_path(spark, "merged-layouts")
        )
    file_id = unpacked_file_id().alias("file_id")
    measures = to_double_array(MEASURES).alias("measures")
    return merged_df.select(file_id, URL, measures, LABEL)


def exploration_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the raw files and return each column's statistics and covariance with shares."""
    output_dir = new_work_path(spark, "exploration")
    with csv_folder(
        spark, sf_dir, "raw_csv_lines", concatenate_lines_in_order
    ) as input_dir:
        explore_files(spark, input_dir, output_dir)
    return read_statistics(spark, output_dir)


RAW_COLUMN_STATISTICS_SQL = f"""
    SELECT column_name, {sql.SUMMARY_AGGREGATES}, covar_samp(value, shares) AS cov_shares
    FROM (
        SELECT unnest({list(NUMERIC_COLUMNS)}) AS column_name, unnest(numbers) AS value,
            numbers[60] AS shares
        FROM {sql.parsed_lines("raw_csv_lines")} WHERE len(fields) = 61 AND url <> 'url'
    ) GROUP BY 1
"""
