"""Merge raw and labelled article files with different schemas into one typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit, log, when

from foldfit.columns import LABEL, MEASURES, SHARES, URL
from foldfit.sources.folders import require_paths_absent, write_table
from foldfit.sources.named_csv import read_named_csv
from foldfit.sources.results import FILES_FOLDER, write_report

TABLE = "table"


def merge_layouts(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write and return ``source_file``, the URL, the measures and the label of each labelled line.

    Columns are matched by name, and missing columns are null. A file's label column is used if
    present; otherwise the label is the log of shares. The ``files`` output lists each file's
    rejection reason or its missing and unknown columns, and the report counts the skipped lines.
    """
    require_paths_absent(spark, output_folder)
    with read_named_csv(spark, input_folder, [SHARES, LABEL]) as source:
        header_names = col("names")
        is_accepted = col("refusal").isNull()
        expected_names = lit([URL, *MEASURES])
        known_names = lit([URL, *MEASURES, SHARES, LABEL])
        schema_diff = {
            "absent_names": when(
                is_accepted, array_except(expected_names, header_names)
            ),
            "unknown_names": when(is_accepted, array_except(header_names, known_names)),
        }
        source.files.withColumns(schema_diff).write.parquet(
            f"{output_folder}/{FILES_FOLDER}"
        )

        label = when(col("has_number")[0], col(LABEL)).otherwise(log(SHARES))
        parsed_df = source.rows([LABEL, SHARES, *MEASURES], [URL]).withColumn(
            LABEL, label
        )
        columns = "source_file", URL, *MEASURES, LABEL
        labelled_df = parsed_df.where(col(LABEL).isNotNull()).selectExpr(*columns)
        table = write_table(labelled_df, f"{output_folder}/{TABLE}")
        report = source.totals()
    n_used = table.count()
    n_skipped = report.pop("lines_in_accepted_files") - n_used
    write_report(
        spark,
        output_folder,
        {**report, "lines_used": n_used, "lines_skipped": n_skipped},
    )
    return table
