"""Read and write directories of CSV files as typed DataFrames or raw text lines."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    left,
    length,
    monotonically_increasing_id,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from foldfit.session import with_default_settings

# Escape quotes inside a field by doubling them, as in RFC 4180. Spark's default is a backslash.
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}

# Sort keys that order lines by file name and position within the file. The last key is unique.
LINE_ORDER_COLUMNS = ("source_file", "split_start", "place")

_LINES_PER_PART = 100_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read well-formed CSV files into a DataFrame.

    Without a schema, an extra pass infers the types, and a mismatched header fails the scan.
    """
    has_schema = schema is not None
    options = {
        "header": header,
        "inferSchema": not has_schema,
        "enforceSchema": has_schema,
    }
    return spark.read.csv(path, schema, **options, **_CSV_OPTIONS)


def write_csv(
    df: DataFrame, folder: str, header: bool = True, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files whose values round-trip unchanged. Fails if ``folder`` already exists."""
    df.write.partitionBy(*partition_by).csv(
        folder,
        header=header,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def as_lines(text_df: DataFrame) -> DataFrame:
    """Project a text scan to ``source_file``, ``line`` and any Hive-style partition columns."""
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    source_file = col("_metadata.file_path")
    return text_df.select(
        source_file.alias("source_file"), line.alias("line"), "*"
    ).drop("value")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines from every file, including headers and blank lines; see ``as_lines``."""
    return as_lines(spark.read.text(folder, lineSep="\n"))


def text_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for parsing text files with skewed sizes.

    Spark's default file open cost is 4 MB, but parsing that much text takes far longer than opening
    a file, so all large files would be packed into a few tasks. File listing parallelism is also
    capped, since Spark would otherwise launch one task per directory.
    """
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    return with_default_settings(spark, settings)


def with_line_order(lines_df: DataFrame) -> DataFrame:
    """Add the remaining ``LINE_ORDER_COLUMNS`` to the output of ``read_lines``."""
    return lines_df.withColumns(
        {
            "split_start": col("_metadata.file_block_start"),
            "place": monotonically_increasing_id(),
        }
    )


def concatenate_lines(archive: DataFrame, folder: str) -> None:
    """Append files archived as ``file_id``, ``line_no`` and ``line`` rows to a directory.

    Each task concatenates its source files, headers included, into one output file. This avoids a
    shuffle, so prefer it for jobs that do not need each line's source file.
    """
    sorted_df = archive.sortWithinPartitions("file_id", "line_no")
    sorted_df.select("line").write.mode("append").text(folder)


def concatenate_lines_in_order(archive: DataFrame, folder: str) -> None:
    """Like ``concatenate_lines``, but range-partition so output file names sort in line order."""
    concatenate_lines(archive.repartitionByRange("file_id", _part()), folder)


def unpack_lines(archive: DataFrame, folder: str) -> None:
    """Like ``concatenate_lines``, but partition the output by source file.

    Each file's lines are written, unchanged and in order, to ``file_id=<id>/``. Large files are
    split into part files written by multiple tasks.
    """
    _write_partitioned_lines(archive.withColumn("part", _part()), folder)


def unpack_files(archive: DataFrame, folder: str) -> None:
    """Like ``unpack_lines``, but repeat the source file's header at the start of each part file."""
    lines_df = archive.select("file_id", "line_no", "line", _part().alias("part"))
    headerless_parts_df = (
        lines_df.where(col("line_no") >= _LINES_PER_PART)
        .select("file_id", "part")
        .distinct()
    )
    headers_df = (
        lines_df.where(col("line_no") == 1)
        .drop("part")
        .join(headerless_parts_df, "file_id")
    )
    _write_partitioned_lines(lines_df.unionByName(headers_df), folder)


def _part() -> Column:
    return floor(col("line_no") / _LINES_PER_PART)


def _write_partitioned_lines(lines_df: DataFrame, folder: str) -> None:
    partition_keys = "file_id", "part"
    sorted_df = lines_df.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "line_no"
    )
    sorted_df.select("file_id", "line").write.mode("append").partitionBy(
        "file_id"
    ).text(folder)


def unpacked_file_id(source_file: Column | str = "source_file") -> Column:
    """Extract ``file_id`` from the path of a file written by ``unpack_lines``."""
    return regexp_extract(source_file, r"/file_id=(-?\d+)/[^/]*$", 1).cast("bigint")
