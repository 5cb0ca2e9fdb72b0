"""Parse and validate lines of article CSV files: a url, the measures, and one target column.

Lines are validated independently, so a file of any size can be split across tasks, and a bad header
in one file cannot misalign the columns of the others. Streaming input is supported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    explode,
    forall,
    format_string,
    get,
    lit,
    log,
    lower,
    posexplode_outer,
    raise_error,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

from foldfit.columns import LABEL, MEASURES, SHARES, URL
from foldfit.functions.csv_text import (
    TYPES,
    first_field,
    infer_type_index,
    split_fields,
    parse_trailing_numbers,
)
from foldfit.functions.numeric import is_finite
from foldfit.sources.tables import repartition_small_scan

N_FIELDS = len(MEASURES) + 2

# Line statuses in order of precedence: the first match applies.
BLANK = "blank"
HEADER = "header"
FIELD_COUNT = "field_count"
NO_URL = "no_url"
MISSING_VALUE = "missing_value"
BAD_NUMBER = "bad_number"
NOT_POSITIVE = "not_positive"
LOADED = "loaded"

_HEADER_MISMATCH_PATTERN = (
    r"the header of (\S+) does not name the url, the measures and \w+, in this order"
)


def parse_lines(lines_df: DataFrame, target: str | None = None) -> DataFrame:
    """Parse each ``line``, adding its ``status``, ``url`` and remaining fields as ``numbers``.

    All numbers are finite on loaded lines. On other lines they may be null or infinite.

    Fields are read by position. If ``target`` names the expected last column, a header with the
    right field count but different names fails the job, since its file would be misread.
    """
    line, numbers, url = map(col, ("line", "numbers", URL))
    status = (
        when(trim(line) == "", BLANK)
        .when(url == URL, HEADER)
        .when(1 + size(numbers) != N_FIELDS, FIELD_COUNT)
        .when(url == "", NO_URL)
        .when(forall(numbers, is_finite), LOADED)
        .when(
            exists(split_fields(line), lambda field: trim(field) == ""), MISSING_VALUE
        )
        .otherwise(BAD_NUMBER)
    )
    if target is not None:
        status = when(
            _is_unexpected_header(target), _raise_header_error(target)
        ).otherwise(status)
    parsed_df = lines_df.withColumns(
        {URL: trim(first_field(line)), "numbers": parse_trailing_numbers(line)}
    )
    # Pushing down a later filter on the status would re-parse the line for every field reference.
    # The generator blocks that predicate pushdown, so each line is parsed once.
    return parsed_df.withColumn("status", explode(array(status)))


def _is_unexpected_header(target: str) -> Column:
    line, numbers = col("line"), col("numbers")
    has_only_names = (1 + size(numbers) == N_FIELDS) & array_max(numbers).isNull()
    names = translate(line, ' "', "")
    is_header = lower(names).rlike(f"(^|,)({URL}|{SHARES}|{LABEL})(,|$)")
    return has_only_names & is_header & (names != ",".join([URL, *MEASURES, target]))


def _raise_header_error(target: str) -> Column:
    message = f"the header of %s does not name the url, the measures and {target}, in this order"
    return raise_error(format_string(message, "source_file"))


@contextmanager
def naming_foreign_files() -> Iterator[None]:
    """Re-raise a task failure caused by a header mismatch as a ``ValueError`` naming the file."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        if error_match := re.search(_HEADER_MISMATCH_PATTERN, str(exc)):
            raise ValueError(error_match[0]) from None
        raise


def with_log_target(parsed_df: DataFrame) -> DataFrame:
    """Log-transform the target, marking loaded lines with a target <= 0 as ``NOT_POSITIVE``."""
    target = get("numbers", len(MEASURES))
    is_non_positive = is_loaded() & (target <= 0)
    return parsed_df.withColumns(
        {
            "status": when(is_non_positive, NOT_POSITIVE).otherwise(col("status")),
            "numbers": concat(F.slice("numbers", 1, len(MEASURES)), array(log(target))),
        }
    )


def is_loaded() -> Column:
    return col("status") == LOADED


def has_all_fields() -> Column:
    """Return true for data lines with the expected field count, regardless of their values."""
    return ~col("status").isin(BLANK, HEADER, FIELD_COUNT)


def observe_lines(parsed_df: DataFrame, target: str) -> tuple[DataFrame, Observation]:
    """Attach line count metrics that are collected during the first action, with no extra scan.

    Fields are read by position. ``unexpected_headers`` counts header lines that do not match the
    url, the measures and the target, which indicates input files with a different schema.
    """
    observation = Observation()
    is_header = col("status") == HEADER
    is_unexpected = translate("line", ' "', "") != ",".join([URL, *MEASURES, target])
    observed_df = parsed_df.observe(
        observation,
        count_if(is_loaded()).alias("lines_used"),
        count_if(~is_loaded() & ~is_header).alias("lines_skipped"),
        count_if(is_header).alias("header_lines"),
        count_if(is_header & is_unexpected).alias("unexpected_headers"),
    )
    return observed_df, observation


def select_typed_columns(parsed_df: DataFrame, target: str, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, followed by the url, one column per measure, and the target."""
    numeric_exprs = (
        f"get(numbers, {i}) as {name}" for i, name in enumerate((*MEASURES, target))
    )
    return parsed_df.selectExpr(*keep, URL, *numeric_exprs)


def check_headers(
    archive_df: DataFrame, expected: Sequence[str] = (URL, *MEASURES, LABEL)
) -> DataFrame:
    """Validate each file's header (line 1) in a table of ``file_id``, ``line_no`` and ``line``.

    ``leaks_label`` flags files that still contain the raw shares alongside their logarithm.
    """
    names = col("names")
    expected_names = lit(list(expected))
    headers_df = archive_df.where(col("line_no") == 1).select(
        "file_id", transform(split("line", ","), lambda name: trim(name)).alias("names")
    )
    checks_df = headers_df.select(
        "file_id",
        size(names).alias("n_columns"),
        array_except(expected_names, names).alias("missing_names"),
        F.filter(names, lambda name: ~array_contains(expected_names, name)).alias(
            "extra_names"
        ),
        array_contains(names, SHARES).alias("leaks_label"),
        (names == expected_names).alias("matches"),
    )
    line_counts_df = archive_df.groupBy("file_id").agg(
        count_if(col("line_no") > 1).alias("n_lines")
    )
    return checks_df.join(line_counts_df, "file_id")


def infer_schemas(archive_df: DataFrame) -> DataFrame:
    """Return the ``column_name`` and inferred ``data_type`` per ``file_id`` and ``position``.

    Lines whose field count differs from their header's are ignored. Types are first aggregated by
    file and field count, so only a few rows are joined to the headers.
    """
    join_keys = ["file_id", "n_fields", "at"]

    def explode_fields(lines_df, output_col):
        split_df = lines_df.select("file_id", split_fields(col("line")).alias("fields"))
        # A nullable join key or an inner explode makes Spark add filters that re-split each line.
        return split_df.withColumn("n_fields", coalesce(size("fields"), lit(0))).select(
            "file_id", "n_fields", posexplode_outer("fields").alias("at", output_col)
        )

    is_header = col("line_no") == 1
    data_lines_df = archive_df.where(~is_header & (first_field(col("line")) != URL))
    types_df = (
        explode_fields(repartition_small_scan(data_lines_df), "field")
        .groupBy(*join_keys)
        .agg(F.max(infer_type_index(col("field"))).alias("type"))
    )
    return (
        explode_fields(archive_df.where(is_header), "column_name")
        .join(types_df, join_keys, "left")
        .fillna(TYPES.index("string"), "type")
        .select(
            "file_id",
            (col("at") + 1).alias("position"),
            "column_name",
            lit(list(TYPES))[col("type")].alias("data_type"),
        )
    )
