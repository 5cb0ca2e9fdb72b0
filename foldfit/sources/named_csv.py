"""Read folders of CSV files with differing schemas, resolving columns from each file's header.

A lightweight scan extracts the headers. Data lines are then joined to their file's column layout,
so large files can still be split across tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_overlap,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    get,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_replace,
    size,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from foldfit.functions.csv_text import decimal_number, split_fields
from foldfit.functions.numeric import is_finite, quoted
from foldfit.operators.lookup import join_lookup_table
from foldfit.session import with_default_settings
from foldfit.sources.csv_files import as_lines, text_scan_settings, with_line_order
from foldfit.sources.folders import Store, scratch_tables

_SPLIT_KEY_COLUMNS = ("source_file", "split_start")
_GENERATED_NAME_PATTERN = "[0-9a-f-]{32,}"


class NamedCsv:
    """CSV reader that accepts files with at least one of ``targets`` and no duplicate columns.

    ``files`` has one row per file: ``source_file``, ``names`` (header columns), ``n_lines``
    (excluding the header) and ``refusal`` (the rejection reason, or null if accepted).
    """

    def __init__(self, lines_df: DataFrame, targets: Sequence[str], store: Store):
        self._lines, self._store = lines_df, store
        self._splits = store(_describe_splits(lines_df))
        header_names = col("names")
        rejection_reason = when(
            ~arrays_overlap(header_names, lit(list(targets))),
            f"no column {' or '.join(targets)}",
        ).when(
            size(array_distinct(header_names)) < size(header_names),
            "a name is repeated",
        )
        first_splits_df = self._splits.where(col("lines_before") == 0)
        self.files = first_splits_df.select(
            "source_file", header_names, "n_lines", rejection_reason.alias("refusal")
        )
        self._is_accepted = rejection_reason.isNull()

    def require_all_accepted(self) -> None:
        if (
            rejected_file := self.files.where(~self._is_accepted)
            .orderBy("source_file")
            .first()
        ):
            raise ValueError(
                f"{rejected_file.source_file} is refused: {rejected_file.refusal}"
            )

    def count_names(self) -> dict[str, int]:
        """Count the accepted files containing each column, ordered by average column position."""
        accepted_df = self.files.where(self._is_accepted)
        grouped_by_name = accepted_df.select(
            posexplode("names").alias("position", "name")
        ).groupBy("name")
        counts = grouped_by_name.agg(
            avg("position").alias("place"), count("*").alias("n")
        ).collect()
        return {
            row.name: row.n
            for row in sorted(counts, key=lambda row: (row.place, row.name))
        }

    def totals(self) -> dict[str, int]:
        accepted_lines = when(self._is_accepted, col("n_lines"))
        agg_exprs = {
            "files_accepted": count_if(self._is_accepted),
            "files_refused": count_if(~self._is_accepted),
            "lines_in_accepted_files": zeroifnull(F.sum(accepted_lines)),
        }
        return dict(zip(agg_exprs, self.files.agg(*agg_exprs.values()).first()))

    def rows(
        self, numeric_columns: Sequence[str], string_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the accepted files, dropping lines whose field count differs from their header's.

        A value is null if it is empty, its column is missing from the file or, for
        ``numeric_columns``, it is not a finite decimal. The result also includes ``source_file``,
        ``has_number`` (whether the file has each numeric column) and ``row_address`` (a hash of
        the file path, line number and line).
        """
        header_names = col("names")
        requested_columns = [*numeric_columns, *string_columns]
        layouts_df = self._splits.where(self._is_accepted).select(
            _split_id().alias("split"),
            (col("lines_before") + 1 - col("first_place")).alias("shift"),
            size(header_names).alias("n_fields"),
            transform(
                lit(requested_columns),
                lambda name: array_position(header_names, name) - 1,
            )
            .cast("array<int>")
            .alias("positions"),
        )
        lines_df = self._lines.withColumn("split", _split_id())
        joined_df = join_lookup_table(
            lines_df,
            layouts_df,
            ["split"],
            4 * len(requested_columns) + 96,
            store=self._store,
        )

        line_no = col("place") + col("shift")
        # Strip generated IDs from the path so that hashes are stable when Spark rewrites the files.
        row_hash = xxhash64(
            regexp_replace("source_file", _GENERATED_NAME_PATTERN, ""), line_no, "line"
        )
        # explode() is a pushdown barrier, so each line is split and its numbers parsed only once.
        fields_df = joined_df.where(line_no > 1).withColumn(
            "fields", explode(array(split_fields(col("line"))))
        )
        numeric_positions = F.slice("positions", 1, len(numeric_columns))
        decimals = transform(
            numeric_positions, lambda pos: decimal_number(get("fields", pos))
        )
        finite_values = transform(decimals, lambda value: when(is_finite(value), value))
        parsed_df = fields_df.where(size("fields") == col("n_fields")).select(
            "source_file",
            "fields",
            "positions",
            row_hash.alias("row_address"),
            transform(numeric_positions, lambda pos: pos >= 0).alias("has_number"),
            explode(array(finite_values)).alias("numbers"),
        )
        value_exprs = [
            (
                f"get(numbers, {i})"
                if i < len(numeric_columns)
                else f"nullif(trim(get(fields, positions[{i}])), '')"
            )
            for i in range(len(requested_columns))
        ]
        aliased_exprs = (
            f"{expr} as {quoted(name)}"
            for expr, name in zip(value_exprs, requested_columns)
        )
        return parsed_df.selectExpr(
            "source_file", "row_address", "has_number", *aliased_exprs
        )


@contextmanager
def read_named_csv(
    spark: SparkSession, folder: str, targets: Sequence[str]
) -> Iterator[NamedCsv]:
    """Scan a folder recursively and yield a ``NamedCsv`` that is valid until the context exits."""
    # Line numbers are derived from two scans, which must partition the files identically even if
    # the cluster scales up between them.
    pinned_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with text_scan_settings(spark), with_default_settings(
        spark, pinned_settings
    ), scratch_tables(spark) as store:
        text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        yield NamedCsv(with_line_order(as_lines(text_df)), targets, store)


def _split_id() -> Column:
    return unhex(md5(concat_ws(" ", *_SPLIT_KEY_COLUMNS)))


def _describe_splits(lines_df: DataFrame) -> DataFrame:
    """Return each input split's start position, with its file's column names and line count."""
    projected_df = lines_df.select(*_SPLIT_KEY_COLUMNS, "place", "line")
    schema = projected_df.schema.toNullable().add("n", "long")
    batch_summaries_df = projected_df.mapInArrow(_summarize_split_batches, schema)
    splits_df = batch_summaries_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        F.sum("n").alias("n"),
        F.min("place").alias("first_place"),
        min_by("line", "place").alias("line"),
    )
    file_window = Window.partitionBy("source_file")
    ordered_window = file_window.orderBy("split_start")
    first_line_fields = transform(split_fields(col("line")), lambda name: trim(name))
    return splits_df.select(
        *_SPLIT_KEY_COLUMNS,
        "first_place",
        (F.sum("n").over(ordered_window) - col("n")).alias("lines_before"),
        (F.sum("n").over(file_window) - 1).alias("n_lines"),
        first(first_line_fields).over(ordered_window).alias("names"),
    )


def _summarize_split_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each split's first line and line count per batch, avoiding a sort-based aggregate."""
    for batch in filter(len, batches):
        run_ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in _SPLIT_KEY_COLUMNS)
        )
        run_lengths = np.diff(run_ends, prepend=0)
        yield batch.take(run_ends - run_lengths).append_column(
            "n", pa.array(run_lengths, pa.int64())
        )
