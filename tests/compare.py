"""Helpers for loading test tables outside Spark and comparing results row by row."""

import io
import math
import os
from contextlib import contextmanager, redirect_stdout
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests import brute_force

TABLE_NAMES = (
    "articles",
    "labelled_csv_lines",
    "raw_csv_lines",
    "mixed_csv_lines",
    "incoming_articles",
    "share_readings",
    "sites",
    "run_configs",
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class Tables:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def frame(self, name):
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def pandas(self, name) -> pd.DataFrame:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pandas()

    def dicts(self, name) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def run(self, query) -> list[tuple]:
        return collect_rows(self._result(query))

    def _result(self, query):
        result_df = query(self.spark, self.folder)
        plan = explain_plan(result_df)
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan
        return result_df

    def check(self, query, expected, **tolerances):
        assert_rows_equal(self.run(query), expected, **tolerances)

    def check_sql(self, query, sql):
        with duckdb.connect() as connection:
            for name in TABLE_NAMES:
                path = f"{self.folder}/{name}.parquet"
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
            relation = connection.sql(sql)
            columns = list(relation.columns)
            expected = relation.fetchall()
        result_df = self._result(query)
        assert result_df.columns == columns, f"{result_df.columns} != {columns}"
        assert_rows_equal(collect_rows(result_df), expected)

    @cached_property
    def usable(self) -> brute_force.Sample:
        return brute_force.usable(self.pandas("articles"))

    @cached_property
    def holdouts(self) -> list:
        """Return (seed, training rows, test rows, fitted model) for each seed."""
        folds = [(seed, *self.usable.split(seed)) for seed in range(10)]
        return [
            (seed, train, test, brute_force.fit(train)) for seed, train, test in folds
        ]


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _to_python_value(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(map(_to_python_value, value))
    return value.item() if isinstance(value, np.generic) else value


def _order(value):
    """Return a sort key that tolerates floating-point rounding differences."""
    if isinstance(value, tuple):
        return 1, tuple(map(_order, value))
    if isinstance(value, float):
        return 1, value if value.is_integer() else float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def _is_close(left, right, rel, absolute):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, rel, absolute) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=rel, abs_tol=absolute)
    return left == right


def assert_rows_equal(actual, expected, rel=1e-7, absolute=1e-10):
    """Assert that the rows match within tolerance, including duplicates and ignoring order."""
    actual, expected = (
        sorted(map(_to_python_value, rows), key=_order) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, rel, absolute
        ), f"{actual_row} != {expected_row}"


def snapshot_folder(folder) -> dict:
    """Map the path of every file under a folder to its contents."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@contextmanager
def new_work_folders(spark):
    """Yield a list that is filled on exit with the paths added to the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    new_paths = []
    existing_paths = set(checkpoint_dir.iterdir())
    yield new_paths
    new_paths.extend(set(checkpoint_dir.iterdir()) - existing_paths)


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output_dir / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
