"""Tests for CSV files whose columns are resolved by header name. All data is synthetic."""

import csv
import json
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from foldfit.columns import MEASURES, UNUSED_MEASURES
from foldfit.jobs.holdout import run_named_holdout
from foldfit.jobs.merge_layouts import merge_layouts
from foldfit.queries import csv_input, holdout_jobs
from foldfit.session import overriding
from foldfit.sources.results import read_results, read_summary
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows


def _parse_csv_fields(line):
    return [
        field.strip(" ")
        for field in next(csv.reader([line], skipinitialspace=True)) or [""]
    ]


def _parse_finite_number(field):
    value = brute_force.decimal(field or "")
    return value if value is not None and math.isfinite(value) else None


def _parse_accepted_files(tables, archive, target_columns):
    """Yield each accepted file's id, column names, and records as dictionaries.

    A file is accepted if its header has a target column and no duplicate names.
    Lines with the wrong field count are skipped.
    """
    files = defaultdict(dict)
    for row in tables.dicts(archive):
        files[row["file_id"]][row["line_no"]] = _parse_csv_fields(row["line"])
    for file_id, lines in files.items():
        header = lines.pop(1, [])
        if target_columns & set(header) and len(set(header)) == len(header):
            complete_rows = [
                fields for fields in lines.values() if len(fields) == len(header)
            ]
            yield file_id, header, [
                dict(zip(header, fields)) for fields in complete_rows
            ]


def _merge_accepted_rows(tables):
    files = _parse_accepted_files(tables, "mixed_csv_lines", {"shares", "nl_shares"})
    for file_id, header, records in files:
        for record in records:
            label = _parse_finite_number(record.get("nl_shares"))
            shares = _parse_finite_number(record.get("shares")) or 0
            if "nl_shares" not in header and shares > 0:
                label = math.log(shares)
            if label is not None:
                measures = [_parse_finite_number(record.get(name)) for name in MEASURES]
                yield file_id, record.get("url") or None, measures, label


@pytest.fixture
def two_layouts(tmp_path):
    """Write two keyless CSV files drawn from one linear model, with different column orders."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)), columns=["a", "b", "rare"])
    pdf["note"] = "x, y"
    pdf["y"] = 1 + 2 * pdf.a - 3 * pdf.b + rng.normal(scale=0.01, size=600)
    (tmp_path / "in").mkdir()
    pdf[:300][["a", "b", "rare", "note", "y"]].to_csv(
        tmp_path / "in/first.csv", index=False
    )
    second_csv = pdf[300:][["y", "note", "b", "a"]].to_csv(index=False)
    (tmp_path / "in/second.csv").write_text(second_csv + "1,cut short\n?,x,1,1\n")
    return f"{tmp_path}/in"


def test_merged_layouts(tables):
    tables.check(csv_input.merge_csv_layouts, _merge_accepted_rows(tables))


def test_layout_is_preserved_across_part_files(odd, monkeypatch, many_partitions):
    monkeypatch.setattr("foldfit.sources.csv_files._LINES_PER_PART", 25)
    odd.check(csv_input.merge_csv_layouts, _merge_accepted_rows(odd))


def test_merge_reports_validation_results_per_file(spark, tmp_path):
    files = {
        "both.csv": "shares, nl_shares, desk\n5, 2, a\n5, , b\n5\n",
        "twice.csv": "shares,shares\n1,1\n",
        "upper.csv": "SHARES\n1\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    merged_df = merge_layouts(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert merged_df.columns == ["source_file", "url", *MEASURES, "nl_shares"]
    assert collect_rows(merged_df.select("url", "timedelta", "nl_shares")) == [
        (None, None, 2)
    ]

    report = json.loads((tmp_path / "out/report.json").read_text())
    assert report == {
        "files_accepted": 1,
        "files_refused": 2,
        "lines_used": 1,
        "lines_skipped": 2,
    }
    file_report_df = spark.read.parquet(f"{tmp_path}/out/files").orderBy("source_file")
    assert collect_rows(
        file_report_df.select("refusal", "absent_names", "unknown_names")
    ) == [
        (None, ["url", *MEASURES], ["desk"]),
        ("a name is repeated", None, None),
        ("no column shares or nl_shares", None, None),
    ]


def test_keyless_holdouts_use_every_labelled_file(tables):
    archives = ("labelled_csv_lines", "mixed_csv_lines")
    files = [
        file
        for name in archives
        for file in _parse_accepted_files(tables, name, {"nl_shares"})
    ]
    common_columns = set.intersection(*(set(header) for _, header, _ in files))
    features = sorted(common_columns - {"url", "shares", "nl_shares", *UNUSED_MEASURES})
    columns = [*features, "nl_shares"]
    values = [
        [_parse_finite_number(record[name]) for name in columns]
        for _, _, records in files
        for record in records
    ]
    pdf = pd.DataFrame(values, columns=columns).dropna()
    sample = brute_force.Sample(pdf, pdf[features].to_numpy(), pdf.nl_shares.to_numpy())
    full_rmse = brute_force.fit(sample).rmse(sample)
    n = len(sample)

    result = tables.run(holdout_jobs.holdout_job_keyless)
    expected = [(seed, len(features), n, full_rmse) for seed in range(10)]
    assert_rows_equal([(*row[:3], row[-1]) for row in result], expected)
    assert len({row[5] for row in result}) == 10
    for *_, n_train, n_test, train_rmse, test_rmse, _ in result:
        assert n_train + n_test == n and abs(n_train - 0.7 * n) < 2.5 * math.sqrt(n)
        assert (
            n_train * train_rmse**2
            <= n * full_rmse**2
            <= n_train * train_rmse**2 + n_test * test_rmse**2
        )


def test_columns_align_by_name_and_folds_are_independent_of_partitioning(
    spark, two_layouts, tmp_path
):
    errors_df = run_named_holdout(
        spark, two_layouts, f"{tmp_path}/out", "y", ["note"], seeds=[0, 1]
    )
    report = json.loads((tmp_path / "out/report.json").read_text())
    assert report["seed 1"] == pytest.approx(
        {"a": 2, "b": -3, "intercept": 1}, abs=0.01
    )
    assert (set(report["schema"]), report["names_not_in_all_files"]) == (
        {"a", "b", "y"},
        ["rare"],
    )
    assert (report["rows_used"], report["rows_skipped"]) == (600, 2)
    saved_df = read_results(spark, f"{tmp_path}/out").select("seed", "test_rmse")
    assert_rows_equal(
        collect_rows(saved_df), collect_rows(errors_df.select("seed", "test_rmse"))
    )
    assert read_summary(spark, f"{tmp_path}/out").count() == 5

    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        rerun_df = run_named_holdout(
            spark, two_layouts, f"{tmp_path}/2", "y", ["note"], seeds=[0, 1]
        )
    assert_rows_equal(collect_rows(rerun_df), collect_rows(errors_df))


def test_named_holdout_rejects_existing_output_and_invalid_input(
    spark, two_layouts, tmp_path
):
    with pytest.raises(FileExistsError):
        run_named_holdout(spark, two_layouts, str(tmp_path), "y")
    with pytest.raises(ValueError, match="not numeric: note"):
        run_named_holdout(spark, two_layouts, f"{tmp_path}/out", "y")
    (tmp_path / "in/raw.csv").write_text("a,b,shares\n1,2,3\n")
    with pytest.raises(ValueError, match="raw.csv is refused: no column y"):
        run_named_holdout(spark, two_layouts, f"{tmp_path}/out", "y", ["note"])
    assert not (tmp_path / "out").exists()
