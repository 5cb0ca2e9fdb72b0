"""Tests for the holdout job's error metrics, output files, and rerun and resume behaviour."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from foldfit.columns import FEATURES, MEASURES
from foldfit.jobs import resume
from foldfit.jobs.configured import run_configured
from foldfit.jobs.holdout import compare_saved_results, run_holdout, run_table_holdout
from foldfit.queries import holdout_jobs
from foldfit.sources import folders
from foldfit.sources.csv_files import read_csv
from foldfit.sources.results import read_results
from tests import brute_force, made_up
from tests.brute_force import holdout_errors
from tests.compare import assert_rows_equal, collect_rows, snapshot_folder


@pytest.fixture
def inputs(tmp_path):
    return made_up.write_csv_files(tmp_path / "in", "nl_shares")


@pytest.fixture
def sample():
    files = made_up.csv_files("nl_shares").values()
    return brute_force.parse_labelled_lines(line for lines in files for line in lines)


def _compute_errors_per_seed(tables, components=None):
    sample = brute_force.parse_labelled_lines(tables.pandas("labelled_csv_lines").line)
    return [holdout_errors(*sample.split(seed), components) for seed in range(10)]


def _read_csv_rows(folder: Path):
    text = "".join(path.read_text() for path in folder.glob("*.csv"))
    return list(csv.reader(text.splitlines()))


@pytest.mark.parametrize(
    "query, components",
    [
        (holdout_jobs.holdout_job_plain, None),
        (holdout_jobs.holdout_job_scaled, None),
        (holdout_jobs.holdout_job_pca, 3),
    ],
)
def test_variant_rmse_matches_reference(tables, query, components):
    result = tables.run(query)
    expected = [
        (seed, *errors)
        for seed, errors in enumerate(_compute_errors_per_seed(tables, components))
    ]
    assert_rows_equal(
        [(seed, train_rmse, test_rmse) for train_rmse, test_rmse, _, seed in result],
        expected,
    )
    assert all(time_ms > 0 for _, _, time_ms, _ in result)


def test_seed_runtime_is_scan_time_plus_fit_time(spark, inputs, tmp_path, monkeypatch):
    fake_clock = SimpleNamespace(monotonic=iter([10, 12, 20, 20.25, 30, 30.5]).__next__)
    monkeypatch.setattr("foldfit.jobs.holdout.time", fake_clock)
    run_holdout(spark, inputs, f"{tmp_path}/out/plain", seeds=[0, 1])
    timings_df = read_results(spark, f"{tmp_path}/out/plain").select("seed", "time_ms")
    assert collect_rows(timings_df) == [(0, 2250), (1, 2500)]
    assert (
        compare_saved_results(spark, f"{tmp_path}/out", ["plain"]).first().mean_time_ms
        == 2375
    )


def test_rmse_from_raw_files_matches_reference(tables):
    rows = brute_force.parse_labelled_lines(tables.pandas("raw_csv_lines").line).rows
    sample = brute_force.usable(rows, target="label")
    result = tables.run(holdout_jobs.holdout_job_from_raw_files)
    expected = [(seed, *holdout_errors(*sample.split(seed))) for seed in range(10)]
    assert_rows_equal(
        [(seed, train_rmse, test_rmse) for train_rmse, test_rmse, _, seed in result],
        expected,
    )


def test_table_holdout_accepts_padded_csv_with_custom_schema(spark, tmp_path):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        dict(url=range(80), a=rng.integers(9, size=80), b=rng.random(80))
    )
    pdf["y"] = pdf.a - pdf.b + rng.normal(size=80)
    lines = [f"{row.url}, text, {row.a}, {row.b}, {row.y}" for row in pdf.itertuples()]
    lines = ["page.id, note, a, b, y", *lines, "80, text,, 1, 1"]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    input_df = read_csv(spark, f"{tmp_path}/in.csv")

    with pytest.raises(ValueError, match="not numeric: note"):
        run_table_holdout(input_df, f"{tmp_path}/out", " y", "page.id")
    report = run_table_holdout(
        input_df, f"{tmp_path}/out", " y", "page.id", drop=["note", " absent"]
    )
    assert (list(report["schema"]), report["rows_skipped"]) == (["a", "b", "y"], 1)
    sample = brute_force.Sample(pdf, pdf[["a", "b"]].to_numpy(), pdf.y.to_numpy())
    expected = [(*holdout_errors(*sample.split(seed)), seed) for seed in range(10)]
    assert_rows_equal(
        collect_rows(read_results(spark, f"{tmp_path}/out").drop("time_ms")), expected
    )


def test_summary(tables):
    test_rmses = np.array(_compute_errors_per_seed(tables))[:, 1]
    statistics = (
        10,
        test_rmses.mean(),
        test_rmses.std(ddof=1),
        test_rmses.min(),
        test_rmses.max(),
    )
    expected = zip(("count", "mean", "stddev", "min", "max"), statistics)
    tables.check(holdout_jobs.holdout_job_summary, expected)


def test_resumed_run_rmse_matches_single_run(tables):
    expected = [
        (seed, *errors, 1 + seed // 5)
        for seed, errors in enumerate(_compute_errors_per_seed(tables))
    ]
    tables.check(holdout_jobs.holdout_job_resume, expected)


def test_saved_variant_comparison(tables):
    expected = []
    for variant, components in (("def", None), ("std", None), ("pca", 3)):
        train_rmses, test_rmses = np.transpose(
            _compute_errors_per_seed(tables, components)
        )
        expected.append(
            (
                variant,
                train_rmses.mean(),
                test_rmses.mean(),
                np.median(test_rmses),
                min(test_rmses),
                max(test_rmses),
            )
        )
    assert_rows_equal(
        [row[:-1] for row in tables.run(holdout_jobs.saved_results_comparison)],
        expected,
    )


def test_configured_runs(tables):
    sample = brute_force.usable(tables.pandas("articles"), MEASURES)
    expected = []
    for config in tables.dicts("run_configs"):
        dropped_columns = {
            name.strip().lower() for name in config["drop_columns"] or [] if name
        }
        feature_indices = [
            i for i, name in enumerate(MEASURES) if name not in dropped_columns
        ]
        k = (
            (3 if config["pca_k"] is None else config["pca_k"])
            if config["do_pca"]
            else None
        )
        if feature_indices and (k is None or 1 <= k <= len(feature_indices)):
            for seed in range(10):
                folds = sample.columns(feature_indices).split(seed)
                expected.append((config["config_id"], seed, *holdout_errors(*folds, k)))
    tables.check(holdout_jobs.configured_holdout_runs, expected)


def test_configured_runs_report_problems_and_summaries(spark, odd, tmp_path):
    run_configured(odd.frame("articles"), odd.frame("run_configs"), f"{tmp_path}/out")
    problems = {tuple(row) for row in _read_csv_rows(tmp_path / "out/problems")}
    assert problems == {
        ("config_id", "problem", "detail"),
        ("2", "unknown drop name", "no_such_column"),
        ("2", "unknown drop name", ""),
        ("5", "rejected", "pca_k is 0, outside 1 to 55"),
        ("6", "rejected", "pca_k is 56, outside 1 to 55"),
        ("7", "rejected", "no feature is left"),
    }
    summary_df = spark.read.parquet(f"{tmp_path}/out/summary").select(
        "config_id", "count"
    )
    assert_rows_equal(
        collect_rows(summary_df), [(config_id, 10) for config_id in (1, 2, 3, 4, 8)]
    )


def test_writes_results_summary_and_report(spark, inputs, sample, tmp_path):
    output = tmp_path / "out"
    report = run_holdout(spark, inputs, str(output))

    results = _read_csv_rows(output / "results")
    assert [row[3] for row in results] == [str(seed) for seed in range(10)]
    assert [float(text) for text in results[4][:2]] == pytest.approx(
        holdout_errors(*sample.split(4))
    )
    summary = _read_csv_rows(output / "summary")
    assert [row[0] for row in summary] == ["count", "mean", "stddev", "min", "max"]

    assert report == json.loads((output / "report.json").read_text())
    assert report["schema"] == dict.fromkeys([*FEATURES, "nl_shares"], "double")
    n_lines = sum(map(len, made_up.csv_files("nl_shares").values()))
    assert report["lines_used"] == len(sample)
    assert report["lines_skipped"] + report["header_lines"] == n_lines - len(sample)
    assert report["seed 4"] == pytest.approx(
        brute_force.fit(sample.split(4)[0]).terms()
    )


def test_reported_coefficients_apply_to_transformed_features(
    spark, inputs, sample, tmp_path
):
    model = brute_force.fit(sample.split(0)[0])
    scaled_terms = run_holdout(
        spark, inputs, f"{tmp_path}/scaled", "scaled", seeds=[0]
    )["seed 0"]
    assert list(scaled_terms.values()) == pytest.approx([*model.effects, model.level])
    pca_terms = run_holdout(spark, inputs, f"{tmp_path}/pca", "pca", seeds=[0])[
        "seed 0"
    ]
    assert list(pca_terms) == ["pc1", "pc2", "pc3", "intercept"]


def test_rejects_existing_output_without_modifying_it(spark, inputs, tmp_path):
    (tmp_path / "out/results").mkdir(parents=True)
    (tmp_path / "out/results/earlier.csv").write_text("1,1,1,1\n")
    before = snapshot_folder(tmp_path)
    for job in (run_holdout, resume.resume_holdout):
        with pytest.raises(FileExistsError):
            job(spark, inputs, f"{tmp_path}/out")
    assert snapshot_folder(tmp_path) == before


def test_rejects_unknown_variant(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="unknown variant"):
        run_holdout(spark, inputs, f"{tmp_path}/out", "whitened")


@pytest.mark.parametrize("n_lines", [None, 0, 1])
def test_job_fails_on_empty_fold(spark, tmp_path, n_lines):
    (tmp_path / "in").mkdir()
    if n_lines is not None:
        lines = [
            made_up.make_csv_header("nl_shares"),
            *made_up.make_valid_lines("nl_shares", n_lines, seed=1),
        ]
        (tmp_path / "in/few.csv").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="empty fold"):
        run_holdout(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_resume_skips_completed_seeds(spark, inputs, sample, tmp_path, monkeypatch):
    output = f"{tmp_path}/out"
    scanned_seeds = []
    original_scan = resume.scan_input

    def record_scan(spark, folder, seeds, **options):
        scanned_seeds.append(list(seeds))
        return original_scan(spark, folder, seeds, **options)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(resume, "scan_input", record_scan)
    assert not resume.resume_holdout(spark, inputs, output, max_scans=1)
    # The second attempt writes its rows, but is interrupted before writing the completion marker.
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "write_text", raise_interrupt)
        resume.resume_holdout(spark, inputs, output)
    assert resume.read_completed_seeds(spark, output).count() == 5
    assert not (tmp_path / "out/results").exists()

    assert resume.resume_holdout(spark, inputs, output)
    assert scanned_seeds == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9], [5, 6, 7, 8, 9]]
    saved_rows = [
        (int(row[3]), float(row[1])) for row in _read_csv_rows(tmp_path / "out/results")
    ]
    assert_rows_equal(
        saved_rows,
        [(seed, holdout_errors(*sample.split(seed))[1]) for seed in range(10)],
    )
    assert _read_csv_rows(tmp_path / "out/summary")[0] == ["count", "10"]

    before = snapshot_folder(tmp_path)
    assert resume.resume_holdout(spark, inputs, output)
    assert len(scanned_seeds) == 3 and snapshot_folder(tmp_path) == before
    with pytest.raises(ValueError, match="another job"):
        resume.resume_holdout(spark, inputs, output, "pca")
