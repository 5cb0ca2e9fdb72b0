"""Tests for reading, validating, converting and ingesting CSV files. All data is synthetic."""

import json
import math
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from foldfit.columns import MEASURES, NUMERIC_COLUMNS
from foldfit.functions.csv_text import split_fields, parse_trailing_numbers
from foldfit.jobs.exploration import explore_files
from foldfit.jobs.export import export_log_labels, read_export
from foldfit.operators.csv_lines import infer_schemas, parse_lines
from foldfit.queries import csv_input
from foldfit.sources.csv_files import read_csv, read_lines, unpack_lines, write_csv
from foldfit.sources.tables import create_small_dataframe
from foldfit.streaming import ingest
from foldfit.streaming.runner import StreamOptions
from tests import brute_force, made_up
from tests.compare import (
    assert_rows_equal,
    delete_last_commit,
    new_work_folders,
    collect_rows,
)


@pytest.fixture
def raw_files(tmp_path):
    return made_up.write_csv_files(tmp_path / "in", "shares")


@pytest.fixture
def raw_lines():
    return [line for lines in made_up.csv_files("shares").values() for line in lines]


def _lines(spark, lines):
    return create_small_dataframe(spark, zip(lines), "line string")


def _get_rows_with_log_label(raw_lines):
    rows = brute_force.parse_labelled_lines(raw_lines).rows
    return [
        (*row[:-1], math.log(row[-1])) for row in rows.itertuples(False) if row[-1] > 0
    ]


def test_split_fields_strips_quotes_and_preserves_whitespace(spark):
    expected = {
        "": [""],
        "a, b,": ["a", " b", ""],
        '"a,b", "c" ,d': ["a,b", " c ", "d"],
        '"say ""so"", then",""': ['say "so", then', ""],
        'in"side,"open': ['in"side', '"open'],
    }
    fields_df = _lines(spark, expected).select("line", split_fields(col("line")))
    assert dict(collect_rows(fields_df)) == expected


def test_parses_only_decimal_numbers_from_fuzzed_fields(spark):
    tokens = [
        *"0123456789" * 3,
        *"+-.,,,eE d[]{}':/\t",
        "null",
        "true",
        "NaN",
        "Infinity",
        "0x",
    ]
    rng = random.Random(0)
    lines = {
        "u," + "".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(20_000)
    }
    lines |= {
        "u",
        "u," + "9" * 400,
        "u,0." + "3" * 2000,
        "u,-0",
        "u,1e-999",
        "u,[1,2]",
        "u,'1,2'",
    }

    def nullify_non_finite(values):
        return [
            value if value is not None and math.isfinite(value) else None
            for value in values
        ]

    parsed_df = _lines(spark, lines).select("line", parse_trailing_numbers(col("line")))
    for line, numbers in collect_rows(parsed_df):
        assert nullify_non_finite(numbers) == nullify_non_finite(
            map(brute_force.decimal, line.split(",")[1:])
        ), line


def test_parse_lines_assigns_first_matching_status(spark):
    filler_fields = ",1" * 58
    expected = {
        "  ": "blank",
        " url ,1": "header",
        f",1{filler_fields}": "field_count",
        f" ,,?{filler_fields}": "no_url",
        f"u,?, {filler_fields}": "missing_value",
        f"u,1,1e999{filler_fields}": "bad_number",
        f'"u,v", 1.,+.5E1{filler_fields}': "loaded",
        f"URL,1,1{filler_fields}": "loaded",
    }
    assert (
        dict(
            collect_rows(parse_lines(_lines(spark, expected)).select("line", "status"))
        )
        == expected
    )


def test_unpack_lines_preserves_line_order(spark, odd, tmp_path):
    unpack_lines(odd.frame("raw_csv_lines"), str(tmp_path))
    for file_id, lines in made_up.csv_files("shares").items():
        (part_file,) = (tmp_path / f"file_id={file_id}").glob("part-*")
        assert part_file.read_text(encoding="utf-8").split("\n") == [*lines, ""]
    assert (
        read_lines(spark, str(tmp_path)).count() == odd.frame("raw_csv_lines").count()
    )


def test_inferred_schema_matches_csv_reader(spark, tmp_path):
    lines = [
        "url,small,big, padded,real,text,none",
        "a,1,3000000000, 2,1e3,n/a,",
        "b,-2,1, 3,NaN,4,",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    schema = "file_id bigint, line_no bigint, line string"
    archive_df = create_small_dataframe(
        spark, ((1, *pair) for pair in enumerate(lines, 1)), schema
    )
    inferred_df = (
        infer_schemas(archive_df).orderBy("position").select("column_name", "data_type")
    )
    assert collect_rows(inferred_df) == read_csv(spark, str(tmp_path)).dtypes


def test_write_csv_round_trips_and_does_not_overwrite(spark, tmp_path):
    urls_df = create_small_dataframe(
        spark, zip([*made_up.EDGE_CASE_URLS, " padded "]), "url string"
    )
    write_csv(urls_df, f"{tmp_path}/out")
    assert_rows_equal(
        collect_rows(read_csv(spark, f"{tmp_path}/out")), collect_rows(urls_df)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(urls_df, f"{tmp_path}/out")


def test_export_round_trips_without_precision_loss(
    spark, raw_files, raw_lines, tmp_path
):
    report = export_log_labels(spark, raw_files, f"{tmp_path}/out")
    expected = _get_rows_with_log_label(raw_lines)
    assert_rows_equal(
        collect_rows(read_export(spark, f"{tmp_path}/out")),
        expected,
        rel=1e-15,
        absolute=0,
    )
    headers = [
        line.replace(" ", "") for line in raw_lines if line.split(",")[0] == "url"
    ]
    n_standard_headers = headers.count(made_up.make_csv_header("shares", ","))
    assert report.pop("unexpected_headers") == len(headers) - n_standard_headers > 0
    assert report["lines_used"] == len(expected) and sum(report.values()) == len(
        raw_lines
    )

    part_files = list((tmp_path / "out/labelled").glob("*.csv"))
    headers = {
        part_file.read_text(encoding="utf-8").partition("\n")[0]
        for part_file in part_files
    }
    assert headers == {made_up.make_csv_header("nl_shares", ",")}
    status_counts_df = (
        parse_lines(read_lines(spark, f"{tmp_path}/out/labelled"))
        .groupBy("status")
        .count()
    )
    assert dict(collect_rows(status_counts_df)) == {
        "header": len(part_files),
        "loaded": len(expected),
    }


def test_exploration_report_and_covariances_match_pandas(
    spark, raw_files, raw_lines, tmp_path
):
    report = explore_files(spark, raw_files, f"{tmp_path}/out")
    expected_pdf = brute_force.parse_complete_lines(raw_lines)
    covariances = expected_pdf[list(NUMERIC_COLUMNS)].cov()

    assert report == json.loads((tmp_path / "out/report.json").read_text())
    assert (report["rows"], report["columns"]) == expected_pdf.shape
    assert report["first_rows"] == expected_pdf.head().to_dict("records")
    assert report["weakest_covariance_with_shares"] == {
        "column_name": "avg_word_length",
        "abs_covariance": pytest.approx(covariances["shares"].abs().min()),
    }
    saved_df = spark.read.parquet(f"{tmp_path}/out/covariances").drop("n")
    assert_rows_equal(
        collect_rows(saved_df),
        [(*pair, value) for pair, value in covariances.stack().items()],
    )


@pytest.mark.parametrize("n_files", [1, 4])
def test_first_rows_are_independent_of_archive_partitioning(
    spark, tmp_path, many_partitions, n_files
):
    header = made_up.make_csv_header("shares")
    files = {
        file_id: [header, *made_up.make_valid_lines("shares", 2, file_id)]
        for file_id in range(2, 15)
    }
    rows = [
        (file_id, *pair)
        for file_id, lines in files.items()
        for pair in enumerate(lines, 1)
    ]
    archive_df = create_small_dataframe(
        spark, rows[::-1], "file_id bigint, line_no bigint, line string"
    )
    archive_df.repartition(n_files).write.parquet(f"{tmp_path}/raw_csv_lines.parquet")
    with new_work_folders(spark) as folders:
        csv_input.exploration_job(spark, str(tmp_path))
    report = json.loads((folders[0] / "report.json").read_text())
    assert [row["url"][-3:] for row in report["first_rows"]] == [
        "2/0",
        "2/1",
        "3/0",
        "3/1",
        "4/0",
    ]


def test_schema_inference_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_first_rows_report_invalid_numbers_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("u,NaN,1e999,?" + ",1" * 57)
    (first_row,) = explore_files(spark, f"{tmp_path}/a.csv", f"{tmp_path}/out")[
        "first_rows"
    ]
    assert [first_row[name] for name in MEASURES[:4]] == [None, None, None, 1]


@pytest.mark.parametrize("job", [explore_files, export_log_labels])
def test_jobs_reject_existing_output_folder(spark, raw_files, tmp_path, job):
    with pytest.raises(FileExistsError):
        job(spark, raw_files, str(tmp_path))


def test_ingest_is_idempotent_and_quarantines_invalid_lines(
    spark, raw_files, raw_lines, tmp_path
):
    output = tmp_path / "out"

    def run_ingest():
        options = StreamOptions(files_per_batch=4)
        ingest.start_ingest(
            spark, raw_files, str(output), True, options
        ).awaitTermination()

    run_ingest()
    delete_last_commit(output)
    late_lines = made_up.make_valid_lines("shares", 3, seed=20)
    (tmp_path / "in/late.csv").write_text(
        "\n".join([made_up.make_csv_header("shares"), *late_lines])
    )
    run_ingest()
    run_ingest()

    loaded_df = ingest.read_loaded(spark, str(output)).drop("source_file")
    assert loaded_df.columns == ["url", *MEASURES, "nl_shares"]
    assert_rows_equal(
        collect_rows(loaded_df), _get_rows_with_log_label(raw_lines + late_lines)
    )
    valid_indices = set(
        brute_force.parse_labelled_lines(raw_lines).rows.query("label > 0").index
    )
    invalid_lines = [
        line
        for i, line in enumerate(raw_lines)
        if i not in valid_indices and line.strip() and line.split(",")[0] != "url"
    ]
    quarantined_rows = collect_rows(ingest.read_quarantine(spark, str(output)))
    assert Counter(line for _, _, line in quarantined_rows) == Counter(invalid_lines)
    assert ("5.csv", "field_count", "u,short") in {
        (path.rpartition("/")[2], status, line)
        for path, status, line in quarantined_rows
    }
