"""Query tests on a small synthetic dataset, with manually computed expected results."""

import math
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foldfit.columns import FEATURES, MEASURES
from foldfit.queries import csv_input, exploration, features, streams, upkeep
from tests.compare import Tables, assert_rows_equal
from tests.made_up import START_TIME, make_csv_line, make_csv_header


def _make_measures(title_words):
    return {**dict.fromkeys(MEASURES, 1.0), "title_words": title_words}


def _article(article_id, site_id, url, title_words, shares):
    timestamps = {
        "published_at": START_TIME,
        "loaded_at": START_TIME - timedelta(days=article_id),
    }
    metadata = {"article_id": article_id, "site_id": site_id, **timestamps, "url": url}
    return {**metadata, **_make_measures(title_words), "shares": shares}


def _make_reading(reading_id, article_id, day, shares):
    timestamps = {
        "read_at": START_TIME + timedelta(days=day),
        "arrived_at": START_TIME - timedelta(days=day),
    }
    return {
        "reading_id": reading_id,
        "article_id": article_id,
        **timestamps,
        "shares": shares,
    }


def _make_archive(*files):
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]


@pytest.fixture(scope="module")
def few(spark, tmp_path_factory):
    """Build small tables in which ``title_words`` is the only non-constant measure.

    For seed 0, articles 1 to 3 are in the training set and article 4 is in the test set.
    """
    raw_lines = [
        make_csv_line(url, [1] * 59 + [shares]) for url, shares in zip("abc", (1, 8, 0))
    ]
    tables = {
        "articles": [
            _article(1, 1, "d", -2.0, 1),
            _article(2, 1, "h", 0.0, 10),
            _article(3, 1, "i", 2.0, 100),
            _article(4, 2, "a", 8.0, 5),
            _article(5, 2, "e", math.nan, 0),
            _article(6, None, "f", None, None),
            _article(7, None, "g", -math.inf, 7),
        ],
        "incoming_articles": [
            {"delivery_id": delivery_id, **_make_measures(title_words)}
            for delivery_id, title_words in ((1, 4.0), (2, 10.0), (2, 10.0), (3, None))
        ],
        "share_readings": [
            _make_reading(1, 1, 2, 20),
            _make_reading(2, 1, 2, 30),
            _make_reading(3, 1, 1, 99),
            _make_reading(4, 2, 5, -1),
            _make_reading(5, 9, 3, 4),
        ],
        "sites": [{"site_id": 1, "host": "one.example"}],
        "labelled_csv_lines": _make_archive(
            [make_csv_header("nl_shares"), raw_lines[0], "", "cut, 1"],
            [make_csv_header("shares, nl_shares").replace(" timedelta,", "")],
            ["url,a, b", "u,1,x", "v,2.5,"],
        ),
        "raw_csv_lines": _make_archive([make_csv_header("shares"), *raw_lines]),
    }
    folder = tmp_path_factory.mktemp("few")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    return Tables(spark, str(folder))


def _make_feature_vector(title_words, fill_value=1):
    return [title_words, *[fill_value] * 54]


LN10, ROOT_2997 = math.log(10), math.sqrt(2997)

# Maps each query to (n_keys, expected rows). Only result rows whose first n_keys values
# match an expected row are compared.
EXPECTED = {
    exploration.table_shape: (0, [(7, 65, 7, 4)]),
    exploration.describe_columns: (
        1,
        [("title_words", 4, 2, math.sqrt(56 / 3), -2, -0.5, 1, 3.5, 8)],
    ),
    exploration.column_quality_profile: (
        1,
        [("title_words", 1, 1, 1, 1, 1, 2, False), ("topic_0", 0, 0, 0, 0, 0, 7, True)],
    ),
    exploration.covariance_matrix: (
        2,
        [("title_words", "shares", 4, 2), ("topic_0", "shares", 6, 0)],
    ),
    exploration.min_abs_covariance: (0, [("timedelta", 0)]),
    exploration.site_share_profile: (
        0,
        [
            (1, "one.example", 3, 37, ROOT_2997, 1, 5.5, 10, 55, 100, LN10, LN10),
            (2, None, 1, 5, None, 5, 5, 5, 5, 5, math.log(5), None),
            (None, None, 1, 7, None, 7, 7, 7, 7, 7, math.log(7), None),
        ],
    ),
    features.model_table_prepare: (1, [(2, *_make_feature_vector(0), LN10)]),
    features.assemble_features: (
        1,
        [(1, _make_feature_vector(-2), 0), (3, _make_feature_vector(2), 2 * LN10)],
    ),
    features.scaler_statistics: (
        2,
        [(0, "title_words", 3, 0, 2), (0, "topic_0", 3, 1, 0)],
    ),
    features.standardize_features: (
        0,
        [
            (article_id, article_id < 4, _make_feature_vector(z_score, 0))
            for article_id, z_score in enumerate((-1, 0, 1, 4), 1)
        ],
    ),
    upkeep.incoming_feature_drift: (
        1,
        [
            ("title_words", 2, 5 / math.sqrt(56 / 3), math.sqrt(54 / 56), 1),
            ("topic_0", 3, None, None, 0),
        ],
    ),
    upkeep.merge_share_readings: (
        1,
        [
            (1, 30, START_TIME + timedelta(days=2), math.log(30), "updated"),
            (2, 10, None, LN10, "kept"),
            (5, 0, None, None, "kept"),
            (9, 4, START_TIME + timedelta(days=3), math.log(4), "inserted"),
        ],
    ),
    csv_input.csv_header_check: (
        1,
        [
            (1, 61, [], [], False, True, 3),
            (2, 61, ["timedelta"], ["shares"], True, False, 0),
        ],
    ),
    csv_input.csv_inferred_schema: (
        1,
        [(3, 1, "url", "string"), (3, 2, "a", "double"), (3, 3, " b", "string")],
    ),
    csv_input.csv_load_with_quarantine: (
        1,
        [(1, status, 1) for status in ("header", "loaded", "blank", "field_count")],
    ),
    csv_input.log_label_export: (0, [(1, "a", 0), (1, "b", math.log(8))]),
    streams.stream_csv_ingest: (0, [(1, 2, 1, math.log(8) / 2)]),
    streams.stream_monthly_describe: (
        2,
        [(date(2021, 1, 1), "title_words", 4, 2, math.sqrt(56 / 3), -2, 8, 2)],
    ),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_expected_rows(few, query):
    n_keys, expected = EXPECTED[query]
    keys = {row[:n_keys] for row in expected}
    assert_rows_equal([row for row in few.run(query) if row[:n_keys] in keys], expected)


def test_rank_correlation_and_first_rows(few):
    correlations = {
        name: (n, rho) for name, n, _, rho in few.run(exploration.label_correlations)
    }
    assert correlations["title_words"] == (4, pytest.approx(0.4))
    assert correlations[FEATURES[-1]] == (5, None)
    assert [row[0] for row in few.run(exploration.first_articles)] == [7, 6, 5, 4, 3]
