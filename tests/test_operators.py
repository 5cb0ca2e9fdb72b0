"""Operator tests on edge-case data: skewed keys, ties, and extreme magnitudes."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    randn,
    spark_partition_id,
    sqrt,
    stddev,
    when,
)

from foldfit.columns import NUMERIC_COLUMNS
from foldfit.operators.correlation import compute_label_correlations
from foldfit.operators.covariance import covariance_matrix
from foldfit.operators.describe import describe
from foldfit.operators.errors import compute_calibration
from foldfit.operators.lookup import join_lookup_table
from foldfit.operators.prepare import assemble, build_log_examples
from foldfit.operators.profile import PROFILE_QUANTILES, compute_approx_statistics
from foldfit.operators.ranks import count_values, with_ranks
from foldfit.operators.summaries import collect_fold_moments, collect_total_moments
from foldfit.plans.splits import holdouts, is_train
from foldfit.queries import exploration
from foldfit.sources.tables import create_small_dataframe
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def awkward():
    rng, n_rows = np.random.default_rng(0), 3000
    normal = rng.normal(size=n_rows)
    return pd.DataFrame(
        {
            "normal": normal,
            "tight": 8e8 + rng.normal(size=n_rows),
            "one third zero": np.where(np.arange(n_rows) % 3, normal, -0.0),
            "two.clusters": np.resize([-1e-6, 1e6], n_rows) * rng.uniform(1, 2, n_rows),
            "any size": 10.0 ** rng.uniform(-100, 100, n_rows),
            "rising": np.arange(n_rows) // 7.0,
            "gaps": np.where(normal > 0.5, np.nan, rng.integers(4, size=n_rows)),
            "constant": 0.1,
            "single": np.where(np.arange(n_rows) == 5, 2.5, np.nan),
            "empty": np.nan,
        }
    )


def _replace_nan_with_none(values):
    return [None if math.isnan(value) else value for value in values]


def test_describe_matches_pandas(spark, awkward, many_partitions, any_ranking):
    expected = awkward.describe().T
    expected.loc["constant", "std"] = 0.0
    actual_df = describe(spark.createDataFrame(awkward), list(awkward))
    expected_rows = [
        (name, *_replace_nan_with_none(row)) for name, row in expected.iterrows()
    ]
    assert_rows_equal(collect_rows(actual_df), expected_rows, rel=1e-11, absolute=0)


def test_covariances_match_pandas(spark, awkward):
    pdf = awkward.drop(columns="constant")
    actual_df = covariance_matrix(spark.createDataFrame(pdf), list(pdf)).drop("n")
    matrix = (pdf - pdf.median()).cov()
    expected = [
        (a, b, *_replace_nan_with_none([matrix[a][b]])) for a in pdf for b in pdf
    ]
    assert_rows_equal(collect_rows(actual_df), expected, rel=1e-5)


@pytest.mark.parametrize("broadcast_bytes", [2**26, 2000])
def test_correlations_match_pandas(
    spark, awkward, many_partitions, any_ranking, broadcast_bytes
):
    label = awkward["one third zero"]
    non_constant_columns = list(awkward)[:-3]
    actual_df = compute_label_correlations(
        spark.createDataFrame(awkward), list(awkward), label.name, broadcast_bytes
    )
    expected = [
        ("constant", 3000, None, None),
        ("single", 1, None, None),
        ("empty", 0, None, None),
    ]
    for name in non_constant_columns:
        pair = pd.DataFrame({"value": awkward[name], "label": label}).dropna()
        ranks = pair.rank()
        correlations = pair.value.corr(pair.label), ranks.value.corr(ranks.label)
        expected.append((name, len(pair), *correlations))
    assert_rows_equal(collect_rows(actual_df), expected)


def test_ranks_continue_across_partitions_of_skewed_group(spark, many_partitions):
    rows = [((None, 1, 1, 1, 2, 3 + i % 40)[i % 6], i * 37 % 1000) for i in range(6000)]
    counts = count_values(
        create_small_dataframe(spark, rows, "site int, value int"), "site", "value"
    )
    ranked_df = with_ranks(counts, ["site"], ["value"]).select(
        "site", "value", "before", "total"
    )
    groups = {
        site: sorted(value for key, value in rows if key == site) for site in dict(rows)
    }
    expected = {
        (site, value, groups[site].index(value), len(groups[site]))
        for site, value in rows
    }
    assert_rows_equal(collect_rows(ranked_df), expected)
    assert len(ranked_df.inputFiles()) == 8


def test_calibration_splits_duplicate_rows_across_bins(spark):
    rows = [(1, 0.0, 0.0)] + [(2, 1.0, 3.0)] * 7 + [(3, 2.0, 2.0)] * 2
    predictions = create_small_dataframe(
        spark, rows, "id int, prediction double, label double"
    )
    bins = compute_calibration(predictions, "id", 3).select(
        "bin", "n", "mean_prediction"
    )
    assert_rows_equal(collect_rows(bins), [(1, 4, 0.75), (2, 3, 1.0), (3, 3, 5 / 3)])


@pytest.mark.parametrize("capacity", [1000, 5, 1])
def test_lookup_matches_left_join_for_any_broadcast_limit(
    spark, many_partitions, capacity
):
    keys = [7] * 200 + [None] * 100 + [999] * 150 + list(range(60)) * 2
    df = create_small_dataframe(spark, zip(keys), "key int")
    lookup_df = create_small_dataframe(
        spark, ((key, -key) for key in range(5, 80)), "key int, entry int"
    )
    expected = [(key, -key if key in range(5, 80) else None) for key in keys]
    assert_rows_equal(
        collect_rows(join_lookup_table(df, lookup_df, ["key"], 10, 10 * capacity)),
        expected,
    )


def test_null_join_keys_are_distributed_across_partitions(spark, many_partitions):
    df = spark.range(6000, numPartitions=6).select(when(col("id") % 3 > 0, col("id")))
    lookup_df = spark.range(100).withColumn("entry", -col("id"))
    joined_df = join_lookup_table(df.toDF("id"), lookup_df, ["id"], 10, 100)
    null_counts = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("id").isNull())
    )
    assert sorted(n for _, n in null_counts.collect() if n) == [333] * 4 + [334] * 2


def _assert_within_sketch_error(profile, pdf):
    for name, n, n_distinct, *quantiles in profile:
        values = pdf[name].to_numpy(float)
        values = values[np.isfinite(values)]
        exact_distinct = len(np.unique(values))
        assert n == len(values) and abs(n_distinct - exact_distinct) <= max(
            2, 0.05 * exact_distinct
        )
        for level, value in zip(PROFILE_QUANTILES.values(), quantiles):
            assert value in values
            assert np.sum(values < value) <= (level + 0.001) * n + 1
            assert np.sum(values <= value) >= (level - 0.001) * n - 1


def test_approx_describe_is_within_sketch_error(tables):
    profile = tables.run(exploration.approx_describe)
    assert sorted(row[0] for row in profile) == sorted(NUMERIC_COLUMNS)
    _assert_within_sketch_error(profile, tables.pandas("articles"))


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark):
    df = spark.range(400_000).toDF("rising").withColumn("tail", exp(randn(1)))
    _assert_within_sketch_error(
        collect_rows(compute_approx_statistics(df, df.columns)), df.toPandas()
    )


def test_tree_aggregation_of_moments_matches_pandas(spark, awkward, monkeypatch):
    monkeypatch.setattr("foldfit.operators.summaries._TASKS_PER_MERGE", 3)
    monkeypatch.setattr("foldfit.operators.summaries._LARGE_SCAN_BYTES", 0)
    pdf = awkward[["normal", "tight", "rising", "constant"]]
    moments = collect_total_moments(
        spark.createDataFrame(pdf).repartition(11), list(pdf)
    )
    assert moments.n == len(pdf) and moments.mean == pytest.approx(
        pdf.mean(), rel=1e-12
    )
    assert moments.stddev[:3] == pytest.approx(pdf.std()[:3], rel=1e-7)
    assert not moments.scatter[3].any()


def test_fold_moments_match_group_by_for_each_seed(spark):
    df = spark.range(500).select(col("id").alias("url"), sqrt("id").alias("x"))
    seeds = [40, 3, 12, 0, 7, 1, 99]
    for seed, folds in zip(seeds, collect_fold_moments(df, ["x"], holdouts(seeds))):
        expected_df = df.groupBy(is_train(seed)).agg(count("x"), avg("x"), stddev("x"))
        actual = [
            (i == 0, fold.n, *fold.mean, *fold.stddev) for i, fold in enumerate(folds)
        ]
        assert_rows_equal(actual, collect_rows(expected_df))


@pytest.mark.parametrize("seeds", [[], [1, 2, 1]])
def test_holdouts_reject_empty_or_duplicate_seeds(spark, seeds):
    with pytest.raises(ValueError, match="at least one seed and none twice"):
        holdouts(seeds)


def test_assemble_handles_mixed_numeric_types_and_special_column_names(spark):
    df = spark.sql("SELECT 1 AS `a.b`, 2.5 AS ` c`, 3F AS `d``e`, 1L AS shares")
    assert collect_rows(assemble(build_log_examples(df, ["a.b", " c", "d`e"]))) == [
        ([1, 2.5, 3], 0)
    ]


@pytest.mark.parametrize(
    "features, reason",
    [
        (["topic_0", "url"], "not numeric: url"),
        (["topic_0", "shares"], "leak the label: shares"),
        (["topic_9"], "lacks these columns: topic_9"),
        ([], "at least one feature"),
    ],
)
def test_invalid_features_are_rejected(odd, features, reason):
    with pytest.raises(ValueError, match=reason):
        build_log_examples(odd.frame("articles"), features)
