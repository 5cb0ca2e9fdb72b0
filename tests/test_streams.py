"""Test that streaming jobs match batch results regardless of batching, late data and restarts."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from foldfit.columns import DELIVERY_SCHEMA, READING_SCHEMA
from foldfit.jobs.forecast import train
from foldfit.queries import streams
from foldfit.sources.replay import deliver_batches
from foldfit.streaming import holdouts, monitor, scores, statistics
from foldfit.streaming.runner import StreamOptions
from tests import brute_force, made_up
from tests.compare import assert_rows_equal, delete_last_commit, collect_rows

STREAM_OPTIONS = StreamOptions(state_partitions=2)


@pytest.fixture
def model_file(odd, tmp_path):
    train(odd.frame("articles"), f"{tmp_path}/model.json")
    return f"{tmp_path}/model.json"


def _compute_holdout_errors(tables):
    return [
        (seed, len(train), len(test), model.rmse(train), model.rmse(test))
        for seed, train, test, model in tables.holdouts
    ]


def test_each_delivery_is_scored_once(tables):
    deliveries = tables.pandas("incoming_articles").drop_duplicates("delivery_id")
    predictions = brute_force.predict_deliveries(
        brute_force.fit(tables.usable, 3), deliveries
    )
    expected = zip(deliveries.delivery_id, deliveries.article_id, predictions)
    tables.check(streams.stream_score_incoming, expected)


def test_duplicates_are_not_rescored_after_restart(spark, odd, model_file, tmp_path):
    feed_df = odd.frame("incoming_articles")
    input_dir = f"{tmp_path}/in"
    output_dir = tmp_path / "out"
    original_conf = spark.conf.getAll
    for batch_df in (feed_df.where("delivery_id > 930"), feed_df):
        batch_df.write.mode("append").parquet(input_dir)
        scores.start_scoring(
            spark, input_dir, model_file, str(output_dir), STREAM_OPTIONS
        ).awaitTermination()
        delete_last_commit(output_dir)
    scored_ids = collect_rows(
        scores.read_scores(spark, str(output_dir)).select("delivery_id")
    )
    assert_rows_equal(
        scored_ids, collect_rows(feed_df.select("delivery_id").distinct())
    )
    assert spark.conf.getAll == original_conf


def test_streaming_holdout_errors_match_batch(tables):
    tables.check(streams.stream_holdout_errors, _compute_holdout_errors(tables))


def test_holdouts_are_idempotent_on_batch_replay(spark, odd, tmp_path):
    input_dir = f"{tmp_path}/in"
    output_dir = tmp_path / "out"
    options = StreamOptions(files_per_batch=2)
    for _ in deliver_batches(odd.frame("articles"), "article_id", input_dir, 2):
        holdouts.start_holdouts(
            spark, input_dir, str(output_dir), options
        ).awaitTermination()
        delete_last_commit(output_dir)
    actual_df = holdouts.read_holdouts(spark, str(output_dir)).drop(
        "intercept", "coefficients"
    )
    assert_rows_equal(collect_rows(actual_df), _compute_holdout_errors(odd))


def test_holdout_stream_processes_new_files_and_rejects_changed_seeds(
    spark, odd, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    query = holdouts.start_holdouts(
        spark, str(input_dir), output_dir, StreamOptions("200 milliseconds"), [3]
    )
    try:
        for _ in deliver_batches(
            odd.frame("articles"), "article_id", str(input_dir), 2
        ):
            # The first call may return after a trigger that listed files before the batch arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    actual_df = holdouts.read_holdouts(spark, output_dir).drop(
        "intercept", "coefficients"
    )
    assert_rows_equal(collect_rows(actual_df), _compute_holdout_errors(odd)[3:4])
    with pytest.raises(ValueError, match="other seeds"):
        holdouts.start_holdouts(spark, str(input_dir), output_dir)


def test_statistics_are_idempotent_on_batch_replay(spark, odd, tmp_path):
    input_dir = f"{tmp_path}/in"
    output_dir = tmp_path / "out"
    for _ in deliver_batches(odd.frame("articles"), "article_id", input_dir, 2):
        statistics.start_statistics(
            spark, input_dir, str(output_dir), STREAM_OPTIONS
        ).awaitTermination()
        delete_last_commit(output_dir)
    actual_df = statistics.read_statistics(spark, str(output_dir))
    odd.check_sql(lambda *_: actual_df, streams.MONTHLY_STATISTICS_SQL)


def _compute_daily_errors(tables):
    latest = brute_force.latest_versions(tables.pandas("incoming_articles"))
    latest = latest[latest.published_at.notna()]
    predictions = brute_force.predict_deliveries(brute_force.fit(tables.usable), latest)
    share_counts = brute_force.latest_share_counts(tables.pandas("share_readings"))
    errors_by_day = defaultdict(list)
    for article_id, published_at, prediction in zip(
        latest.article_id, latest.published_at, predictions
    ):
        if prediction is not None and article_id in share_counts:
            errors_by_day[published_at.date()].append(
                prediction - math.log(share_counts[article_id])
            )
    return [
        (day, len(e), sum(e) / len(e), brute_force.rms(e))
        for day, e in errors_by_day.items()
    ]


def test_streaming_daily_errors_match_batch(tables):
    tables.check(streams.stream_error_monitor, _compute_daily_errors(tables))


def test_single_article_update_writes_one_row_regardless_of_daily_volume(
    spark, odd, model_file, tmp_path
):
    versions_dir = f"{tmp_path}/versions"
    readings_dir = f"{tmp_path}/counts"
    output_dir = tmp_path / "out"
    template = made_up.deliveries()[1]
    article_ids = explode(sequence(lit(0).cast("bigint"), lit(4999)))
    # One forecast is so large that retracting it from a naive floating-point sum loses precision.
    title_words = when(col("article_id") == 7, 1e15).otherwise(col("title_words"))
    template_df = spark.createDataFrame([template], DELIVERY_SCHEMA)
    template_df.withColumn("article_id", article_ids).withColumn(
        "title_words", title_words
    ).write.parquet(versions_dir)
    reading_df = spark.createDataFrame(
        [(1, 0, made_up.START_TIME, made_up.START_TIME, 100)], READING_SCHEMA
    )
    reading_df.withColumn("article_id", article_ids).write.parquet(readings_dir)

    def run_monitor():
        query = monitor.start_monitor(
            spark,
            versions_dir,
            readings_dir,
            model_file,
            str(output_dir),
            STREAM_OPTIONS,
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    assert run_monitor() > 10
    corrected = dict(template, article_id=7, delivery_id=5000)
    spark.createDataFrame([corrected], DELIVERY_SCHEMA).write.mode("append").parquet(
        versions_dir
    )
    files_before = set(output_dir.rglob("*.parquet"))
    assert run_monitor() == 1
    assert (
        sum(
            len(pd.read_parquet(path))
            for path in set(output_dir.rglob("*.parquet")) - files_before
        )
        == 1
    )
    (prediction,) = brute_force.predict_deliveries(
        brute_force.fit(odd.usable), pd.DataFrame([template])
    )
    error = prediction - math.log(100)
    expected = [(template["published_at"].date(), 5000, error, abs(error))]
    assert_rows_equal(
        collect_rows(monitor.read_daily_errors(spark, str(output_dir))), expected
    )


def test_newer_versions_and_readings_replace_earlier_errors(
    spark, odd, model_file, tmp_path
):
    versions_dir = f"{tmp_path}/versions"
    readings_dir = f"{tmp_path}/counts"
    output_dir = tmp_path / "out"
    template = made_up.deliveries()[1]
    prediction = brute_force.predict_deliveries(
        brute_force.fit(odd.usable), pd.DataFrame([template])
    )[0]

    def to_timestamp(day):
        return made_up.START_TIME + timedelta(days=day - 1)

    def process_batch(new_versions, new_readings):
        """Append new records, run the monitor and return its (day, n, bias) rows.

        Versions are (article ID, edit day, publish day) tuples and readings are
        (article ID, reading ID, shares) tuples.
        """
        rows = [
            dict(
                template,
                article_id=article_id,
                edited_at=to_timestamp(edit_day),
                published_at=publish_day and to_timestamp(publish_day),
            )
            for article_id, edit_day, publish_day in new_versions
        ]
        spark.createDataFrame(rows, DELIVERY_SCHEMA).write.mode("append").parquet(
            versions_dir
        )
        rows = [
            (reading_id, article_id, to_timestamp(reading_id), to_timestamp(9), shares)
            for article_id, reading_id, shares in new_readings
        ]
        spark.createDataFrame(rows, READING_SCHEMA).write.mode("append").parquet(
            readings_dir
        )
        query = monitor.start_monitor(
            spark,
            versions_dir,
            readings_dir,
            model_file,
            str(output_dir),
            STREAM_OPTIONS,
        )
        query.awaitTermination()
        return collect_rows(
            monitor.read_daily_errors(spark, str(output_dir)).drop("rmse")
        )

    def expected_row(day, *shares):
        bias = prediction - sum(map(math.log, shares)) / len(shares)
        return date(2021, 1, day), len(shares), bias

    assert process_batch([], [(1, 2, 100), (2, 2, 200), (3, 2, 300), (4, 2, 400)]) == []
    initial = process_batch([(1, 2, 5), (2, 2, 5), (3, 2, 6), (4, 2, 8)], [])
    assert_rows_equal(
        initial, [expected_row(5, 100, 200), expected_row(6, 300), expected_row(8, 400)]
    )
    after_update = process_batch([(3, 3, 7), (2, 1, 20)], [(1, 3, 50), (2, 1, 999)])
    assert_rows_equal(
        after_update,
        [expected_row(5, 50, 200), expected_row(7, 300), expected_row(8, 400)],
    )
    delete_last_commit(output_dir)
    after_retraction = process_batch([(1, 4, None), (3, 4, 8)], [])
    assert_rows_equal(
        after_retraction, [expected_row(5, 200), expected_row(8, 300, 400)]
    )
