"""Queries that backfill the streaming jobs by replaying stored feeds.

After each batch lands in its input directory, a job resumes from its checkpoint, processes the
available data and stops, as it would in a scheduled run.
"""

from contextlib import AbstractContextManager
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from foldfit.columns import LABEL, NUMERIC_COLUMNS
from foldfit.jobs.forecast import train
from foldfit.queries import sql_parts as sql
from foldfit.queries.inputs import read_articles
from foldfit.sources.csv_files import unpack_lines, unpacked_file_id
from foldfit.sources.folders import scratch_folder, new_work_path
from foldfit.sources.replay import Replay, split_by_arrival, replay
from foldfit.sources.tables import read_table, table_path
from foldfit.streaming import holdouts, ingest, monitor, scores, statistics
from foldfit.streaming.runner import StreamOptions

_REPLAY_BATCHES = 3


def _replay_table(
    spark: SparkSession, sf_dir: str, table: str, arrival: str
) -> AbstractContextManager[Replay]:
    return replay(spark, table_path(sf_dir, table), arrival, _REPLAY_BATCHES)


def _stream_options(spark: SparkSession) -> StreamOptions:
    """Return stream options with one state store partition per core."""
    return StreamOptions(state_partitions=spark.sparkContext.defaultParallelism)


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw CSV files incrementally and count the loaded and rejected lines per file."""
    archive_df = read_table(spark, sf_dir, "raw_csv_lines")
    output_dir = new_work_path(spark, "ingest")
    with scratch_folder(spark) as input_dir:
        for batch_df in split_by_arrival(archive_df, "file_id", _REPLAY_BATCHES):
            unpack_lines(batch_df, input_dir)
            ingest.run_ingest(spark, input_dir, output_dir, raw=True, any_header=True)
    outcome = col("outcome")
    return (
        ingest.read_all_lines(spark, output_dir)
        .where(outcome != ingest.IGNORED)
        .groupBy(unpacked_file_id().alias("file_id"))
        .agg(
            count_if(outcome == ingest.LOADED).alias("n_loaded"),
            count_if(outcome == ingest.QUARANTINED).alias("n_rejected"),
            avg(LABEL).alias("mean_nl_shares"),
        )
    )


INGESTED_FILES_SQL = f"""
    SELECT file_id, count(shares) AS n_loaded, count(*) - count(shares) AS n_rejected,
        avg(ln(shares)) AS mean_nl_shares
    FROM (
        SELECT file_id,
            CASE WHEN status = 'loaded' AND numbers[60] > 0 THEN numbers[60] END AS shares
        FROM {sql.parsed_lines("raw_csv_lines")} WHERE status NOT IN ('blank', 'header')
    ) GROUP BY 1
"""


def stream_score_incoming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each incoming article version once with a saved principal component regression."""
    output_dir = new_work_path(spark, "scoring")
    model_path = f"{output_dir}/model.json"
    train(read_articles(spark, sf_dir), model_path, "pca")
    with _replay_table(spark, sf_dir, "incoming_articles", "arrived_at") as feed:
        for _ in feed.deliveries:
            query = scores.start_scoring(
                spark, feed.inbox, model_path, output_dir, _stream_options(spark)
            )
            query.awaitTermination()
    return scores.read_scores(spark, output_dir)


def stream_monthly_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally compute column statistics per publication month, including all late data."""
    output_dir = new_work_path(spark, "monthly-statistics")
    with _replay_table(spark, sf_dir, "articles", "loaded_at") as feed:
        for _ in feed.deliveries:
            query = statistics.start_statistics(
                spark, feed.inbox, output_dir, _stream_options(spark)
            )
            query.awaitTermination()
    return statistics.read_statistics(spark, output_dir)


MONTHLY_STATISTICS_SQL = f"""
    SELECT date_trunc('month', make_timestamp(epoch_us(published_at)))::DATE AS published_month,
        column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
        min(value) AS min_value, max(value) AS max_value, covar_samp(value, shares) AS cov_shares
    FROM {sql.unpivot("articles", NUMERIC_COLUMNS, "published_at, shares")}
    WHERE published_at IS NOT NULL GROUP BY 1, 2
"""


def stream_holdout_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the sizes and errors of the ten holdout splits as labelled articles arrive."""
    output_dir = new_work_path(spark, "running-holdouts")
    with _replay_table(spark, sf_dir, "articles", "loaded_at") as feed:
        for _ in feed.deliveries:
            query = holdouts.start_holdouts(
                spark, feed.inbox, output_dir, _stream_options(spark)
            )
            query.awaitTermination()
    return holdouts.read_holdouts(spark, output_dir).drop("intercept", "coefficients")


def stream_error_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track prediction error by publication date as article versions and share counts arrive."""
    output_dir = new_work_path(spark, "monitor")
    model_path = f"{output_dir}/model.json"
    train(read_articles(spark, sf_dir), model_path)
    with (
        _replay_table(
            spark, sf_dir, "incoming_articles", "arrived_at"
        ) as articles_feed,
        _replay_table(spark, sf_dir, "share_readings", "arrived_at") as readings_feed,
    ):
        options = _stream_options(spark)
        for _ in zip_longest(articles_feed.deliveries, readings_feed.deliveries):
            query = monitor.start_monitor(
                spark,
                articles_feed.inbox,
                readings_feed.inbox,
                model_path,
                output_dir,
                options,
            )
            query.awaitTermination()
    return monitor.read_daily_errors(spark, output_dir)
