"""Production model queries: batch scoring, drift monitoring, label upserts and retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from foldfit.columns import FEATURES
from foldfit.functions.dates import utc_month
from foldfit.jobs.forecast import score_latest_versions, train
from foldfit.jobs.labels import (
    compact_labels,
    upsert_readings,
    read_labels,
    initialize_labels,
)
from foldfit.jobs.monthly_models import apply_loads, read_models
from foldfit.operators.explanations import explain_forecasts
from foldfit.operators.profile import compute_drift
from foldfit.operators.relabel import coefficient_shift
from foldfit.queries import sql_parts as sql
from foldfit.queries.inputs import read_articles, read_examples
from foldfit.sources.folders import new_work_path
from foldfit.sources.replay import split_by_arrival
from foldfit.sources.tables import read_table


def score_incoming_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the full history, save the model, and forecast each new article's shares."""
    output_dir = new_work_path(spark, "forecast")
    train(read_articles(spark, sf_dir), f"{output_dir}/model.json")
    incoming_df = read_table(spark, sf_dir, "incoming_articles")
    return score_latest_versions(
        incoming_df, f"{output_dir}/model.json", f"{output_dir}/scores"
    )


def forecast_explanations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three largest feature contributions to each new article's forecast."""
    incoming_df = read_table(spark, sf_dir, "incoming_articles")
    return explain_forecasts(read_examples(spark, sf_dir), incoming_df, count=3)


def incoming_feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure per-feature drift between incoming articles and the training data."""
    incoming_df = read_table(spark, sf_dir, "incoming_articles")
    deduplicated_df = incoming_df.selectExpr("delivery_id", *FEATURES).distinct()
    drift_df = compute_drift(
        read_examples(spark, sf_dir).rows, deduplicated_df, FEATURES
    )
    return drift_df.withColumnRenamed("column_name", "feature")


FEATURE_DRIFT_SQL = f"""
    WITH history AS (
        SELECT column_name, avg(value) AS mean, min(value) AS low, max(value) AS high,
            CASE WHEN low < high THEN stddev_samp(value) END AS stddev
        FROM {sql.unpivot(sql.USABLE_ARTICLES, FEATURES)} GROUP BY 1
    )
    SELECT column_name AS feature, count(value) AS n, (avg(value) - mean) / stddev AS mean_shift,
        stddev_samp(value) / stddev AS stddev_ratio,
        count(*) FILTER (value < low OR value > high) AS n_outside
    FROM {sql.unpivot("(SELECT DISTINCT ON (delivery_id) * FROM incoming_articles)", FEATURES)}
    LEFT JOIN history USING (column_name) GROUP BY column_name, mean, stddev
"""


def merge_share_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all share readings into the label table in batches and return the final table."""
    labels_dir = new_work_path(spark, "labels")
    initialize_labels(read_articles(spark, sf_dir), labels_dir)
    for batch_df in split_by_arrival(
        read_table(spark, sf_dir, "share_readings"), "arrived_at", 3
    ):
        upsert_readings(batch_df, labels_dir)
    compact_labels(spark, labels_dir)
    return read_labels(spark, labels_dir)


CURRENT_LABELS_SQL = f"""
    SELECT article_id, current AS shares, read_at,
        ln(CASE WHEN current > 0 THEN current END) AS nl_shares,
        CASE WHEN read_at IS NULL THEN 'kept' WHEN known THEN 'updated'
            ELSE 'inserted' END AS origin
    FROM (
        SELECT article_id, coalesce(latest.shares, own.shares) AS current, read_at, known
        FROM (SELECT DISTINCT article_id, shares, true AS known FROM articles) own
        FULL JOIN {sql.LATEST_READINGS} latest USING (article_id)
    )
"""


def refit_on_latest_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare coefficients before and after updating shares from the latest readings."""
    return coefficient_shift(
        read_articles(spark, sf_dir), read_table(spark, sf_dir, "share_readings")
    )


def incremental_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit one model per monthly load, resuming from saved state for the second half of the loads."""
    articles_df = read_articles(spark, sf_dir)
    models_dir = new_work_path(spark, "monthly-models")
    median_month = articles_df.agg(
        percentile_approx(utc_month("loaded_at"), 0.5, 100)
    ).first()[0]
    apply_loads(articles_df, models_dir, open_month=median_month)
    apply_loads(articles_df, models_dir)
    return read_models(spark, models_dir)
