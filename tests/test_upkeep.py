"""Tests for forecasting, label table upserts and model refits."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from foldfit.columns import FEATURES
from foldfit.jobs import forecast, labels, monthly_models
from foldfit.operators.prepare import build_log_examples
from foldfit.operators.regression import fit
from foldfit.plans.recipes import VARIANTS
from foldfit.queries import upkeep
from foldfit.sources import folders
from foldfit.sources.models import load_model, save_model
from foldfit.sources.replay import split_by_arrival
from tests import brute_force, made_up
from tests.compare import assert_rows_equal, collect_rows, snapshot_folder


def test_forecasts_use_latest_version(tables):
    latest = brute_force.latest_versions(tables.pandas("incoming_articles"))
    predictions = brute_force.predict_deliveries(brute_force.fit(tables.usable), latest)
    expected = [
        (
            article_id,
            delivery_id,
            prediction,
            None if prediction is None else math.exp(prediction),
        )
        for article_id, delivery_id, prediction in zip(
            latest.article_id, latest.delivery_id, predictions
        )
    ]
    tables.check(upkeep.score_incoming_articles, expected)


@pytest.mark.parametrize("variant", VARIANTS)
def test_model_save_load_round_trip(spark, odd, tmp_path, variant):
    model = fit(build_log_examples(odd.frame("articles")), VARIANTS[variant])
    path = f"{tmp_path}/m.json"
    save_model(spark, model, path)
    loaded = load_model(spark, path)
    assert (loaded.features, loaded.by_term()) == (model.features, model.by_term())
    assert loaded.linear.coefficients == pytest.approx(
        model.linear.coefficients, rel=1e-12
    )
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)


def test_scoring_resolves_features_by_name_and_rejects_missing_columns(odd, tmp_path):
    model_path = f"{tmp_path}/model.json"
    deliveries = odd.frame("incoming_articles")
    forecast.train(odd.frame("articles"), model_path)
    reordered_df = deliveries.select(deliveries.columns[::-1])
    scores = forecast.score_latest_versions(
        reordered_df, model_path, f"{tmp_path}/scores"
    )
    odd.check(upkeep.score_incoming_articles, collect_rows(scores))
    with pytest.raises(ValueError, match="lacks these columns: topic_3"):
        forecast.score_latest_versions(
            deliveries.drop("topic_3"), model_path, f"{tmp_path}/none"
        )


def test_training_without_usable_rows_fails(odd, tmp_path):
    with pytest.raises(ValueError, match="no usable rows"):
        forecast.train(
            odd.frame("articles").where("shares <= 0"), f"{tmp_path}/model.json"
        )


@pytest.mark.parametrize("per_snapshot", [1, 2, 16])
def test_upserts_are_order_independent_idempotent_and_atomic(
    spark, odd, tmp_path, monkeypatch, per_snapshot
):
    labels_dir = str(tmp_path)
    early_df, late_df = split_by_arrival(odd.frame("share_readings"), "arrived_at", 2)
    with pytest.raises(FileNotFoundError):
        labels.upsert_readings(late_df, labels_dir)
    labels.initialize_labels(odd.frame("articles"), labels_dir)
    labels.upsert_readings(late_df, labels_dir, per_snapshot)
    committed_rows = collect_rows(labels.read_labels(spark, labels_dir))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "write_text", raise_interrupt)
        labels.upsert_readings(early_df, labels_dir)
    assert_rows_equal(
        collect_rows(labels.read_labels(spark, labels_dir)), committed_rows
    )

    labels.upsert_readings(early_df, labels_dir, per_snapshot)
    labels.upsert_readings(late_df, labels_dir, per_snapshot)
    assert len(list((tmp_path / "snapshots").iterdir())) == 1 + 3 // per_snapshot
    labels.initialize_labels(odd.frame("articles"), labels_dir)
    odd.check_sql(
        lambda *_: labels.read_labels(spark, labels_dir), upkeep.CURRENT_LABELS_SQL
    )


def test_refit_on_latest_shares(tables):
    articles = tables.pandas("articles")
    share_counts = brute_force.latest_share_counts(tables.pandas("share_readings"))
    articles["latest"] = articles.article_id.map(share_counts).fillna(articles.shares)
    samples = tables.usable, brute_force.usable(articles, target="latest")
    before, after = (brute_force.fit(sample).terms() for sample in samples)
    expected = [
        (term, before[term], after[term], *map(len, samples)) for term in before
    ]
    tables.check(upkeep.refit_on_latest_shares, expected, absolute=0)


def _fit_monthly_models_from_scratch(sample):
    months = np.array([date(ts.year, ts.month, 1) for ts in sample.rows.loaded_at])
    for month in set(months):
        train = sample[months <= month]
        if len(train) < 100:
            yield month, len(train), None, None, None
        else:
            model = brute_force.fit(train)
            yield month, len(train), model.intercept, model.coefficients, model.rmse(
                train
            )


def test_incremental_refit_matches_full_refit(tables):
    tables.check(
        upkeep.incremental_refit,
        _fit_monthly_models_from_scratch(tables.usable),
        absolute=0,
    )


def test_apply_loads_is_incremental_and_idempotent(spark, odd, tmp_path):
    articles = odd.frame("articles")
    models_dir = str(tmp_path)
    is_early = col("loaded_at") < made_up.START_TIME.replace(month=4)
    monthly_models.apply_loads(articles.where(is_early), models_dir)
    monthly_models.apply_loads(articles.where(~is_early), models_dir)
    files_before = snapshot_folder(tmp_path)
    monthly_models.apply_loads(articles, models_dir)
    assert snapshot_folder(tmp_path) == files_before
    actual_df = monthly_models.read_models(spark, models_dir)
    assert_rows_equal(
        collect_rows(actual_df), _fit_monthly_models_from_scratch(odd.usable)
    )


def test_apply_loads_backfills_missing_and_partial_months(spark, odd, tmp_path):
    articles = odd.frame("articles")
    models_dir = str(tmp_path)

    def loaded_between(start, end):
        start, end = (
            made_up.START_TIME.replace(month=month, day=day)
            for month, day in (start, end)
        )
        return (col("loaded_at") >= start) & (col("loaded_at") < end)

    without_march = loaded_between((1, 1), (5, 10)) & ~loaded_between((3, 1), (4, 1))
    counts = [monthly_models.apply_loads(articles.where(without_march), models_dir)]
    with pytest.raises(ValueError, match="2021-05 overlap"):
        monthly_models.apply_loads(
            articles.where(loaded_between((5, 5), (5, 20))), models_dir
        )
    counts.append(
        monthly_models.apply_loads(
            articles.where(loaded_between((5, 20), (6, 1))), models_dir
        )
    )
    assert counts[1]["rows_applied"] > 0 == counts[1]["rows_applied_before"]
    counts.append(monthly_models.apply_loads(articles, models_dir))
    assert sum(counts[2].values()) == articles.count() and all(counts[2].values())
    actual_df = monthly_models.read_models(spark, models_dir)
    assert_rows_equal(
        collect_rows(actual_df), _fit_monthly_models_from_scratch(odd.usable)
    )


def test_explanations_return_top_three_feature_contributions(tables):
    model = brute_force.fit(tables.usable)
    expected = []
    latest = brute_force.latest_versions(tables.pandas("incoming_articles"))
    for article_id, values in zip(latest.article_id, latest[list(FEATURES)].to_numpy()):
        if np.isfinite(values).all():
            contributions = model.scaler(values) * model.effects
            for rank, i in enumerate(
                np.argsort(-np.abs(contributions), kind="stable")[:3], 1
            ):
                expected.append(
                    (article_id, rank, FEATURES[i], values[i], contributions[i])
                )
    tables.check(upkeep.forecast_explanations, expected)
