"""Train on historical articles and predict shares for unlabelled articles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from foldfit.operators.latest import get_latest_records, version_struct
from foldfit.operators.prepare import build_log_examples
from foldfit.operators.regression import fit
from foldfit.operators.scoring import with_prediction
from foldfit.plans.recipes import get_recipe
from foldfit.sources.folders import require_paths_absent, write_table
from foldfit.sources.models import load_model, save_model


def train(articles: DataFrame, model_file: str, variant: str = "plain") -> None:
    """Fit a model of log shares on all valid articles and save it to a new file."""
    recipe = get_recipe(variant)
    require_paths_absent(articles.sparkSession, model_file)
    save_model(
        articles.sparkSession, fit(build_log_examples(articles), recipe), model_file
    )


def score_latest_versions(
    deliveries: DataFrame, model_file: str, output_folder: str
) -> DataFrame:
    """Write and return the saved model's prediction for the latest version of each article.

    The prediction is null if that version has a missing feature. Versions are scored before
    deduplication, so four columns are shuffled instead of sixty.
    """
    scored = with_prediction(
        deliveries, load_model(deliveries.sparkSession, model_file)
    )
    predictions = get_latest_records(scored, version_struct("prediction")).select(
        "article_id",
        "delivery_id",
        "prediction",
        exp("prediction").alias("predicted_shares"),
    )
    return write_table(predictions, output_folder)
