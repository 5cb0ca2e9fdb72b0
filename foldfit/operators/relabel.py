"""Measure how a model changes when it is refitted on the latest share counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, log, when

from foldfit.columns import FEATURES, SHARES
from foldfit.functions.numeric import all_finite
from foldfit.operators.latest import get_latest_readings
from foldfit.operators.lookup import BROADCAST_BYTES, join_lookup_table
from foldfit.operators.prepare import validate_features
from foldfit.operators.summaries import compute_fold_moments, solve_each
from foldfit.plans.recipes import INTERCEPT
from foldfit.plans.splits import Splits
from foldfit.solvers.linear import least_squares
from foldfit.sources.folders import Store, materialize, scratch_tables
from foldfit.sources.tables import materialize_locally

_TARGET_BY_FIT = {"before": SHARES, "after": "latest_shares"}


def with_latest_shares(
    articles_df: DataFrame,
    readings_df: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
    store: Store = materialize,
) -> DataFrame:
    """Add ``latest_shares`` from each article's latest valid reading, defaulting to its shares."""
    latest_df = get_latest_readings(readings_df).select(
        "article_id", col(SHARES).alias("latest_shares")
    )
    joined_df = join_lookup_table(
        articles_df, latest_df, ["article_id"], 48, broadcast_bytes, store
    )
    return joined_df.withColumn("latest_shares", coalesce("latest_shares", SHARES))


def coefficient_shift(
    articles_df: DataFrame, readings_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each term's coefficient and training row count before and after applying the readings.

    Both fits share one scan. Each has its own label column and uses the rows where it is defined.
    """
    validate_features(articles_df, features)
    features = tuple(features)
    labels = {
        fit: coalesce(log(target), lit(0.0)) for fit, target in _TARGET_BY_FIT.items()
    }
    train_flags = array(
        *(when(col(target) > 0, True) for target in _TARGET_BY_FIT.values())
    )
    with scratch_tables(articles_df.sparkSession) as store:
        updated_df = with_latest_shares(articles_df, readings_df, store=store)
        labelled_df = updated_df.where(all_finite(features)).withColumns(labels)
        moments_df = materialize_locally(
            compute_fold_moments(
                labelled_df,
                [*features, *_TARGET_BY_FIT],
                Splits("fit", (0, 1), train_flags),
            )
        )

    def fit_coefficients(fit, train, test):
        model = least_squares(
            train.select([*range(len(features)), len(features) + fit])
        )
        for term, value in zip(
            (*features, INTERCEPT), (*model.coefficients, model.intercept)
        ):
            yield fit, term, value, train.n

    return (
        solve_each(
            moments_df,
            fit_coefficients,
            "fit int, term string, coefficient double, n bigint",
            keep=[],
        )
        .groupBy("term")
        .agg(
            *(
                F.max(when(col("fit") == fit_index, col(column))).alias(
                    f"{column}_{fit}"
                )
                for column in ("coefficient", "n")
                for fit_index, fit in enumerate(_TARGET_BY_FIT)
            )
        )
    )
