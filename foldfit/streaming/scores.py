"""Score each incoming article version once with a saved model."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldfit.columns import DELIVERY_SCHEMA
from foldfit.operators.scoring import with_prediction
from foldfit.session import with_default_settings
from foldfit.sources.models import load_model
from foldfit.streaming.runner import (
    LARGE_STATE_SETTINGS,
    StreamOptions,
    start,
    read_parquet_stream,
)

_SCHEMA = "delivery_id bigint, article_id bigint, prediction double"


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by ``delivery_id`` within each Arrow batch.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a faulty producer that keeps resending
    a delivery would overload the one task that holds its state.
    """
    for batch in batches:
        ids = batch["delivery_id"]
        yield batch.take(pc.index_in(ids.unique(), ids))


def start_scoring(
    spark: SparkSession,
    inbox: str,
    model_file: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a query that appends a prediction for each new ``delivery_id`` to the scores table.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state retains every
    ID seen.
    """
    deliveries_df = read_parquet_stream(spark, inbox, DELIVERY_SCHEMA, options)
    scores_df = (
        with_prediction(deliveries_df, load_model(spark, model_file))
        .select("delivery_id", "article_id", "prediction")
        .mapInArrow(_deduplicate_within_batches, _SCHEMA)
        .dropDuplicates(["delivery_id"])
    )
    writer = scores_df.writeStream.format("parquet").option(
        "path", f"{output_folder}/scores"
    )
    with with_default_settings(spark, LARGE_STATE_SETTINGS):
        return start(spark, writer, output_folder, options)


def read_scores(spark: SparkSession, output_folder: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{output_folder}/scores")
