"""Monitor a saved model's live prediction error by publication date.

Keyed state holds each article's latest version and latest reading. When a batch changes either, the
article's old error is retracted from the daily sums and the new one is added, so the cost of a
batch depends on its size and not on the length of the history.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    log,
    shiftright,
    sqrt,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from foldfit.columns import DELIVERY_SCHEMA, READING_SCHEMA, SHARES
from foldfit.functions.dates import utc_day
from foldfit.operators.latest import filter_valid_readings
from foldfit.operators.scoring import with_prediction
from foldfit.plans.recipes import FittedModel
from foldfit.session import with_default_settings
from foldfit.sources.models import load_model
from foldfit.sources.tables import materialize_locally
from foldfit.sources.versions import VersionedTable
from foldfit.streaming.runner import (
    LARGE_STATE_SETTINGS,
    StreamOptions,
    start,
    read_parquet_stream,
)

# Bucket adjacent IDs under one state key to amortize per-call overhead over up to 256 articles.
_SHARED_ID_BITS = 8

_EVENT_COLUMNS = ("article_id", "is_reading", "at", "number", "day", "value")
_STATE_SCHEMA = (
    "latest array<struct<article_id: bigint, is_reading: boolean, at: bigint, number: bigint, "
    "day: int, value: double>>"
)
# Sum errors by ``magnitude`` so that retracting an outlier leaves no rounding error in the rest.
_SUM_COLUMNS = ["day", "magnitude", "n", "errors", "squares"]
_ERROR_SUMS_SCHEMA = "day int, magnitude int, n bigint, errors double, squares double"


def _error_sums_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_folder}/days", _ERROR_SUMS_SCHEMA)


def _build_events(
    deliveries_df: DataFrame, readings_df: DataFrame, model: FittedModel
) -> DataFrame:
    """Union both feeds into one event stream with the columns in ``_EVENT_COLUMNS``.

    ``value`` holds the observed or predicted log shares, or NaN if unknown.
    """

    def build_event_columns(
        is_reading: bool, time_col: str, id_col: str, day: Column, value: Column
    ) -> list[Column]:
        fields = (
            col("article_id"),
            lit(is_reading),
            unix_micros(time_col),
            col(id_col),
            coalesce(day, lit(0)),
            coalesce(when(day.isNotNull(), value), lit(math.nan)),
        )
        return [field.alias(name) for field, name in zip(fields, _EVENT_COLUMNS)]

    day = unix_date(utc_day("published_at"))
    prediction_columns = build_event_columns(
        False, "edited_at", "delivery_id", day, col("prediction")
    )
    reading_columns = build_event_columns(
        True, "read_at", "reading_id", lit(0), log(SHARES)
    )
    predictions_df = with_prediction(deliveries_df, model).select(prediction_columns)
    return predictions_df.union(
        filter_valid_readings(readings_df).select(reading_columns)
    )


def _keep_latest_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest event per article and type in each Arrow batch to limit hot-key skew."""
    for batch in filter(len, batches):
        sorted_batch = batch.sort_by(
            [(name, "ascending") for name in _EVENT_COLUMNS[:4]]
        )
        ids, event_types = (
            sorted_batch[name].to_numpy(zero_copy_only=False)
            for name in _EVENT_COLUMNS[:2]
        )
        yield sorted_batch.filter(
            np.append(
                (ids[1:] != ids[:-1]) | (event_types[1:] != event_types[:-1]), True
            )
        )


def _update_error_state(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply events to the state and yield the error deltas as ``_ERROR_SUMS_SCHEMA`` rows."""
    latest_events = {
        tuple(event[:2]): tuple(event)
        for event in (state.get[0] if state.exists else ())
    }
    deltas = []

    def append_error_delta(article_id: int, sign: int) -> None:
        if (article_id, False) in latest_events and (article_id, True) in latest_events:
            day, prediction = latest_events[article_id, False][-2:]
            if math.isfinite(error := prediction - latest_events[article_id, True][-1]):
                magnitude = math.frexp(error)[1] // 8
                deltas.append(
                    (day, magnitude, sign, sign * error, sign * error * error)
                )

    for batch in batches:
        for event in zip(*(batch[name].tolist() for name in _EVENT_COLUMNS)):
            if event[:4] > latest_events.get(event[:2], ())[:4]:
                append_error_delta(event[0], -1)
                latest_events[event[:2]] = event
                append_error_delta(event[0], 1)
    state.update((list(latest_events.values()),))
    if deltas:
        yield pd.DataFrame(deltas, columns=_SUM_COLUMNS)


def start_monitor(
    spark: SparkSession,
    delivery_inbox: str,
    reading_inbox: str,
    model_file: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Match predictions with share counts as either arrives, and update the stored daily errors.

    The batch ID is used as the table version, so replaying a batch is idempotent.
    """
    events_df = _build_events(
        read_parquet_stream(spark, delivery_inbox, DELIVERY_SCHEMA, options),
        read_parquet_stream(spark, reading_inbox, READING_SCHEMA, options),
        load_model(spark, model_file),
    )
    deltas_df = (
        events_df.mapInArrow(_keep_latest_per_batch, events_df.schema.toNullable())
        .withColumn("neighbours", shiftright("article_id", _SHARED_ID_BITS))
        .groupBy("neighbours")
        .applyInPandasWithState(
            _update_error_state,
            _ERROR_SUMS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    sums_table = _error_sums_table(spark, output_folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS[2:])
        merged_df = (
            batch_df.union(sums_table.read()).groupBy(_SUM_COLUMNS[:2]).agg(*agg_exprs)
        )
        # Collect the small result so the batch runs and updates state even if the commit is skipped.
        sums_table.commit(
            materialize_locally(merged_df.where(col("n") > 0)).coalesce(1), batch_id
        )
        sums_table.prune()

    with with_default_settings(spark, LARGE_STATE_SETTINGS):
        return start(
            spark,
            deltas_df.writeStream.foreachBatch(merge_batch),
            output_folder,
            options,
        )


def read_daily_errors(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return each day's article count ``n`` and the ``bias`` and ``rmse`` of predicted log shares."""
    day = date_from_unix_date("day").alias("published_day")
    n = F.sum("n")
    bias = F.sum("errors") / n
    rmse = sqrt(F.abs(F.sum("squares")) / n)
    grouped_by_day = _error_sums_table(spark, output_folder).read().groupBy(day)
    return grouped_by_day.agg(n.alias("n"), bias.alias("bias"), rmse.alias("rmse"))
