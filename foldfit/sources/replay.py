"""Replay a stored feed in batches to backfill an incremental job."""

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from foldfit.sources import folders


@dataclass(frozen=True)
class Replay:
    """Each iteration of ``deliveries`` adds one batch to ``inbox`` until the feed is exhausted."""

    inbox: str
    deliveries: Iterable[None]


def _batch_boundaries(feed_df: DataFrame, arrival: str, count: int) -> list[Column]:
    """Return the inclusive upper bound on ``arrival`` for each batch except the last."""
    probabilities = [i / count for i in range(count)]
    quantiles = feed_df.agg(
        percentile_approx(col(arrival).cast("bigint"), probabilities, 100)
    ).first()[0]
    return [
        lit(bound).cast(feed_df.schema[arrival].dataType)
        for bound in (quantiles or [0] * count)[1:]
    ]


def split_by_arrival(feed_df: DataFrame, arrival: str, count: int) -> list[DataFrame]:
    """Split the feed into ``count`` consecutive batches of roughly equal size.

    ``arrival`` must be a non-null timestamp or integer column. Each batch is a range filter on it,
    so a feed stored roughly in that order is scanned about once in total.
    """
    boundaries = _batch_boundaries(feed_df, arrival, count)
    lower_filters = [lit(True), *(col(arrival) > bound for bound in boundaries)]
    upper_filters = [*(col(arrival) <= bound for bound in boundaries), lit(True)]
    return [
        feed_df.where(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def deliver_batches(
    feed_df: DataFrame, arrival: str, inbox: str, count: int
) -> Iterator[None]:
    """Write the ``split_by_arrival`` batches to an empty folder as Parquet, yielding after each."""
    spark = feed_df.sparkSession
    above_bound_flags = (
        (col(arrival) > bound).cast("int")
        for bound in _batch_boundaries(feed_df, arrival, count)
    )
    folders.make_folder(spark, inbox)
    with folders.scratch_folder(spark) as staging_folder:
        batched_df = feed_df.withColumn("batch", sum(above_bound_flags, lit(0)))
        batched_df.write.mode("append").partitionBy("batch").parquet(staging_folder)
        for batch_id in range(count):
            if folders.exists(spark, f"{staging_folder}/batch={batch_id}"):
                folders.rename(
                    spark, f"{staging_folder}/batch={batch_id}", f"{inbox}/{batch_id}"
                )
            else:
                feed_df.limit(0).write.parquet(f"{inbox}/{batch_id}")
            yield


@contextmanager
def replay(
    spark: SparkSession, table: str, arrival: str, count: int
) -> Iterator[Replay]:
    """Replay a Parquet table to a streaming job as ``count`` batches in arrival order.

    A file stream cannot read part of a file, so the table is copied once, without a shuffle, to an
    inbox folder that is deleted on exit. The table's file and folder layout does not matter.
    """
    with folders.scratch_folder(spark) as inbox:
        with closing(
            deliver_batches(spark.read.parquet(table), arrival, inbox, count)
        ) as deliveries:
            yield Replay(inbox, deliveries)
