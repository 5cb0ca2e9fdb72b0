"""Incrementally update column statistics by publication month as articles arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from foldfit.columns import ARTICLE_SCHEMA, NUMERIC_COLUMNS, SHARES, double_columns_ddl
from foldfit.functions.dates import utc_month
from foldfit.operators.profile import running_statistics
from foldfit.sources.versions import VersionedTable
from foldfit.streaming.runner import StreamOptions, start, read_parquet_stream

_SCHEMA = "published_month date, column_name string, n bigint, " + double_columns_ddl(
    "mean", "stddev", "min_value", "max_value", "cov_shares"
)


def _statistics_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_folder}/statistics", _SCHEMA)


def start_statistics(
    spark: SparkSession,
    inbox: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a query that commits a snapshot of all monthly statistics after each micro-batch.

    The state is only a few values per month and column, so there is no watermark and late rows are
    always included.
    """
    articles_df = (
        read_parquet_stream(spark, inbox, ARTICLE_SCHEMA, options)
        .where(col("published_at").isNotNull())
        .withColumn("published_month", utc_month("published_at"))
    )
    statistics_df = running_statistics(
        articles_df, NUMERIC_COLUMNS, SHARES, "published_month"
    )
    table = _statistics_table(spark, output_folder)

    def commit_snapshot(snapshot_df: DataFrame, _: int) -> None:
        table.commit(snapshot_df)
        table.prune()

    writer = statistics_df.writeStream.outputMode("complete").foreachBatch(
        commit_snapshot
    )
    return start(spark, writer, output_folder, options)


def read_statistics(spark: SparkSession, output_folder: str) -> DataFrame:
    return _statistics_table(spark, output_folder).read()
