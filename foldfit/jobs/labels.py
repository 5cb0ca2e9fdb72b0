"""Maintain a table of each article's current share count from a feed of readings.

A batch of readings affects only a few articles, so the table uses merge-on-read instead of a full
rewrite. Each merge writes the batch's latest readings as a delta, which readers apply to the latest
snapshot. Deltas are periodically compacted into a new snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, when

from foldfit.columns import LABEL, SHARES
from foldfit.operators.latest import get_latest_readings, reading_struct
from foldfit.sources.versions import VersionedTable

MERGES_PER_SNAPSHOT = 16

_LATEST_READING_SCHEMA = (
    "article_id bigint, shares bigint, read_at timestamp, reading_id bigint"
)


def _get_snapshots_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the snapshots table. A snapshot's version is that of the last merge it includes."""
    return VersionedTable(
        spark, f"{folder}/snapshots", f"{_LATEST_READING_SCHEMA}, origin string"
    )


def _merges(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/merges", _LATEST_READING_SCHEMA)


def initialize_labels(articles: DataFrame, folder: str) -> None:
    """Write the initial snapshot from the articles' share counts. No-op if a snapshot exists."""
    initial_shares = articles.groupBy("article_id").agg(
        F.max(SHARES).cast("bigint").alias(SHARES)
    )
    labels = initial_shares.withColumns(
        {
            "read_at": lit(None).cast("timestamp"),
            "reading_id": lit(None).cast("bigint"),
            "origin": lit("kept"),
        }
    )
    _get_snapshots_table(articles.sparkSession, folder).commit(labels, version=0)


def upsert_readings(
    readings: DataFrame, folder: str, merges_per_snapshot: int = MERGES_PER_SNAPSHOT
) -> None:
    """Upsert readings into the label table, keeping the latest reading for each article.

    The table tracks each article's current reading, so merges are idempotent and order-independent.
    An interrupted merge leaves the table unchanged.
    """
    spark = readings.sparkSession
    snapshot_version = _get_snapshots_table(spark, folder).last_version()
    merges = _merges(spark, folder)
    if snapshot_version < 0:
        raise FileNotFoundError(f"{folder} holds no label table to merge into")
    version = max(snapshot_version, merges.last_version()) + 1
    merges.commit(get_latest_readings(readings), version)
    if version - snapshot_version >= merges_per_snapshot:
        compact_labels(spark, folder)


def compact_labels(spark: SparkSession, folder: str) -> None:
    """Compact all committed merges into a new snapshot, which can be read without a join."""
    version = _merges(spark, folder).last_version()
    _get_snapshots_table(spark, folder).commit(
        _read_current_state(spark, folder), version
    )


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read labels as of the last committed merge. ``origin`` is 'kept', 'updated' or 'inserted'."""
    label = log(SHARES).alias(LABEL)
    return _read_current_state(spark, folder).select(
        "article_id", SHARES, "read_at", label, "origin"
    )


def _read_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Apply later merges to the latest snapshot. Both join sides have one row per article."""
    snapshots = _get_snapshots_table(spark, folder)
    merges = _merges(spark, folder)
    version = snapshots.last_version()
    if merges.last_version() <= version:
        return snapshots.read(version)

    snapshot = snapshots.read(version).select(
        "article_id", "origin", reading_struct().alias("stored")
    )
    updates = get_latest_readings(merges.read_all(after=version))
    joined = snapshot.join(
        updates.select("article_id", reading_struct().alias("new")),
        "article_id",
        "full",
    )
    latest_reading = greatest("stored", "new")
    origin = col("origin")
    return joined.select(
        "article_id",
        *(
            latest_reading[name].alias(name)
            for name in (SHARES, "read_at", "reading_id")
        ),
        when(origin.isNull(), "inserted")
        .when((origin == "kept") & col("new").isNotNull(), "updated")
        .otherwise(origin)
        .alias("origin"),
    )
