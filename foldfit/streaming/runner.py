"""File sources and query startup shared by the streaming jobs.

Each job stores its checkpoint in its output folder, so restarting it with the same folders resumes
from where it stopped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from foldfit.session import overriding
from foldfit.sources.csv_files import as_lines

FILES_PER_BATCH = 10_000

# For unbounded state: store it on disk in RocksDB and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark ignores new files whose modification time is over a week older than the latest.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and state partitioning options for a streaming job.

    Without a trigger ``interval``, such as "1 minute", the job processes available files and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the
    first run.
    """

    interval: str | None = None
    files_per_batch: int = FILES_PER_BATCH
    state_partitions: int | None = None


def _stream_reader(spark: SparkSession, options: StreamOptions) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=options.files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: str, options: StreamOptions
) -> DataFrame:
    """Stream rows from the Parquet files arriving in ``inbox``."""
    return _stream_reader(spark, options).schema(schema).parquet(inbox)


def read_text_stream(
    spark: SparkSession, inbox: str, options: StreamOptions
) -> DataFrame:
    """Stream the text files arriving in ``inbox`` as ``source_file`` and ``line`` columns."""
    return as_lines(_stream_reader(spark, options).text(inbox, lineSep="\n"))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_folder: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming query, which keeps a snapshot of the current session settings."""
    n_partitions = options.state_partitions
    settings = (
        {}
        if n_partitions is None
        else {"spark.sql.shuffle.partitions": str(n_partitions)}
    )
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with overriding(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output_folder}/checkpoint"
        )
