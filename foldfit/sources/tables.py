"""Helpers for reading Parquet tables and building small in-memory DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 512 * 1024


def table_path(folder: str, name: str) -> str:
    """Return the path of a table under ``folder``. The table may be a file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan before expensive per-row work; return other inputs unchanged.

    A Parquet row group is read by one task, so a table of a few small files would otherwise leave
    most cores idle. The shuffle is only worthwhile if it at least quadruples parallelism.
    """
    if df.isStreaming:
        return df
    size_bytes = source_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if n_partitions < 4 or 4 * size_bytes > n_partitions * _ROW_GROUP_BYTES:
        return df
    n_files = sum(path.endswith(".parquet") for path in df.inputFiles())
    return df.repartition(n_partitions) if 0 < 4 * n_files <= n_partitions else df


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the input files in bytes, as recorded when Spark listed them."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def to_record_batch(records: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert records to an Arrow batch, mapping NaN (an undefined solver result) to null."""
    columns = [
        pa.array([record[i] for record in records], field.type, from_pandas=True)
        for i, field in enumerate(schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as one per seed or feature."""
    spark_schema = StructType.fromDDL(schema)
    batch = to_record_batch(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]), spark_schema)


def materialize_locally(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame on the driver so it no longer depends on its source tables."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
