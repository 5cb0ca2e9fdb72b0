"""Pass rows to NumPy in blocks, for matrix products that Spark SQL does not support.

The numeric columns are packed into a single array column, whose Arrow buffer already has the layout
of a row-major NumPy matrix. Each task holds one Arrow batch in memory at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldfit.functions.numeric import quoted, to_double_array
from foldfit.plans.splits import Splits
from foldfit.sources.tables import repartition_small_scan

Blocks = Iterator[tuple[np.ndarray, pa.RecordBatch]]


def pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack the columns into ``block``, an array of doubles built in the scan's generated code.

    Spark would collapse a plain projection into the next one. If that one contains a lambda, the
    scan emits each column separately instead, generating code so large that the JVM is slow to
    compile it. Using a generator prevents the collapse.
    """
    return df.withColumn("block", explode(array(to_double_array(columns))))


def prepare_block_input(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    splits: Splits | None = None,
) -> DataFrame:
    """Select the input for ``read_blocks``: ``keep`` columns, ``block`` and any split ``draws``."""
    df = pack_columns(df, columns)
    keep = [*map(quoted, keep), "block"]
    if splits is None:
        return df.select(keep)
    if splits.slow:
        df = repartition_small_scan(df)
    return df.select(*keep, splits.draws.alias("draws"))


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Blocks:
    """Yield ``(matrix, batch)`` for each non-empty batch, with nulls as NaN in the matrix."""
    for batch in batches:
        if batch.num_rows:
            values = batch["block"].flatten().to_numpy(zero_copy_only=False)
            yield values.reshape(batch.num_rows, -1), batch


def map_blocks(
    df: DataFrame,
    columns: Sequence[str],
    compute: Callable[[Blocks], Iterable[Sequence]],
    schema: str,
    keep: Sequence[str] = (),
    splits: Splits | None = None,
) -> DataFrame:
    """Apply ``compute`` to each partition's blocks. It must yield one array per schema column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for arrays in compute(read_blocks(batches)):
            yield pa.record_batch(list(arrays), schema=arrow_schema)

    return prepare_block_input(df, columns, keep, splits).mapInArrow(
        process_partition, spark_schema
    )


def sum_blocks(
    df: DataFrame, columns: Sequence[str], compute: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute a fixed-length vector for each block and sum the vectors element-wise in Spark."""

    def sum_partition(blocks):
        total = sum(compute(block) for block, _ in blocks)
        if np.ndim(total):
            yield np.arange(len(total)), total

    partial_sums = map_blocks(df, columns, sum_partition, "entry bigint, value double")
    totals = partial_sums.groupBy("entry").agg(F.sum("value").alias("value"))
    return totals.toArrow().sort_by("entry")["value"].to_numpy()
