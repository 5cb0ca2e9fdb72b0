"""Unpivot wide tables to long format, so one small aggregation handles any number of columns.

Columns are identified by ``position`` until the final result is assembled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode

from foldfit.functions.numeric import is_finite, to_double_array
from foldfit.sources.tables import create_small_dataframe


def melt(df: DataFrame, columns: Sequence[str], *keep: Column | str) -> DataFrame:
    """Unpivot to one row per cell, with the ``keep`` columns, column ``position`` and ``value``."""
    return df.select(
        *keep, posexplode(to_double_array(columns)).alias("position", "value")
    )


def melt_finite(
    df: DataFrame, columns: Sequence[str], *keep: Column | str
) -> DataFrame:
    """Unpivot like ``melt``, dropping null, NaN and infinite values."""
    return melt(df, columns, *keep).where(is_finite("value"))


def column_name_at(columns: Sequence[str], position: str = "position") -> Column:
    """Return an expression that looks up a column name by position."""
    return lit(list(columns))[col(position)]


def reindex_by_column_name(
    statistics: DataFrame, columns: Sequence[str], count_cols: Sequence[str] = ("n",)
) -> DataFrame:
    """Replace ``position`` with ``column_name``, adding zero-count rows for missing columns."""
    schema = "position int, column_name string"
    names = create_small_dataframe(statistics.sparkSession, enumerate(columns), schema)
    return (
        names.join(statistics, "position", "left")
        .drop("position")
        .fillna(0, list(count_cols))
    )
