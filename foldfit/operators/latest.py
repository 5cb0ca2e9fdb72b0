"""Select the latest version or share count of each article, regardless of arrival order.

The latest record is the maximum of a struct whose leading fields are the sort keys. Unlike a
window, this allows partial aggregation before the shuffle and can be reapplied to its own output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from foldfit.columns import SHARES


def version_struct(*payload: Column | str) -> Column:
    """Build an article version struct that sorts by ``edited_at``, then ``delivery_id``."""
    return struct("edited_at", "delivery_id", *payload)


def reading_struct() -> Column:
    """Build a share count struct that sorts by ``read_at``, then ``reading_id``."""
    return struct("read_at", "reading_id", SHARES)


def filter_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Keep positive share counts. Null, 0 and -1 all indicate a failed reading."""
    return readings_df.where(col(SHARES) > 0)


def get_latest_records(df: DataFrame, record: Column) -> DataFrame:
    """Return each ``article_id`` with the fields of its latest (maximum) ``record`` struct."""
    latest_df = df.groupBy("article_id").agg(F.max(record).alias("newest"))
    return latest_df.select("article_id", "newest.*")


def get_latest_readings(readings_df: DataFrame) -> DataFrame:
    return get_latest_records(filter_valid_readings(readings_df), reading_struct())
