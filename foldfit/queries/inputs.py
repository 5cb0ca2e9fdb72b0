"""Input helpers shared by several analyses."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldfit.columns import FEATURES
from foldfit.operators.prepare import Examples, build_log_examples
from foldfit.plans.splits import is_train
from foldfit.sources.csv_files import concatenate_lines
from foldfit.sources.folders import scratch_folder
from foldfit.sources.tables import read_table


def read_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "articles")


def read_examples(
    spark: SparkSession, sf_dir: str, features: Sequence[str] = FEATURES
) -> Examples:
    """Read the articles with positive shares and finite features, labelled with log shares."""
    return build_log_examples(read_articles(spark, sf_dir), features)


def read_training_examples(spark: SparkSession, sf_dir: str) -> Examples:
    """Read the training fold of the first seed."""
    return read_examples(spark, sf_dir).where(is_train())


def with_host(df: DataFrame, sf_dir: str) -> DataFrame:
    """Left join each site's ``host`` and place it after ``site_id``. Unknown sites get null."""
    hosts_df = read_table(df.sparkSession, sf_dir, "sites").select("site_id", "host")
    joined_df = df.join(hosts_df, "site_id", "left")
    return joined_df.select("site_id", "host", *df.drop("site_id").columns)


@contextmanager
def csv_folder(
    spark: SparkSession,
    sf_dir: str,
    archive: str,
    write: Callable[[DataFrame, str], None] = concatenate_lines,
) -> Iterator[str]:
    """Write the CSV lines in the ``archive`` table to a temporary directory and yield its path."""
    with scratch_folder(spark) as temp_dir:
        write(read_table(spark, sf_dir, archive), temp_dir)
        yield temp_dir
