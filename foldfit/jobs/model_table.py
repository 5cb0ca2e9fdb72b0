"""Write the model training table, with features as separate columns or as vectors."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from foldfit.columns import FEATURES
from foldfit.functions.numeric import quoted
from foldfit.operators.prepare import Examples, assemble, build_log_examples
from foldfit.sources.folders import require_paths_absent, write_table
from foldfit.sources.results import write_report

TABLE = "table"


def prepare_model_table(
    articles: DataFrame, output_folder: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Write and return ``article_id``, the features and the log label of the valid rows.

    Also writes a report with the schema and the number of skipped rows, counted in the same scan.
    """

    def select_columns(examples: Examples) -> DataFrame:
        return examples.rows.selectExpr("article_id", *map(quoted, examples.columns))

    return _store(articles, output_folder, features, select_columns)


def prepare_vector_table(
    articles: DataFrame, output_folder: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Like ``prepare_model_table``, but with one ``features`` array column and a ``label``."""
    return _store(
        articles, output_folder, features, partial(assemble, keep=["article_id"])
    )


def _store(
    articles: DataFrame,
    output_folder: str,
    features: Sequence[str],
    project: Callable[[Examples], DataFrame],
) -> DataFrame:
    spark = articles.sparkSession
    input_metrics = Observation()
    output_metrics = Observation()
    df = project(
        build_log_examples(
            articles.observe(input_metrics, count("*").alias("n")), features
        )
    )
    require_paths_absent(spark, output_folder)
    table = write_table(
        df.observe(output_metrics, count("*").alias("n")), f"{output_folder}/{TABLE}"
    )
    report = {
        "schema": dict(table.dtypes),
        "rows_written": output_metrics.get["n"],
        "rows_skipped": input_metrics.get["n"] - output_metrics.get["n"],
    }
    write_report(spark, output_folder, report)
    return table
