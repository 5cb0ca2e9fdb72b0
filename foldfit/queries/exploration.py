"""Profile the articles table. Duplicates are included; non-finite values are treated as missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from foldfit.columns import LABEL, MEASURES, NUMERIC_COLUMNS, SHARES
from foldfit.jobs.exploration import PREVIEW_ROWS
from foldfit.operators import correlation, covariance, profile
from foldfit.operators.describe import describe, describe_target
from foldfit.operators.prepare import is_usable
from foldfit.queries import sql_parts as sql
from foldfit.queries.inputs import read_articles, with_host


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows, columns, distinct articles and rows usable for modelling."""
    shape_df = profile.shape(read_articles(spark, sf_dir), "article_id", is_usable())
    return shape_df.withColumnRenamed("n_keys", "n_articles")


TABLE_SHAPE_SQL = f"""
    SELECT count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE articles)) AS n_columns,
        count(DISTINCT article_id) AS n_articles, count(*) FILTER ({sql.IS_USABLE}) AS n_usable
    FROM articles
"""


def first_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first five rows in load order."""
    return profile.first_rows(
        read_articles(spark, sf_dir), ["loaded_at", "article_id"], PREVIEW_ROWS
    )


FIRST_ARTICLES_SQL = (
    f"SELECT * FROM articles ORDER BY loaded_at, article_id LIMIT {PREVIEW_ROWS}"
)


def describe_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of every numeric column."""
    return describe(read_articles(spark, sf_dir), NUMERIC_COLUMNS)


COLUMN_DESCRIPTION_SQL = f"""
    SELECT column_name, {sql.SUMMARY_AGGREGATES} FROM {sql.unpivot("articles", NUMERIC_COLUMNS)} GROUP BY 1
"""


def approx_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each numeric column's quantiles and distinct count, using sketches for speed."""
    return profile.compute_approx_statistics(
        read_articles(spark, sf_dir), NUMERIC_COLUMNS
    )


def column_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values per column that would break feature assembly, scaling or the log label."""
    return profile.compute_quality_metrics(
        read_articles(spark, sf_dir), NUMERIC_COLUMNS
    )


COLUMN_QUALITY_SQL = f"""
    SELECT column_name, count(*) - count(raw) AS n_null, count(*) FILTER (isnan(raw)) AS n_nan,
        count(*) FILTER (isinf(raw)) AS n_infinite, count(*) FILTER (value < 0) AS n_negative,
        count(*) FILTER (value = 0) AS n_zero, count(*) FILTER (value > 0) AS n_positive,
        count(DISTINCT value) < 2 AS is_constant
    FROM {sql.unpivot("articles", NUMERIC_COLUMNS)} GROUP BY 1
"""


def covariance_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sample covariance of each pair of numeric columns over pairwise-complete rows."""
    return covariance.covariance_matrix(read_articles(spark, sf_dir), NUMERIC_COLUMNS)


COVARIANCE_MATRIX_SQL = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM articles),
    cells AS {sql.unpivot("numbered", NUMERIC_COLUMNS, "id")}
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
        covar_samp(a.value, b.value) AS covariance
    FROM cells a JOIN cells b USING (id) GROUP BY 1, 2
"""


def min_abs_covariance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the column with the smallest absolute covariance with shares."""
    covariances_df = covariance.compute_target_covariances(
        read_articles(spark, sf_dir), NUMERIC_COLUMNS, SHARES
    )
    return covariance.find_weakest_covariance(covariances_df, NUMERIC_COLUMNS)


WEAKEST_COVARIANCE_SQL = f"""
    SELECT column_name, abs(covar_samp(value, shares)) AS abs_covariance
    FROM {sql.unpivot("articles", NUMERIC_COLUMNS, "shares")}
    GROUP BY column_name, position HAVING abs_covariance IS NOT NULL
    ORDER BY abs_covariance, position LIMIT 1
"""


def label_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each measure's Pearson and Spearman correlations (both unitless) with log shares."""
    positive_shares_df = read_articles(spark, sf_dir).where(col(SHARES) > 0)
    return correlation.compute_label_correlations(
        positive_shares_df.withColumn(LABEL, log(SHARES)), MEASURES, LABEL
    )


LABEL_CORRELATIONS_SQL = f"""
    WITH ranked AS (
        SELECT column_name, value, label,
            rank() OVER (PARTITION BY column_name ORDER BY value)
                + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS value_rank,
            rank() OVER (PARTITION BY column_name ORDER BY label)
                + (count(*) OVER (PARTITION BY column_name, label) - 1) / 2 AS label_rank
        FROM {sql.unpivot("(FROM articles WHERE shares > 0)", MEASURES, "ln(shares) AS label")}
        WHERE value IS NOT NULL
    )
    SELECT column_name, count(value) AS n, nullif(corr(value, label), 'NaN') AS pearson,
        nullif(corr(value_rank, label_rank), 'NaN') AS spearman
    FROM unnest({list(MEASURES)}) names(column_name) LEFT JOIN ranked USING (column_name) GROUP BY 1
"""


def site_share_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize shares and log shares per site to show how skewed the target is."""
    return with_host(
        describe_target(read_articles(spark, sf_dir), SHARES, "site_id"), sf_dir
    )


SITE_SHARE_PROFILE_SQL = f"""
    SELECT site_id, host, {sql.SUMMARY_AGGREGATES},
        avg(ln(value)) AS log_mean, stddev_samp(ln(value)) AS log_stddev
    FROM (SELECT site_id, shares AS value FROM articles WHERE shares > 0)
    LEFT JOIN sites USING (site_id) GROUP BY 1, 2
"""
