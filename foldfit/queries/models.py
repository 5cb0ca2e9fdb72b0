"""Queries that fit regression models of shares and report coefficients and diagnostics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from foldfit.operators import influence, regression
from foldfit.operators.gamma import fit_gamma
from foldfit.plans.splits import holdouts
from foldfit.queries.inputs import read_examples, read_training_examples
from foldfit.sources.folders import new_work_path
from foldfit.sources.results import write_report
from foldfit.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)


def ols_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the OLS coefficients and intercept for each seed's training fold."""
    return regression.coefficients(read_examples(spark, sf_dir), holdouts())


def coefficient_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feature's effect size and its variability across the ten seeds."""
    return regression.coefficient_stability(read_examples(spark, sf_dir), holdouts())


def collinearity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag linearly dependent features and report variance inflation factors."""
    return regression.compute_collinearity(read_examples(spark, sf_dir))


def influential_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 articles by Cook's distance for the model fitted on all articles."""
    return influence.find_most_influential(
        read_examples(spark, sf_dir), "article_id", count=100
    )


def gaussian_glm_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Gaussian GLM coefficients and standard errors for the first seed's training fold."""
    return regression.fit_gaussian_glm(read_training_examples(spark, sf_dir))


def gamma_glm_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a gamma GLM of expected shares on all usable articles and return its coefficients."""
    fit_result = fit_gamma(read_examples(spark, sf_dir))
    if not fit_result.converged:
        log.warning(
            "the gamma model has not converged after %d iterations",
            fit_result.iterations,
        )
    report = {
        "iterations": fit_result.iterations,
        "converged": bool(fit_result.converged),
    }
    write_report(spark, new_work_path(spark, "gamma-fit"), report)
    rows = (
        (*term, fit_result.mean_deviance) for term in fit_result.model.by_term().items()
    )
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, mean_deviance double"
    )


def elastic_net_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an elastic net on the first seed's training fold, shrinking weak coefficients to zero."""
    return regression.fit_elastic_net(
        read_training_examples(spark, sf_dir), penalty=0.01
    )


def iterative_fit_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first seed's training error per iteration, for up to 20 iterations."""
    fit_result = regression.fit_iteratively(read_training_examples(spark, sf_dir))
    if fit_result.hit_limit:
        log.warning("the fit was ended by the iteration limit")
    report = {
        "hit_iteration_limit": bool(fit_result.hit_limit),
        "model": fit_result.model.by_term(),
    }
    write_report(spark, new_work_path(spark, "iterative-fit"), report)
    return fit_result.history
