"""Aggregate expressions.

Merging partial aggregates can give a constant column a dispersion of about 1e-16. These functions
check for constants explicitly, so their dispersion is exactly 0 and is never used as a divisor.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_samp,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)


def has_multiple_values(value: Column | str) -> Column:
    """Return whether the group has at least two distinct values, or null if it has no values."""
    return F.min(value) < F.max(value)


def stddev(value: Column | str) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def stddev_from_scatter(scatter: Column, n: Column, not_constant: Column) -> Column:
    """Compute ``stddev`` of ``n`` values from ``scatter``, their centered sum of squares."""
    return when(not_constant, sqrt(F.abs(scatter) / (n - 1))).when(n > 1, 0.0)


def covariance(left: Column, right: Column) -> Column:
    """Return the sample covariance of non-null pairs, or null for fewer than two pairs."""
    left, right = when(right.isNotNull(), left), when(left.isNotNull(), right)
    both_vary = has_multiple_values(left) & has_multiple_values(right)
    return when(both_vary, covar_samp(left, right)).when(count(left) > 1, 0.0)


def root_mean_square(value: Column) -> Column:
    return sqrt(avg(value * value))


def weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(value * weight), F.sum(weight))
