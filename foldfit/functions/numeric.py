"""Expressions over numeric columns.

Expressions that span a whole row are built as SQL strings, which takes one JVM call instead of
several per column.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, zip_with


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def _double_literal_sql(number: float) -> str:
    return f"double('{float(number)!r}')"


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    value = col(quoted(name)).cast("double")
    return when(is_finite(value), value)


def all_finite(names: Sequence[str]) -> Column:
    """True if no named column is null, NaN or infinite.

    Zero stays zero only when multiplied by finite numbers. The product compiles to far less code
    than a test per column, which keeps a wide scan within the method size that the JIT compiles.
    """
    return expr(" * ".join(["0D", *map(quoted, names)]) + " = 0")


def count_finite(names: Sequence[str]) -> Column:
    """Aggregate the named columns into an array of per-column finite value counts."""
    counts = (f"count(if({quoted(name)} * 0D = 0, 1, null))" for name in names)
    return expr("array(" + ", ".join(counts) + ")")


def to_double_array(names: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return expr("array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")")


def standardize(
    values: Column, means: Iterable[float], stddevs: Iterable[float]
) -> Column:
    """Compute (value - mean) / stddev per array element, or 0 where stddev is not positive."""
    pairs = (
        (
            f"array({_double_literal_sql(mean)}, {_double_literal_sql(stddev)})"
            if stddev > 0
            else "array(0D, 0D)"
        )
        for mean, stddev in zip(means, stddevs, strict=True)
    )
    return zip_with(
        values,
        expr("array(" + ", ".join(pairs) + ")"),
        lambda value, pair: when(pair[1] > 0, (value - pair[0]) / pair[1]).otherwise(
            0.0
        ),
    )


def linear_combination(
    names: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    """Return the intercept plus the weighted sum of the named columns."""
    terms = (
        f"{quoted(name)} * {_double_literal_sql(w)}"
        for name, w in zip(names, weights, strict=True)
    )
    return expr(" + ".join([_double_literal_sql(intercept), *terms]))


def literal_array(numbers: Iterable[float]) -> Column:
    """Return the numbers as a literal array of doubles."""
    return expr("array(" + ", ".join(map(_double_literal_sql, numbers)) + ")")
