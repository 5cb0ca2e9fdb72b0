"""Prepare training examples (rows, features and label) from an articles table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log
from pyspark.sql.types import NumericType

from foldfit.columns import FEATURES, LABEL, SHARES
from foldfit.functions.numeric import all_finite, quoted, to_double_array


@dataclass(frozen=True)
class Examples:
    """Rows whose feature and label columns are all finite numbers."""

    rows: DataFrame
    features: tuple[str, ...] = FEATURES
    label: str = LABEL

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns followed by the label, in the order the solvers expect."""
        return (*self.features, self.label)

    def where(self, condition: Column) -> "Examples":
        return replace(self, rows=self.rows.where(condition))


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names, as left by a header such as ``a, b``."""
    return df.toDF(*(name.strip() for name in df.columns))


def columns_except(df: DataFrame, exclude: Iterable[str]) -> tuple[str, ...]:
    """Return the column names not in ``exclude``, in schema order. Unknown names are ignored."""
    excluded = {name.strip() for name in exclude}
    return tuple(name for name in df.columns if name.strip() not in excluded)


def numeric_columns(df: DataFrame) -> tuple[str, ...]:
    return tuple(
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    require_columns(df, columns)
    numeric = set(numeric_columns(df))
    if non_numeric := [name for name in columns if name not in numeric]:
        raise ValueError(f"these columns are not numeric: {', '.join(non_numeric)}")


def validate_features(
    df: DataFrame, features: Sequence[str], target: str = SHARES
) -> None:
    """Raise ``ValueError`` if features are missing, non-numeric, or would leak the label."""
    if not features:
        raise ValueError("a model needs at least one feature")
    target_columns = {SHARES, LABEL, target.strip().lower()}
    if leaky_features := [
        name for name in features if name.strip().lower() in target_columns
    ]:
        raise ValueError(
            f"these features would leak the label: {', '.join(leaky_features)}"
        )
    require_numeric(df, [*features, target])


def is_usable(features: Sequence[str] = FEATURES, target: str = SHARES) -> Column:
    """Return a predicate for rows with finite features and a finite, positive target."""
    return (col(quoted(target)) > 0) & all_finite([*features, target])


def build_log_examples(
    df: DataFrame, features: Sequence[str] = FEATURES, target: str = SHARES
) -> Examples:
    """Filter to usable rows and add the natural logarithm of the target as the label."""
    validate_features(df, features, target)
    labelled_df = df.where(is_usable(features, target)).withColumn(
        LABEL, log(quoted(target))
    )
    return Examples(labelled_df, tuple(features), LABEL)


def assemble(examples: Examples, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, ``features`` as an array of doubles, and ``label``."""
    label = col(quoted(examples.label)).cast("double")
    return examples.rows.select(
        *keep,
        to_double_array(examples.features).alias("features"),
        label.alias("label"),
    )
