"""Score DataFrames with fitted models."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from foldfit.functions.numeric import all_finite, linear_combination, quoted
from foldfit.operators.blocks import map_blocks
from foldfit.operators.prepare import Examples, require_numeric
from foldfit.operators.regression import fit
from foldfit.plans.recipes import PLAIN, FittedModel, Recipe
from foldfit.plans.splits import TEST, TRAIN, UNUSED, Splits
from foldfit.solvers.linear import LinearModel, predict_each


def with_prediction(df: DataFrame, model: FittedModel) -> DataFrame:
    """Add a ``prediction`` column, null where a feature value is missing. ``df`` may be streaming.

    Features are resolved by name. Raises ``ValueError`` if a feature column is absent.
    """
    require_numeric(df, model.features)
    linear_model = model.linear
    prediction = linear_combination(
        model.features, linear_model.coefficients, linear_model.intercept
    )
    return df.withColumn("prediction", when(all_finite(model.features), prediction))


def predict_test_rows(
    examples: Examples, is_train: Column, recipe: Recipe = PLAIN
) -> DataFrame:
    """Fit on rows matching ``is_train`` and return the rest with ``label`` and ``prediction``."""
    model = fit(examples.where(is_train), recipe).linear
    prediction = linear_combination(
        examples.features, model.coefficients, model.intercept
    )
    label = col(quoted(examples.label))
    return examples.rows.where(~is_train).withColumns(
        {"label": label, "prediction": prediction}
    )


def predict_splits(
    examples: Examples,
    splits: Splits,
    models: Mapping[str, Sequence[LinearModel]],
    keep: Sequence[str] = (),
    with_training: bool = False,
) -> DataFrame:
    """Score each split's test rows, and also its training rows if ``with_training`` is set.

    Returns one row per scored row and split, with the ``keep`` columns, the split ID, ``is_train``
    and ``label``. Each entry of ``models`` holds one model per split and adds a prediction column,
    which is null for splits with no training rows.
    """
    split_ids = np.array(splits.ids, dtype=np.int32)
    get_roles = splits.roles

    def predict(blocks):
        for block, batch in blocks:
            roles = get_roles(batch["draws"])
            mask = roles != UNUSED if with_training else roles == TEST
            row_indices, split_indices = np.nonzero(mask)
            predictions = (
                predict_each(split_models, block[:, :-1])[mask]
                for split_models in models.values()
            )
            yield (
                *(batch[name].take(row_indices) for name in keep),
                split_ids[split_indices],
                roles[mask] == TRAIN,
                block[row_indices, -1],
                *(pa.array(values, from_pandas=True) for values in predictions),
            )

    dtypes = dict(examples.rows.dtypes)
    fields = (
        *(f"{quoted(name)} {dtypes[name]}" for name in keep),
        f"{splits.name} int, is_train boolean, label double",
        *(f"{quoted(name)} double" for name in models),
    )
    return map_blocks(
        examples.rows, examples.columns, predict, ", ".join(fields), keep, splits
    )
