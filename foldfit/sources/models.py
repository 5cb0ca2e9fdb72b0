"""Save and load fitted models as JSON: feature names, scaler, components and coefficients."""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from foldfit.plans.recipes import FittedModel
from foldfit.sources import folders


def save_model(spark: SparkSession, model: FittedModel, path: str) -> None:
    """Write the model as JSON at full precision. Fails if the file already exists."""
    folders.require_paths_absent(spark, path)
    params = {name: value for name, value in asdict(model).items() if value is not None}
    folders.write_text(
        spark, path, json.dumps(params, default=np.ndarray.tolist, indent=2) + "\n"
    )


def load_model(spark: SparkSession, path: str) -> FittedModel:
    params = json.loads(folders.read_text(spark, path))
    features = tuple(params.pop("features"))
    intercept = params.pop("intercept")
    arrays = {name: np.array(values, dtype=float) for name, values in params.items()}
    return FittedModel(features=features, intercept=intercept, **arrays)
