"""Convert fitted models to and from ``pyspark.ml`` pipelines, for use without this library."""

import uuid

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCAModel, StandardScalerModel, VectorAssembler
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.wrapper import JavaModel

from foldfit.plans.recipes import FittedModel
from foldfit.solvers.linear import Components
from foldfit.solvers.moments import Moments


def to_pipeline_model(model: FittedModel, train: Moments) -> PipelineModel:
    """Convert a model fitted on ``train`` to Spark assembler, scaler, PCA and regression stages."""
    stages = [VectorAssembler(inputCols=list(model.features), outputCol="assembled")]
    if model.means is not None:
        scaler_stats = DenseVector(np.nan_to_num(model.stddevs)), DenseVector(
            model.means
        )
        scaler = _build_fitted_stage(StandardScalerModel, *scaler_stats)
        scaler.set(scaler.withMean, True)
        stages.append(scaler.setInputCol("assembled").setOutputCol("scaled"))
    if model.loadings is not None:
        n_features, k = model.loadings.shape
        variances = Components.of(train.without_label()).variances
        loadings = DenseMatrix(n_features, k, model.loadings.ravel("F"))
        pca = _build_fitted_stage(
            PCAModel, loadings, DenseVector(variances[:k] / (variances.sum() or 1))
        )
        pca.set(pca.k, k)
        stages.append(pca.setInputCol("scaled").setOutputCol("scores"))
    regression = _build_fitted_stage(
        LinearRegressionModel, DenseVector(model.coefficients), model.intercept
    )
    return PipelineModel(
        [*stages, regression.setFeaturesCol(stages[-1].getOutputCol())]
    )


def from_pipeline_model(pipeline: PipelineModel) -> FittedModel:
    """Convert a pipeline built by ``to_pipeline_model`` back to a ``FittedModel``."""
    assembler, *feature_stages, regression = pipeline.stages
    params = {}
    for stage in feature_stages:
        if isinstance(stage, PCAModel):
            params["loadings"] = stage.pc.toArray()
        else:
            params.update(means=stage.mean.toArray(), stddevs=stage.std.toArray())
    features = tuple(assembler.getInputCols())
    return FittedModel(
        features, regression.coefficients.toArray(), regression.intercept, **params
    )


def _build_fitted_stage(model_cls: type[JavaModel], *args: object) -> JavaModel:
    """Build a fitted stage through its JVM constructor, which PySpark does not expose."""
    java_class = f"{model_cls.__module__.replace('pyspark', 'org.apache.spark')}.{model_cls.__name__}"
    return model_cls(
        model_cls._new_java_obj(
            java_class, f"{model_cls.__name__}_{uuid.uuid4().hex[:12]}", *args
        )
    )
