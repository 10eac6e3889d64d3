"""Category indexing, standardisation and classification, fitted and saved as one Spark ML pipeline model."""

import uuid

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.session import use_small_batches
from pixelmill.training.logistic import fit_regression


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def _to_spark_ml_model(
    weights: np.ndarray, **params: object
) -> LogisticRegressionModel:
    """Build a Spark ML multinomial model from weights via its JVM constructor, which PySpark does not wrap."""
    (num_features, num_classes), uid = (
        weights[:-1].shape,
        f"LogisticRegression_{uuid.uuid4().hex[:12]}",
    )
    args = (
        uid,
        DenseMatrix(num_classes, num_features, weights[:-1].ravel()),
        DenseVector(weights[-1]),
        num_classes,
        True,
    )
    model = LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(
            "org.apache.spark.ml.classification.LogisticRegressionModel", *args
        )
    )
    for param, value in params.items():
        model.set(model.getParam(param), value)
    return model


def fit_pipeline(
    train_df: DataFrame, iterations: int = 20, reg_param: float = 0.01
) -> PipelineModel | None:
    """Fit the indexer, scaler and classifier on ``category`` and ``features``, or return None for empty input.

    The classifier is trained on the category index, so predictions and ``index_category`` share one
    encoding, which the indexer's ``labels`` map back to categories. The input is scanned more than once,
    so persist it first if it is expensive to compute.
    """
    stages = [
        StringIndexer(inputCol="category", outputCol="index_category"),
        StandardScaler(
            inputCol="features",
            outputCol="scaled_features",
            withMean=True,
            withStd=True,
        ),
    ]
    df = train_df.select("category", "features")
    with use_small_batches(df.sparkSession):
        if not df.count():
            return None
        indexer, scaler = Pipeline(stages=stages).fit(_with_vector(df)).stages
        indexed_df = indexer.transform(df).select(
            F.col("index_category").cast("int").alias("label"), "features"
        )
        scaler_stats = scaler.mean.toArray(), scaler.std.toArray()
        weights = fit_regression(
            indexed_df, len(indexer.labels), *scaler_stats, iterations, reg_param
        )
    columns = {"featuresCol": "scaled_features", "labelCol": "index_category"}
    classifier = _to_spark_ml_model(
        weights, family="multinomial", maxIter=iterations, regParam=reg_param, **columns
    )
    # Set handleInvalid after fitting; otherwise the classifier would get an extra class for unseen categories.
    return PipelineModel([indexer.setHandleInvalid("keep"), scaler, classifier])


def apply_pipeline(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``index_category`` (null for categories unseen in training) and ``prediction``."""
    category_index = F.col("index_category").cast("int")
    num_labels = len(model.stages[0].labels)
    return model.transform(_with_vector(df)).select(
        *df.drop("features").columns,
        F.when(category_index < num_labels, category_index).alias("index_category"),
        F.col("prediction").cast("int"),
    )
