import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from pixelmill.training.staged import apply_pipeline, fit_pipeline


def make_synthetic_df(spark, num_classes):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, num_classes, 60)
    features = (
        rng.integers(0, 40, (60, 200))
        + rng.integers(0, 150, (60, 1))
        + 9.0 * labels[:, None]
    )
    features[:, 0], features[3, 1] = 7, 300.5
    return spark.createDataFrame(
        pa.table({"category": labels.astype(str), "features": features.tolist()})
    ).coalesce(1)


def test_classifier_matches_spark_ml_without_caching_doubles(spark, monkeypatch):
    df = make_synthetic_df(spark, 3)
    with monkeypatch.context() as patch:
        patch.setattr(
            LogisticRegression,
            "fit",
            lambda *_: pytest.fail("this estimator caches every value"),
        )
        indexer, scaler, classifier = fit_pipeline(df, iterations=12).stages
    indexer.setHandleInvalid("error")
    scaled_df = scaler.transform(
        indexer.transform(df.withColumn("features", array_to_vector("features")))
    )
    column_params = {"featuresCol": "scaled_features", "labelCol": "index_category"}
    expected = LogisticRegression(
        family="multinomial", maxIter=12, regParam=0.01, **column_params
    ).fit(scaled_df)
    np.testing.assert_allclose(
        classifier.coefficientMatrix.toArray(),
        expected.coefficientMatrix.toArray(),
        atol=1e-7,
    )
    np.testing.assert_allclose(
        classifier.interceptVector.toArray(),
        expected.interceptVector.toArray(),
        atol=1e-7,
    )


def test_single_category_is_always_predicted(spark):
    df = make_synthetic_df(spark, 1)
    assert {
        row.prediction for row in apply_pipeline(fit_pipeline(df), df).collect()
    } == {0}
