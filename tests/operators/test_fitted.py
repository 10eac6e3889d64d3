"""Test fitted transformers and metrics against Spark ML and NumPy."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pixelmill.operators.metrics import compute_class_metrics, compute_overall_metrics
from pixelmill.operators.quantiles import (
    channel_histogram,
    exact_quantiles,
    with_cumulative_counts,
)
from pixelmill.operators.scalers import Scaler
from pixelmill.sources.tables import create_small_dataframe
from tests.support.tables import assert_rows


def examples(spark, matrix):
    return create_small_dataframe(
        spark, list(enumerate(matrix)), "id bigint, features array<double>"
    )


def make_categories_df(spark, categories):
    return create_small_dataframe(
        spark, list(enumerate(categories)), "id bigint, category string"
    )


def test_saved_scalers_match_spark_ml_on_unseen_rows(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(40, 3)) * [1, 50, 0] + [0, 9, 4]
    train_df = examples(spark, matrix[:20])
    test_df = examples(spark, matrix[20:])
    Scaler.fit(train_df).save(spark, str(tmp_path / "scaler.json"))
    scaler = Scaler.load(spark, str(tmp_path / "scaler.json"))
    for scale_fn, spark_ml_scaler in (
        (scaler.to_unit_range, MinMaxScaler()),
        (scaler.standardize, StandardScaler(withMean=True)),
    ):
        vector_dfs = [
            df.withColumn("vector", array_to_vector("features"))
            for df in (train_df, test_df)
        ]
        scaled_df = (
            spark_ml_scaler.setInputCol("vector")
            .setOutputCol("scaled")
            .fit(vector_dfs[0])
            .transform(vector_dfs[1])
        )
        expected = scaled_df.select(
            "id", vector_to_array("scaled").alias("scaled")
        ).toArrow()
        assert_rows(
            test_df.select("id", scale_fn(F.col("features")).alias("scaled")), expected
        )
    with pytest.raises(PySparkException, match="fitted on 3 features"):
        examples(spark, [[1.0]]).select(scaler.standardize(F.col("features"))).collect()


def test_std_dev_is_numerically_stable_with_large_mean(spark):
    matrix = 1e9 + np.random.default_rng(0).normal(size=(200, 2))
    assert Scaler.fit(examples(spark, matrix)).std_dev == pytest.approx(
        matrix.std(axis=0, ddof=1), rel=1e-6
    )


def test_quantiles_are_exact_for_any_sign_and_magnitude(spark):
    rng = np.random.default_rng(0)
    probabilities = (0.01, 0.25, 0.5, 0.99)
    matrix = (
        rng.integers(-5, 9, (51, 41)) * 10 ** rng.uniform(-44, 37, (51, 41))
    ).astype(np.float32)
    histogram_df = channel_histogram(
        examples(spark, matrix.astype(float)).withColumn("g", F.lit("all")), "g", 1
    )
    (actual,) = (
        with_cumulative_counts(histogram_df, ["g"])
        .agg(exact_quantiles(probabilities))
        .first()
    )
    assert actual == np.quantile(matrix, probabilities, method="inverted_cdf").tolist()


def test_overall_metrics_match_spark_ml(spark):
    counts = [(0, 0, 1), (1, 1, 1), (1, 2, 1), (2, 2, 1)]
    confusion_df = create_small_dataframe(
        spark, counts, "label int, prediction_index int, n bigint"
    )
    predictions_df = confusion_df.withColumn(
        "prediction", F.col("prediction_index").cast("double")
    )
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(predictions_df)
    assert_rows(
        compute_overall_metrics(compute_class_metrics(confusion_df, []), []),
        [(4, 0.75, 0.875, f1)],
    )
