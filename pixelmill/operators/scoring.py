"""Run network inference on DataFrames. Weights are broadcast once and rows are not shuffled."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelmill.functions.arrays import argmax
from pixelmill.functions.batches import from_matrix, to_matrix, restore_nulls
from pixelmill.training.layers import softmax
from pixelmill.training.network import Network, check_size

# Limit the rows and input values scored per chunk to bound each task's memory use.
CHUNK_ROWS = 512
CHUNK_VALUES = 2**19

_SCORES_SCHEMA = "model_name string, logits array<double>, probs array<double>"


def predict(
    df: DataFrame, network: Network, features_col: str = "features"
) -> DataFrame:
    """Replace ``features_col`` with ``logits``, ``probs`` and ``prediction_index``; see :func:`predict_each`."""
    return predict_each(df, {"": network}, features_col).drop("model_name")


def predict_each(
    df: DataFrame, networks: dict[str, Network], features_col: str = "features"
) -> DataFrame:
    """Score every row with each network in one pass, in double precision, emitting one row per ``model_name``.

    ``features_col`` holds a numeric array or packed pixels and is divided by each network's divisor. Null features
    produce null scores. All other columns are passed through, so select only those needed. Supports streaming.
    """
    shape, *other_shapes = {network.input_shape for network in networks.values()}
    if other_shapes:
        raise ValueError("networks that are scored together must take the same input")
    check_size([layer for network in networks.values() for layer in network.layers])
    broadcast_weights = df.sparkSession.sparkContext.broadcast(
        {name: net.weights for name, net in networks.items()}
    )
    architectures = {
        name: net.with_weights(np.empty(0)) for name, net in networks.items()
    }
    chunk_rows = min(CHUNK_ROWS, math.ceil(CHUNK_VALUES / math.prod(shape)))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        float64_networks = {
            name: net.with_weights(broadcast_weights.value[name].astype(np.float64))
            for name, net in architectures.items()
        }
        for chunk in (
            batch.slice(start, chunk_rows)
            for batch in batches
            for start in range(0, len(batch), chunk_rows)
        ):
            passthrough = chunk.drop_columns(features_col)
            non_null_features = chunk[features_col].drop_null()
            inputs = (
                to_matrix(non_null_features, shape).astype(np.float64)
                if len(non_null_features)
                else None
            )
            for name, network in float64_networks.items():
                logits = (
                    np.empty((0, network.classes))
                    if inputs is None
                    else network.logits(inputs / network.divisor)
                )
                scores = [
                    restore_nulls(chunk[features_col], from_matrix(matrix))
                    for matrix in (logits, softmax(logits))
                ]
                columns = [*passthrough.columns, pa.repeat(name, len(chunk)), *scores]
                yield pa.record_batch(
                    columns,
                    names=[*passthrough.schema.names, "model_name", "logits", "probs"],
                )

    schema = StructType(
        [*df.drop(features_col).schema, *StructType.fromDDL(_SCORES_SCHEMA)]
    )
    return df.mapInArrow(score_batches, schema).withColumn(
        "prediction_index", argmax(F.col("probs"))
    )
