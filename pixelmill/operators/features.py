"""Assemble feature vectors from tables with one column per pixel, and encode them as model input."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.conventions import NUM_CLASSES, TABLE_PIXEL_SCALE, Shape
from pixelmill.functions.arrays import divide, one_hot
from pixelmill.functions.batches import from_matrix, to_matrix
from pixelmill.functions.tensors import reshape

NON_FEATURE_COLUMNS = ("example_id", "dataset", "label")


def feature_names(
    df: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the column names not in ``exclude``, in schema order."""
    return [name for name in df.columns if name not in exclude]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns_to_array(names: Sequence[str]) -> Column:
    """Combine the named columns into one array, preserving nulls."""
    return F.expr(f"array({', '.join(map(_quote_identifier, names))})")


def find_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return the rows that :func:`assemble` drops. The scan skips row groups whose statistics show no nulls."""
    return df.filter(
        " OR ".join(f"{_quote_identifier(name)} IS NULL" for name in feature_names(df))
    )


def assemble(df: DataFrame, feature_cols: Sequence[str] | None = None) -> DataFrame:
    """Replace the feature columns with one ``features`` array of doubles, dropping rows with a null feature."""
    feature_cols = feature_names(df) if feature_cols is None else list(feature_cols)
    passthrough_cols = [name for name in df.columns if name not in set(feature_cols)]
    return df.dropna(subset=feature_cols).select(
        *passthrough_cols,
        columns_to_array(feature_cols).cast("array<double>").alias("features"),
    )


def encode(
    examples: DataFrame, shape: Shape | None = None, strict: bool = True
) -> DataFrame:
    """Add ``label_encoded``, ``features_normalized`` and, if a shape is given, the nested ``matrix``.

    An out-of-range label or a vector that does not match the shape fails the job, or produces
    null if ``strict`` is false.
    """
    encoded = examples.withColumns(
        {
            "label_encoded": one_hot(F.col("label"), strict=strict),
            "features_normalized": divide(F.col("features"), TABLE_PIXEL_SCALE),
        }
    )
    if shape is None:
        return encoded
    return encoded.withColumn(
        "matrix", reshape(F.col("features_normalized"), [shape], strict=strict)
    )


def encode_batch(batch: pa.RecordBatch, shape: Shape) -> pa.RecordBatch:
    """Encode an Arrow batch within a task, like :func:`encode` in strict mode. ``features`` may also be packed."""
    labels = batch["label"].to_pylist()
    if invalid_labels := set(labels) - set(range(NUM_CLASSES)):
        raise ValueError(f"label outside 0-{NUM_CLASSES - 1}: {invalid_labels.pop()}")
    scaled = np.divide(
        to_matrix(batch["features"], shape), TABLE_PIXEL_SCALE, dtype=np.float64
    )
    encoded = batch.append_column(
        "label_encoded", from_matrix(np.eye(NUM_CLASSES)[labels])
    )
    encoded = encoded.append_column(
        "features_normalized", from_matrix(scaled.reshape(len(scaled), -1))
    )
    return encoded.append_column("matrix", from_matrix(scaled))


def with_split(df: DataFrame) -> DataFrame:
    """Add the ``split`` partition column, derived from ``dataset``: ``train``, ``test`` or ``other``.

    ``dataset`` remains a data column because partition directory names cannot represent every string.
    """
    dataset = F.col("dataset")
    return df.withColumn(
        "split", F.when(dataset.isin("train", "test"), dataset).otherwise("other")
    )


def filter_by_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """Return the rows of the given dataset (``train`` or ``test``)."""
    return df.filter(F.col("dataset") == dataset)
