"""Statistics per feature position.

Each task pre-aggregates its vectors into one row per position, so the shuffle size does not
grow with the number of images that a task reads.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.conventions import NUM_CLASSES
from pixelmill.functions.batches import from_matrix, to_matrix

_MOMENTS_SCHEMA = "pos int, examples bigint, min_value double, max_value double, mean double, squares double"

# Number of values cast to double precision per chunk.
_CHUNK_VALUES = 2**19


def compute_position_statistics(examples: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and sample standard deviation at each ``pos`` of equal-length ``features``.

    Squared deviations are summed around each partition's own mean and merged following Chan, Golub and
    LeVeque (1983), which avoids catastrophic cancellation when the variance is small and the mean is large.
    """
    n = F.col("examples")
    mean = F.col("mean")
    pos_window = Window.partitionBy("pos")
    partial_stats = examples.select("features").mapInArrow(
        _aggregate_moments, _MOMENTS_SCHEMA
    )
    partial_stats = partial_stats.withColumn(
        "offset", mean - F.sum(n * mean).over(pos_window) / F.sum(n).over(pos_window)
    )
    sum_squares = F.sum(F.col("squares") + n * F.col("offset") ** 2)
    return partial_stats.groupBy("pos").agg(
        F.sum(n).alias("examples"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum(n * mean) / F.sum(n)).alias("mean"),
        F.sqrt(F.try_divide(sum_squares, F.sum(n) - 1)).alias("std_dev"),
    )


def compute_class_sums(
    examples: DataFrame, num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Compute the per-class sums ``by_class`` and the total count ``examples`` at each ``pos`` of ``features``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count, sums = 0, 0.0
        for chunk, values in _iter_chunks(batches):
            count += len(values)
            sums += values.T @ np.eye(num_classes)[chunk["label"].to_numpy()]
        if count:
            yield _build_position_batch(count, by_class=from_matrix(sums))

    partial_sums = examples.select("label", "features").mapInArrow(
        aggregate_partition, "pos int, examples bigint, by_class array<double>"
    )
    totals = [F.sum(F.col("by_class")[k]) for k in range(num_classes)]
    return partial_sums.groupBy("pos").agg(
        F.sum("examples").alias("examples"), F.array(*totals).alias("by_class")
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in filter(len, batches):
        matrix = to_matrix(batch["features"])
        chunk_rows = max(1, _CHUNK_VALUES // matrix.shape[1])
        for start in range(0, len(batch), chunk_rows):
            yield batch.slice(start, chunk_rows), matrix[
                start : start + chunk_rows
            ].astype(np.float64)


def _aggregate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = 0
    min_value = np.inf
    max_value = -np.inf
    mean = 0.0
    sum_squares = 0.0
    for _, values in _iter_chunks(batches):
        delta = values.mean(axis=0) - mean
        weight = len(values) / (count + len(values))
        sum_squares += len(values) * values.var(axis=0) + count * weight * delta**2
        count = count + len(values)
        mean = mean + weight * delta
        min_value = np.minimum(min_value, values.min(axis=0))
        max_value = np.maximum(max_value, values.max(axis=0))
    if count:
        yield _build_position_batch(
            count,
            min_value=min_value,
            max_value=max_value,
            mean=mean,
            squares=sum_squares,
        )


def _build_position_batch(count: int, **stats: np.ndarray | pa.Array) -> pa.RecordBatch:
    (length,) = {len(values) for values in stats.values()}
    return pa.record_batch(
        {
            "pos": np.arange(length, dtype=np.int32),
            "examples": np.full(length, count),
            **stats,
        }
    )
