"""Exact per-group quantiles for large datasets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.functions.batches import to_matrix
from pixelmill.sources.storage import materialize

# With 128 buckets per power of two, each bucket holds fewer than 100,000 distinct 32-bit floats.
_BUCKETS_PER_OCTAVE = 128
_MIN_EXPONENT = -150


def _log_bucket(value: Column) -> Column:
    """Return a logarithmic bucket id that is monotonically non-decreasing in ``value``."""
    magnitude = F.floor((F.log2(F.abs(value)) - _MIN_EXPONENT) * _BUCKETS_PER_OCTAVE)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def channel_histogram(
    examples: DataFrame, group_col: str, num_channels: int
) -> DataFrame:
    """Count the occurrences ``n`` of each ``value`` in flattened images, per group and ``channel``.

    Pixel values have low cardinality, so pre-aggregating within each task leaves very little to shuffle.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            images = to_matrix(batch["features"])
            groups = batch[group_col].dictionary_encode("encode")
            for group_index, channel in np.ndindex(
                len(groups.dictionary), num_channels
            ):
                pixels = images[
                    groups.indices.to_numpy() == group_index, channel::num_channels
                ]
                values, counts = np.unique(pixels, return_counts=True)
                keys = [
                    pa.repeat(groups.dictionary[group_index], len(values)),
                    np.full(len(values), channel, np.int32),
                ]
                yield pa.record_batch(
                    [*keys, values, counts], names=[group_col, "channel", "value", "n"]
                )

    features_df = examples.select(group_col, F.col("features").cast("array<float>"))
    schema = f"{group_col} {features_df.schema[group_col].dataType.simpleString()}, channel int, value float, n bigint"
    return (
        features_df.mapInArrow(count_values, schema)
        .groupBy(group_col, "channel", "value")
        .agg(F.sum("n").alias("n"))
    )


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the cumulative count ``at_or_below`` and the group ``total`` to a histogram.

    The input holds a count ``n`` for each finite 32-bit ``value``. Cumulative sums run across
    bucket totals and within each bucket, never over all rows of a group.
    """
    counts = materialize(histogram).withColumn("band", _log_bucket(F.col("value")))
    group_window = Window.partitionBy(*group_cols)
    bucket_keys = [*group_cols, "band"]
    bucket_counts = counts.groupBy(bucket_keys).agg(F.sum("n").alias("n"))
    bucket_counts = bucket_counts.select(
        *bucket_keys,
        (F.sum("n").over(group_window.orderBy("band")) - F.col("n")).alias("below"),
        F.sum("n").over(group_window).alias("total"),
    )
    at_or_below = F.col("below") + F.sum("n").over(
        Window.partitionBy(bucket_keys).orderBy("value")
    )
    return counts.join(bucket_counts, bucket_keys).select(
        *group_cols, "value", "n", at_or_below.alias("at_or_below"), "total"
    )


def exact_quantiles(probabilities: Sequence[float]) -> Column:
    """Aggregate :func:`with_cumulative_counts` output into the smallest value whose CDF reaches each probability."""
    cdf = F.col("at_or_below") / F.col("total")
    return F.array(
        *[F.min(F.when(cdf >= p, F.col("value"))).cast("double") for p in probabilities]
    )
