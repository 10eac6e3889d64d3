"""Deterministic train/test splits and round-robin assignment of training rows to workers."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.conventions import SEED, TEST_FRACTION
from pixelmill.functions.randomness import (
    RANDOM_BITS,
    deterministic_random_int,
    uniform,
)

# An exact split narrows down its cutoff by this many bits per pass, until few candidates remain.
_BITS_PER_PASS = 15
_FEW_DRAWS = 100_000


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("side", F.when(is_test, "test").otherwise("train"))


def _validate_fraction(fraction: Fraction | float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return Fraction(str(fraction))


def split_by_key(
    df: DataFrame,
    key: str,
    test_fraction: Fraction | float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side``, set to ``test`` with probability ``test_fraction`` based only on the key and the seed."""
    return _with_split(
        df, uniform(seed, "split", key) <= float(_validate_fraction(test_fraction))
    )


def split_exactly(
    df: DataFrame,
    key: str,
    test_fraction: Fraction | float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side``, set to ``test`` for exactly ``ceil(test_fraction * n)`` rows.

    The test rows are those whose unique keys produce the lowest random values. Rows are neither
    sorted nor shuffled: successive histograms of the random values, which read only the key,
    locate the cutoff row, and every row is then compared with it.
    """
    test_fraction = _validate_fraction(test_fraction)
    random_value = deterministic_random_int(seed, "split", key)
    candidates = df.select(random_value.alias("ticket"), key)
    cutoff_rank = None
    for remaining_bits in range(RANDOM_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        bucket = F.shiftright("ticket", remaining_bits)
        histogram = (
            candidates.groupBy(bucket.alias("bucket"))
            .count()
            .toArrow()
            .sort_by("bucket")
        )
        counts = histogram["count"].to_numpy()
        cutoff_rank = (
            math.ceil(test_fraction * int(counts.sum()))
            if cutoff_rank is None
            else cutoff_rank
        )
        if not cutoff_rank:
            return _with_split(df, F.lit(False))
        bucket_index = int(counts.cumsum().searchsorted(cutoff_rank))
        cutoff_rank -= int(counts[:bucket_index].sum())
        candidates = candidates.filter(
            bucket == histogram["bucket"][bucket_index].as_py()
        )
        if counts[bucket_index] <= _FEW_DRAWS:
            break
    cutoff_value, cutoff_key = sorted(candidates.collect())[cutoff_rank - 1]
    return _with_split(
        df,
        (random_value < cutoff_value)
        | ((random_value == cutoff_value) & (F.col(key) <= cutoff_key)),
    )


def is_sampled(key: str, fraction: float, seed: int = SEED) -> Column:
    """Return whether a row is in a deterministic random sample based only on the key and the seed."""
    return uniform(seed, "sample", key) <= float(_validate_fraction(fraction))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def assign_round_robin(
    df: DataFrame, workers: int, batch_size: int, window: int
) -> DataFrame:
    """Assign rows to workers round-robin by ``pos``, adding ``worker``, ``batch_no`` and ``window_no``.

    ``window`` is the number of batches that a worker trains on between commits.
    """
    if min(workers, batch_size, window) < 1:
        raise ValueError("workers, batch size and window must all be at least 1")
    pos = F.col("pos")
    return df.withColumns(
        {
            "worker": (pos % workers).cast("int"),
            "batch_no": integer_divide(pos, workers * batch_size),
            "window_no": integer_divide(pos, workers * batch_size * window),
        }
    )


def count_worker_chunks(
    row_count: Column, workers: Column, chunk_rows: Column
) -> Column:
    """Count the chunks of up to ``chunk_rows`` rows across all workers after round-robin assignment.

    Every worker has the same number of full chunks. Each remaining row adds one more chunk,
    up to one per worker.
    """
    full_chunks = (
        integer_divide(integer_divide(row_count, workers), chunk_rows) * workers
    )
    return full_chunks + F.least(workers, row_count - full_chunks * chunk_rows)
