"""Assign ordered row numbers without moving a whole table, or one large group, into a single partition.

Rows are split into ordered slices of bounded size and numbered within each slice. A small
table of row counts per slice then gives each slice's starting offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.conventions import SEED
from pixelmill.functions.arrays import constant_array
from pixelmill.functions.randomness import RANDOM_BITS, deterministic_random_int
from pixelmill.operators.joins import join_lookup
from pixelmill.session import shuffle_partitions
from pixelmill.sources.storage import materialize

_MAX_SLICE_BITS = 18


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``pos``, the zero-based row number by ``order_by``, either globally or per ``within`` group.

    When grouping, ``group_size`` is also added and the group keys must not be null. The sorted
    rows are materialized, so pass narrow rows and join any image data back afterwards.
    """
    sorted_df = df.orderBy(*within, *order_by)
    numbered_df = materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    return assign_positions_from_slices(numbered_df, within)


def assign_positions_from_slices(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute ``pos`` from ordered ``_slice`` ids and ``_row`` numbers that are consecutive within each slice."""
    slice_stats = df.groupBy(*within, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    return _add_offsets(df, slice_stats, within)


def random_sort_keys(key_cols: Sequence[str], seed: int = SEED) -> list[Column]:
    """Return the sort keys for the random order used by :func:`with_random_position`."""
    return [deterministic_random_int(seed, "shuffle", *key_cols), *map(F.col, key_cols)]


def with_random_position(
    df: DataFrame, key_cols: Sequence[str], seed: int = SEED, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``pos``, the zero-based position in a random order determined by the seed and the unique key.

    The random values are uniform, so their leading bits give balanced slices without sampling or
    materialization. Rows are shuffled once, and counting rows per slice reads only ``key_cols``.
    """
    sort_keys = random_sort_keys(key_cols, seed)
    slice_bits = min(
        _MAX_SLICE_BITS, shuffle_partitions(df.sparkSession).bit_length() + 3
    )
    sliced_df = df.withColumn(
        "_slice", F.shiftright(sort_keys[0], RANDOM_BITS - slice_bits).cast("int")
    )
    slice_stats = sliced_df.groupBy(*within, "_slice").agg(
        F.count("*").alias("_rows"), F.lit(1).alias("_first")
    )
    numbered_df = sliced_df.withColumn(
        "_row",
        F.row_number().over(Window.partitionBy(*within, "_slice").orderBy(*sort_keys)),
    )
    return _add_offsets(numbered_df, slice_stats, within)


def _add_offsets(
    numbered_df: DataFrame, slice_stats: DataFrame, within: Sequence[str]
) -> DataFrame:
    if within:
        group_window = Window.partitionBy(*within)
        offset = (
            F.sum("_rows").over(group_window.orderBy("_slice"))
            - F.col("_rows")
            - F.col("_first")
        )
        offsets = slice_stats.select(
            *within,
            "_slice",
            offset.alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size")
        )
        offset_df = join_lookup(numbered_df, offsets, [*within, "_slice"])
    else:
        counts = sorted(slice_stats.select("_slice", "_rows", "_first").collect())
        offsets = [0] * (counts[-1][0] + 1 if counts else 0)
        rows_before = 0
        for slice_id, row_count, first_row in counts:
            offsets[slice_id], rows_before = (
                rows_before - first_row,
                rows_before + row_count,
            )
        offset_df = numbered_df.withColumn(
            "_shift", constant_array(offsets, "bigint")[F.col("_slice")]
        )
    return offset_df.withColumn("pos", F.col("_row") + F.col("_shift")).drop(
        "_slice", "_row", "_shift"
    )
