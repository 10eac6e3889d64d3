"""Column functions that operate on every value of an image.

Spark interprets array lambdas element by element, which is fine for a short vector but several times
slower than one Arrow batch for thousands of values per row. All of these functions propagate nulls and support
streaming. Flattened images are in row-major (height, width, channel) order, starting from the top row.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelmill.conventions import NUM_CLASSES, Shape
from pixelmill.functions.arrays import raise_error_with_value
from pixelmill.functions.batches import (
    split_by_lengths,
    from_matrix,
    to_matrix,
    restore_nulls,
)
from pixelmill.functions.pictures import max_pool_2x2


def reshape(
    values: Column,
    shapes: Sequence[Shape],
    element_type: str = "double",
    strict: bool = False,
) -> Column:
    """Reshape a flattened image to ``[row][column][channel]``, using the entry of ``shapes`` that matches its length.

    A vector of any other length is never padded or truncated: it yields null, or raises an error if ``strict``.
    """
    shape_by_length = {math.prod(shape): shape for shape in shapes}

    @F.arrow_udf(f"array<array<array<{element_type}>>>")
    def reshape_batch(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().drop_null().to_pylist()
        heights, widths, channels = (
            np.array([shape_by_length[length] for length in lengths], np.int32)
            .reshape(-1, 3)
            .T
        )
        pixels = split_by_lengths(vectors.flatten(), channels.repeat(heights * widths))
        return restore_nulls(
            vectors,
            split_by_lengths(split_by_lengths(pixels, widths.repeat(heights)), heights),
        )

    length = F.array_size(values)
    on_mismatch = (
        raise_error_with_value(
            f"length does not fit {' or '.join(map(str, shapes))}", length
        )
        if strict
        else None
    )
    return reshape_batch(
        F.when(~length.isin(*shape_by_length), on_mismatch).otherwise(
            values.cast(f"array<{element_type}>")
        )
    )


def flatten_picture(matrix: Column) -> Column:
    """Flatten a nested image array. This is the inverse of :func:`reshape`."""
    return F.flatten(F.flatten(matrix))


def max_pool_pyramid(values: Column, shape: Shape, levels: int) -> Column:
    """Apply 2x2 max pooling ``levels`` times and return an array with one flattened float image per level."""
    if levels < 1 or shape[0] % 2 ** levels or shape[1] % 2**levels:
        raise ValueError(f"a picture of shape {shape} cannot be halved {levels} times")

    @F.arrow_udf("array<array<float>>")
    def pool(vectors: pa.Array) -> pa.Array:
        non_null = vectors.drop_null()
        if not len(non_null):
            return pa.nulls(len(vectors), pa.list_(pa.list_(pa.float32())))
        images, pyramid = to_matrix(non_null, shape), []
        for _ in range(levels):
            images = max_pool_2x2(images)
            pyramid.append(images.reshape(len(non_null), -1))
        pooled = split_by_lengths(
            np.hstack(pyramid).ravel(),
            np.tile([level.shape[1] for level in pyramid], len(non_null)),
        )
        return restore_nulls(
            vectors, split_by_lengths(pooled, np.full(len(non_null), levels))
        )

    return pool(values.cast("array<float>"))


def pixel_sum(values: Column) -> Column:
    """Sum the values of a flattened image in double precision."""

    @F.arrow_udf("double")
    def sum_pixels(vectors: pa.Array) -> pa.Array:
        sums = [
            vector.values.to_numpy().sum(dtype=np.float64) if vector.is_valid else None
            for vector in vectors
        ]
        return pa.array(sums, pa.float64())

    return sum_pixels(values)


def channel_sums(pixels: Column, channels: int) -> Column:
    """Sum each channel of a flattened image stored as one byte per sample."""

    @F.arrow_udf("array<bigint>")
    def sum_channels(blobs: pa.Array) -> pa.Array:
        images = (
            np.frombuffer(blob.as_buffer(), np.uint8) for blob in blobs.drop_null()
        )
        sums = [
            [int(samples[channel::channels].sum()) for channel in range(channels)]
            for samples in images
        ]
        return restore_nulls(blobs, pa.array(sums, pa.list_(pa.int64())))

    return sum_channels(pixels)


def parse_uint8_pixels(line: Column, length: int) -> Column:
    """Parse a line's pixels to bytes; null unless it is a class digit and ``length`` plain integers from 0 to 255."""

    @F.arrow_udf("binary")
    def parse(lines: pa.Array) -> pa.Array:
        blobs = [
            _parse_uint8_samples(np.frombuffer(text.as_buffer(), np.uint8), length)
            for text in lines.drop_null()
        ]
        return restore_nulls(lines, pa.array(blobs, pa.binary()))

    return parse(line.cast("binary"))


def _parse_uint8_samples(text: np.ndarray, length: int) -> bytes | None:
    commas = np.flatnonzero(text == ord(","))
    digits = text - np.uint8(ord("0"))
    if (
        not 0 < len(commas) == length == np.count_nonzero(digits > 9)
        or commas[0] != 1
        or digits[0] >= NUM_CLASSES
    ):
        return None
    field_ends = np.append(commas[1:], len(text)) - 1
    widths = field_ends - commas
    if widths.min() < 1 or widths.max() > 3:
        return None
    tens, hundreds = (
        digits.take(field_ends - place) * (widths > place) for place in (1, 2)
    )
    samples = hundreds * np.uint16(100) + (
        tens * np.uint8(10) + digits.take(field_ends)
    )
    return samples.astype(np.uint8).tobytes() if samples.max() <= 255 else None


def pack_pixels(values: Column, otherwise: Column | None = None) -> Column:
    """Serialize a flattened image as little-endian float32 binary, which is much faster to write than an array.

    Falls back to ``otherwise`` where ``values`` is null.
    """

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array, fallbacks: pa.Array) -> pa.Array:
        blobs = [
            vector.values.to_numpy().astype("<f4").tobytes()
            for vector in vectors.drop_null()
        ]
        return restore_nulls(vectors, pa.array(blobs, fallbacks.type)).fill_null(
            fallbacks
        )

    return pack(values, F.lit(otherwise).cast("binary"))


def unpack_pixels(packed: Column, dtype: str = "<f4") -> Column:
    """Deserialize a binary column to a float array. ``dtype`` is the samples' NumPy dtype, e.g. ``u1`` for bytes."""

    @F.arrow_udf("array<float>")
    def unpack(blobs: pa.Array) -> pa.Array:
        images = [
            np.frombuffer(blob, dtype).astype(np.float32)
            for blob in blobs.drop_null().to_pylist()
        ]
        return restore_nulls(blobs, pa.array(images, pa.list_(pa.float32())))

    return unpack(packed)


def unpack_picture(packed: Column, length: int) -> Column:
    """Like :func:`unpack_pixels`, for a mix of byte and float images with ``length`` samples each."""

    @F.arrow_udf("array<float>")
    def unpack(blobs: pa.Array) -> pa.Array:
        non_null = blobs.drop_null()
        images = (
            to_matrix(non_null, (length,)) if len(non_null) else np.empty((0, length))
        )
        return restore_nulls(blobs, from_matrix(images.astype(np.float32, copy=False)))

    return unpack(packed)
