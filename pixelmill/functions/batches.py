"""Moving vectors between Arrow batches and NumPy inside a task, without per-value work."""

import math

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array, shape: tuple[int, ...] | None = None) -> np.ndarray:
    """Stack a non-empty column of equally long vectors, each as a flat row or in the given shape.

    The vectors may be arrays of numbers, nested to any depth, or binary. Each binary cell holds a byte per
    sample or, if it is four times as long as ``shape`` needs, a little-endian 32-bit float.
    """
    if vectors.null_count:
        raise ValueError("a feature vector is null")
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        cells = (vector.as_buffer() for vector in vectors)
        as_floats = shape and 4 * math.prod(shape)
        matrix = np.stack(
            [
                np.frombuffer(cell, "<f4" if len(cell) == as_floats else np.uint8)
                for cell in cells
            ]
        )
    else:
        matrix = _flatten_to_numpy(vectors).reshape(len(vectors), -1)
    if shape and matrix.shape[1] != math.prod(shape):
        raise ValueError(
            f"a vector of {matrix.shape[1]} values does not fit the shape {shape}"
        )
    return matrix.reshape(-1, *shape) if shape else matrix


def _flatten_to_numpy(values: pa.Array) -> np.ndarray:
    while pa.types.is_list(values.type):
        if np.ptp(np.diff(values.offsets.to_numpy())):
            raise ValueError("feature vectors differ in length")
        values = values.flatten()
    if values.null_count:
        raise ValueError("a feature vector holds a null")
    return values.to_numpy()


def split_by_lengths(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Cut values into consecutive arrays of the given lengths, without copying them."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """One array per row of a matrix, nested if it has more than two axes."""
    values = matrix.ravel()
    for axis in range(matrix.ndim - 1, 0, -1):
        values = split_by_lengths(
            values, np.full(math.prod(matrix.shape[:axis]), matrix.shape[axis])
        )
    return values


def restore_nulls(source: pa.Array, results: pa.Array) -> pa.Array:
    """Put the results for the non-null cells of ``source`` in those cells' places, and nulls in the others."""
    absent = source.is_null().to_numpy(zero_copy_only=False)
    return (
        results.take(pa.array((~absent).cumsum() - 1, mask=absent))
        if source.null_count
        else results
    )
