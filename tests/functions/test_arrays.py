import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pixelmill.functions.arrays import argmax, one_hot, rescale
from pixelmill.functions.sparse import densify
from pixelmill.functions.tensors import (
    flatten_picture,
    pixel_sum,
    max_pool_pyramid,
    reshape,
    unpack_pixels,
)
from tests.support.frames import evaluate


@pytest.fixture
def x(spark):
    return F.col("x")


def test_one_hot_returns_null_for_invalid_labels(spark, x):
    assert evaluate(spark, one_hot(x, 3), [1, 3, -1, None], "int") == [
        [0, 1, 0],
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("label", [9, None])
def test_strict_one_hot_raises_on_invalid_labels(spark, x, label):
    with pytest.raises(PySparkException, match="label outside 0-8"):
        evaluate(spark, one_hot(x, strict=True), [0, label], "int")


def test_argmax_inverts_one_hot_and_returns_first_index_on_ties(spark, x):
    assert evaluate(spark, argmax(one_hot(x)), list(range(9)), "int") == list(range(9))
    assert evaluate(spark, argmax(x), [[1, 3, 3], [], None], "array<double>") == [
        1,
        None,
        None,
    ]


def test_rescaling_does_not_clip(spark, x):
    assert evaluate(spark, rescale(x), [[0, 125, 250, 255, -25]], "array<int>") == [
        [0, 0.5, 1, 1.02, -0.1]
    ]
    assert evaluate(
        spark, rescale(x, (10, 20), (-1, 1)), [[10, 15, 30]], "array<int>"
    ) == [[-1, 0, 3]]
    with pytest.raises(ValueError, match="empty"):
        rescale(x, (5, 5))


def test_densify_accepts_unsorted_indices(spark, x):
    schema = "struct<dim:int, indices:array<int>, vals:array<double>>"
    assert evaluate(spark, densify(x), [(4, [3, 1], [6, 5]), (2, [], [])], schema) == [
        [0, 5, 0, 6],
        [0, 0],
    ]


def test_reshape_selects_shape_by_length_without_padding(spark, x):
    vectors = [[1, 2, 3, 4], None, [1, 2, 3], [1, 2, 3, 4, 5, 6]]
    reshaped = reshape(x, [(2, 2, 1), (1, 2, 3)])
    expected = [[[[1], [2]], [[3], [4]]], None, None, [[[1, 2, 3], [4, 5, 6]]]]
    assert evaluate(spark, reshaped, vectors, "array<float>") == expected
    assert evaluate(spark, flatten_picture(reshaped), vectors, "array<float>") == [
        vectors[0],
        None,
        None,
        vectors[3],
    ]
    with pytest.raises(PySparkException, match="length does not fit"):
        evaluate(spark, reshape(x, [(2, 2, 3)], strict=True), vectors, "array<float>")


def test_pooling_keeps_each_block_maximum(spark, x):
    pooled = max_pool_pyramid(x, (4, 4, 1), 2)
    assert evaluate(spark, pooled, [None, list(range(16))], "array<int>") == [
        None,
        [[5, 7, 13, 15], [15]],
    ]
    assert evaluate(spark, pooled, [None], "array<int>") == [None]
    with pytest.raises(ValueError, match="cannot be halved"):
        max_pool_pyramid(x, (4, 6, 1), 2)


def test_unpacks_and_sums_packed_pixels(spark, x):
    packed_pixels = [np.array([0.5, 2], "<f4").tobytes(), None, b""]
    assert evaluate(spark, unpack_pixels(x), packed_pixels, "binary") == [
        [0.5, 2],
        None,
        [],
    ]
    assert evaluate(
        spark, pixel_sum(unpack_pixels(x, "u1")), [b"\x01\xff", None], "binary"
    ) == [256, None]
