import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pixelmill.functions.png import decode_png, encode_png, is_readable_png
from tests.support.png_files import SIGNATURE, chunk, read_png, write_png

image_arrays = arrays(
    np.uint8,
    st.tuples(st.integers(1, 9), st.integers(1, 9), st.sampled_from([1, 3, 4])),
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def random_image(*shape):
    return np.random.default_rng(0).integers(0, 256, shape, np.uint8)


def assert_unreadable(content):
    assert decode_png(content) is None and not is_readable_png(content)


@deterministic_settings
@given(image_arrays, st.lists(st.integers(0, 4), min_size=1))
def test_decodes_png_with_any_filter_combination(image, filters):
    assert is_readable_png(write_png(image, filters))
    np.testing.assert_array_equal(decode_png(write_png(image, filters)), image)


@pytest.mark.parametrize("filters", [[4], [3], [2], [1, 4, 2]])
def test_decodes_tall_png_with_many_predictor_ties(filters):
    image = random_image(2100, 5, 3) % 7
    np.testing.assert_array_equal(decode_png(write_png(image, filters)), image)


@deterministic_settings
@given(image_arrays)
def test_encode_png_round_trips(image):
    np.testing.assert_array_equal(read_png(encode_png(image)), image)


def test_png_truncated_or_corrupted_at_any_offset_is_unreadable():
    # The corruption is synthetic.
    valid_png = write_png(random_image(3, 4, 3))
    for offset in range(len(valid_png)):
        assert_unreadable(valid_png[:offset])
        assert_unreadable(
            valid_png[:offset]
            + bytes([valid_png[offset] ^ 1])
            + valid_png[offset + 1 :]
        )


# Synthetic files with valid checksums but data that does not match the header.
@pytest.mark.parametrize(
    ("side", "data"),
    [
        (1, b"\0"),
        (1, b"\0\1\2"),
        (1, b"\5\1"),
        (0, b""),
        (2**31 - 1, b"\0\1"),
        (1, bytes(10**7)),
    ],
    ids=[
        "too short",
        "too long",
        "unknown filter",
        "no pixels",
        "vast header",
        "vast data",
    ],
)
def test_png_with_inconsistent_data_is_unreadable(side, data):
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", side, side, 8, 0, 0, 0, 0))
    assert_unreadable(
        SIGNATURE + header + chunk(b"IDAT", zlib.compress(data)) + chunk(b"IEND")
    )


def test_png_with_out_of_range_palette_index_is_unreadable():
    assert_unreadable(
        write_png(np.full((1, 1, 1), 2, np.uint8), palette=random_image(2, 3))
    )
