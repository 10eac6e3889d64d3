"""Turning the ``content`` of image files into pixels, and pixels into JPEG files.

Decoding, resizing and colour conversion happen in one step, so that full-size pixels neither
cross between Python and the JVM twice nor enter a shuffle.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from pixelmill.conventions import IMAGE_PIXEL_SCALE, Size
from pixelmill.functions.jpeg import encode_jpeg, probe_jpeg
from pixelmill.functions.pictures import COLOUR_MODES, resize, convert_colour_mode
from pixelmill.functions.png import decode_png, is_readable_png
from pixelmill.operators.cells import map_cells

SHAPE_SCHEMA = "height int, width int, channels int"


def map_pictures(
    files: DataFrame,
    describe: Callable[[np.ndarray], tuple],
    schema: str,
    size: Size | None = None,
    mode: str | None = None,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Replace PNG ``content`` by the columns that ``describe`` makes of each picture.

    The picture is first brought to ``size`` and ``mode``, where given. Unreadable files are
    skipped, or get nulls if ``keep_unreadable``.
    """
    if mode not in (None, *COLOUR_MODES) or (size and min(size) < 1):
        raise ValueError(f"cannot convert pictures to size {size} and mode {mode!r}")

    def convert(content: bytes | None) -> tuple | None:
        picture = decode_png(content)
        if picture is None:
            return None
        picture = convert_colour_mode(picture, mode) if mode else picture
        return describe(resize(picture, size) if size else picture)

    return map_cells(files, "content", convert, schema, keep_unreadable)


def with_readability(files: DataFrame) -> DataFrame:
    """Replace ``content`` by ``readable``: whether it is a PNG that decodes."""
    return map_cells(
        files,
        "content",
        lambda content: (is_readable_png(content),),
        "readable boolean",
    )


def decode_to_bytes(
    files: DataFrame,
    size: Size | None = None,
    mode: str | None = None,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Decode to the picture's shape, its ``channel_sums``, and flat ``pixels`` of one byte per sample."""

    def describe(picture: np.ndarray) -> tuple:
        sums = picture.sum(axis=0, dtype=np.uint32).sum(axis=0, dtype=np.int64)
        return *picture.shape, sums, picture.tobytes()

    schema = f"{SHAPE_SCHEMA}, channel_sums array<bigint>, pixels binary"
    return map_pictures(files, describe, schema, size, mode, keep_unreadable)


def decode_to_array(
    files: DataFrame, size: Size | None = None, mode: str | None = None
) -> DataFrame:
    """Decode to the picture's shape and flat ``pixels`` that array functions can work on."""
    schema = f"{SHAPE_SCHEMA}, pixels array<smallint>"
    return map_pictures(
        files,
        lambda picture: (*picture.shape, picture.ravel().astype(np.int16)),
        schema,
        size,
        mode,
    )


def decode_to_unit_range(files: DataFrame, size: Size) -> DataFrame:
    """Decode to flat RGB ``pixels`` from 0 to 1, with two checksums that spare readers a pass over them.

    ``pixel_sum`` adds the values, and ``weighted_sum`` each value times its place from 1. The pixels
    are packed as little-endian 32-bit floats, which Parquet takes three times as fast as an array. Training
    and scoring read them as they are, and :func:`~pixelmill.functions.tensors.unpack_pixels` gives the array.
    """

    def describe(picture: np.ndarray) -> tuple:
        rows = picture.reshape(len(picture), -1)
        by_row = rows.sum(axis=1, dtype=np.int64)
        by_column = rows.sum(axis=0, dtype=np.int64)
        weighted = by_row @ np.arange(
            0, rows.size, len(by_column)
        ) + by_column @ np.arange(1, len(by_column) + 1)
        scaled = np.divide(rows, IMAGE_PIXEL_SCALE, dtype="<f4")
        return (
            by_row.sum() / IMAGE_PIXEL_SCALE,
            weighted / IMAGE_PIXEL_SCALE,
            scaled.tobytes(),
        )

    return map_pictures(
        files,
        describe,
        "pixel_sum double, weighted_sum double, pixels binary",
        size,
        "rgb",
    )


def decode_to_modes(files: DataFrame, modes: tuple[str, ...]) -> DataFrame:
    """Decode to ``height``, ``width`` and one column of bytes per colour mode, named after it."""

    def describe(picture: np.ndarray) -> tuple:
        return *picture.shape[:2], *[
            convert_colour_mode(picture, mode).tobytes() for mode in modes
        ]

    return map_pictures(
        files,
        describe,
        ", ".join(["height int, width int", *[f"{mode} binary" for mode in modes]]),
    )


def recode_as_jpeg(files: DataFrame, size: Size) -> DataFrame:
    """Replace PNG ``content`` by that of an RGB JPEG of ``size``, with its ``channel_means``; nulls if unreadable."""

    def describe(picture: np.ndarray) -> tuple:
        content, means = encode_jpeg(picture)
        return *picture.shape[:2], means, content

    schema = "height int, width int, channel_means array<double>, content binary"
    return map_pictures(files, describe, schema, size, "rgb", keep_unreadable=True)


def with_jpeg_shape(files: DataFrame) -> DataFrame:
    """Replace ``content`` by the shape of a readable JPEG, without decoding it; nulls for anything else."""
    return map_cells(files, "content", probe_jpeg, SHAPE_SCHEMA, keep_failed=True)
