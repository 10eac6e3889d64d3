"""Builders for synthetic image files in every format and PNG layout, and for corrupt JPEG files."""

import struct
import zlib

import numpy as np
from pyspark.sql import SparkSession

from tests.support.png_files import COLOUR_TYPES, SIGNATURE, chunk, write_png

# (start row, start column, row stride, column stride) for each of the seven PNG interlacing passes.
ADAM7 = [
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
]


def build_png(
    samples: np.ndarray, bit_depth: int = 8, interlaced: bool = False
) -> bytes:
    height, width, channels = samples.shape
    passes = (
        [samples[top::dy, left::dx] for top, left, dy, dx in ADAM7]
        if interlaced
        else [samples]
    )
    rows = [
        row.reshape(-1, 1) >> np.arange(bit_depth)[::-1] & 1
        for pixels in passes
        if pixels.size
        for row in pixels
    ]
    data = zlib.compress(b"".join(b"\0" + np.packbits(row).tobytes() for row in rows))
    header = struct.pack(
        ">IIBBBBB", width, height, bit_depth, COLOUR_TYPES[channels], 0, 0, interlaced
    )
    return SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", data) + chunk(b"IEND")


def encode_with_java(
    spark: SparkSession, pixels: np.ndarray, format_name: str, progressive: bool = False
) -> bytes:
    imageio = spark._jvm.javax.imageio
    io = spark._jvm.java.io
    writer = imageio.ImageIO.getImageWritersByFormatName(format_name).next()
    buffer = io.ByteArrayOutputStream()
    stream = imageio.stream.MemoryCacheImageOutputStream(buffer)
    write_params = None
    if progressive:
        write_params = imageio.plugins.jpeg.JPEGImageWriteParam(None)
        write_params.setProgressiveMode(imageio.ImageWriteParam.MODE_DEFAULT)
    writer.setOutput(stream)
    image = imageio.ImageIO.read(io.ByteArrayInputStream(write_png(pixels)))
    writer.write(None, imageio.IIOImage(image, None, None), write_params)
    stream.close()
    return bytes(buffer.toByteArray())


def make_corrupt_jpegs(jpeg: bytes) -> dict[str, bytes]:
    """Return corrupt copies of a JPEG with their SOI and EOI markers intact."""
    scan_offset = jpeg.index(b"\xff\xda") + 2
    huffman_offset = jpeg.index(b"\xff\xc4") + 5
    data_offset = scan_offset + int.from_bytes(jpeg[scan_offset : scan_offset + 2])
    invalid_code_counts = bytes(
        [sum(jpeg[huffman_offset : huffman_offset + 16])] + [0] * 15
    )
    return {
        "half the scan": jpeg[: (data_offset + len(jpeg)) // 2] + b"\xff\xd9",
        "no scan data": jpeg[:data_offset] + b"\xff\xd9",
        "impossible table": jpeg[:huffman_offset]
        + invalid_code_counts
        + jpeg[huffman_offset + 16 :],
    }
