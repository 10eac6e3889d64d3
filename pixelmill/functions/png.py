"""Decode and encode PNGs stored in a binary column, which Spark's file-based image source cannot do.

A PNG is readable if it is complete, valid and non-interlaced, with 8-bit greyscale, RGB, palette or RGBA samples.
"""

import struct
import zlib
from collections import defaultdict

import numpy as np
from numpy.lib.stride_tricks import as_strided

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Bytes per pixel for each supported colour type: greyscale, RGB, palette and RGBA.
_BYTES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 6: 4}
_PALETTE_COLOUR_TYPE = 3
_COLOUR_TYPES = {
    size: colour_type
    for colour_type, size in _BYTES_PER_PIXEL.items()
    if colour_type != _PALETTE_COLOUR_TYPE
}
_SUPPORTED_LAYOUTS = [
    bytes([8, colour_type, 0, 0, 0]) for colour_type in _BYTES_PER_PIXEL
]
# Map 16-bit greyscale (bit depth, colour type), without and with alpha, to the 8-bit layout of equal pixel size.
_GREY16_TO_8BIT_LAYOUTS = {bytes([16, 0]): bytes([8, 4]), bytes([16, 4]): bytes([8, 6])}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)

# Weights of the left and upper neighbours in each filter's predictor, in units of 1/2.
_FILTER_NEIGHBOUR_WEIGHTS = np.array([(0, 0), (2, 0), (0, 2), (1, 1), (0, 0)], np.int16)

# Number of rows to unfilter at a time, which bounds memory usage for very tall images.
_BAND_ROWS = 1024

_DECODE_ERRORS = (ValueError, LookupError, OverflowError, struct.error, zlib.error)


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to a ``height x width x channels`` array, or return None if it is not readable."""
    try:
        return _decode(*_read_scanlines(content))
    except _DECODE_ERRORS:
        return None


def is_readable_png(content: bytes | None) -> bool:
    """Check whether :func:`decode_png` would succeed. Only palette images can fail after the scanlines are read."""
    try:
        filters, samples, palette = _read_scanlines(content)
        if palette is not None:
            _decode(filters, samples, palette)
    except _DECODE_ERRORS:
        return False
    return True


def encode_png(image: np.ndarray) -> bytes:
    """Encode a greyscale, RGB or RGBA image as a PNG at a low compression level."""
    height, width, channels = image.shape
    unfiltered_rows = np.pad(image.reshape(height, -1), ((0, 0), (1, 0)))
    header = struct.pack(">IIBBBBB", width, height, 8, _COLOUR_TYPES[channels], 0, 0, 0)
    return _build_png(header, zlib.compress(unfiltered_rows.tobytes(), 1))


def is_supported_png(content: bytes | None) -> bool:
    """Check whether the file header declares a layout that :func:`decode_png` supports."""
    return (
        bool(content)
        and content.startswith(SIGNATURE)
        and content[24:29] in _SUPPORTED_LAYOUTS
    )


def is_intact_png(content: bytes) -> bool:
    """Check PNG integrity: supported layouts must be readable, and others must have valid chunks through IEND."""
    if is_supported_png(content):
        return is_readable_png(content)
    try:
        return content.startswith(SIGNATURE) and b"IDAT" in _parse_chunks(content)
    except _DECODE_ERRORS:
        return False


def reinterpret_grey16_as_8bit(content: bytes) -> bytes | None:
    """Reinterpret an intact 16-bit greyscale PNG as 8-bit, with the high bytes in the first channel.

    Spark's image source would otherwise keep the low bytes. Return None for other file formats.
    """
    if not content.startswith(SIGNATURE) or not (
        layout := _GREY16_TO_8BIT_LAYOUTS.get(content[24:26])
    ):
        return None
    return _build_png(
        content[16:24] + layout + content[26:29], _parse_chunks(content)[b"IDAT"]
    )


def _build_png(header: bytes, data: bytes) -> bytes:
    chunks = [b"IHDR" + header, b"IDAT" + data, b"IEND"]
    framed_chunks = [
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    ]
    return SIGNATURE + b"".join(framed_chunks)


def _parse_chunks(content: bytes) -> dict[bytes, bytes]:
    """Parse chunks through IEND, verify their CRCs and return the concatenated payload per chunk type."""
    chunks, offset = defaultdict(list), len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("damaged chunk")
        if (chunk_type == b"IHDR") == bool(chunks):
            raise ValueError("the header must come first, and once")
        chunks[chunk_type].append(content[offset + 8 : end])
        offset = end + 4
    return {chunk_type: b"".join(payloads) for chunk_type, payloads in chunks.items()}


def _read_scanlines(
    content: bytes | None,
) -> tuple[np.ndarray, np.ndarray, bytes | None]:
    """Return each scanline's filter type, the filtered samples, and the palette if the image is indexed."""
    if not content or not content.startswith(SIGNATURE):
        raise ValueError("not a PNG")
    chunks = _parse_chunks(content)
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if bit_depth != 8 or any(methods) or not width or not height:
        raise ValueError("unsupported layout")
    row_bytes = 1 + width * _BYTES_PER_PIXEL[colour_type]
    decompressor = zlib.decompressobj()
    decompressed = decompressor.decompress(chunks[b"IDAT"], height * row_bytes + 1)
    scanlines = np.frombuffer(decompressed, np.uint8).reshape(height, row_bytes)
    filters = scanlines[:, 0].copy()
    samples = scanlines[:, 1:].reshape(height, width, -1).copy()
    if not decompressor.eof or filters.max() > _PAETH:
        raise ValueError("damaged picture data")
    return (
        filters,
        samples,
        chunks[b"PLTE"] if colour_type == _PALETTE_COLOUR_TYPE else None,
    )


def _decode(
    filters: np.ndarray, samples: np.ndarray, palette: bytes | None
) -> np.ndarray:
    for start_row in range(0, len(samples), _BAND_ROWS):
        band = slice(max(start_row - 1, 0), start_row + _BAND_ROWS)
        (
            _unfilter_by_rows
            if filters[band].max() < _AVERAGE
            else _unfilter_by_diagonals
        )(filters[band], samples[band])
        filters[band] = _NONE
    return (
        samples
        if palette is None
        else np.frombuffer(palette, np.uint8).reshape(-1, 3)[samples[..., 0]]
    )


def _unfilter_by_rows(filters: np.ndarray, samples: np.ndarray) -> None:
    """Reverse the Sub and Up filters in place using cumulative sums."""
    samples[filters == _SUB] = samples[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for prev_row in np.flatnonzero(filters[1:] == _UP):
        samples[prev_row + 1] += samples[prev_row]


def _unfilter_by_diagonals(filters: np.ndarray, samples: np.ndarray) -> None:
    """Reverse any PNG filters in place.

    A pixel depends only on its left, upper and upper-left neighbours, so each anti-diagonal can be vectorised.
    """
    height, width, channels = samples.shape
    diagonals = np.zeros((height + width + 1, (height + 1) * channels), np.int16)
    current_rows, prev_rows, (diag_stride, item_stride) = (
        diagonals[:, channels:],
        diagonals[:, :-channels],
        diagonals.strides,
    )
    image_view = as_strided(
        current_rows[2:],
        samples.shape,
        (diag_stride + channels * item_stride, diag_stride, item_stride),
    )
    image_view[:] = samples
    left_weights, up_weights = _FILTER_NEIGHBOUR_WEIGHTS[filters].T.repeat(
        channels, axis=1
    )
    is_paeth = (filters == _PAETH).repeat(channels)
    any_paeth = is_paeth.any()
    for up_left, up, left, current in zip(
        prev_rows, prev_rows[1:], current_rows[1:], current_rows[2:]
    ):
        predictor = (left * left_weights + up * up_weights) >> 1
        if any_paeth:
            # Paeth predictor: choose the neighbour closest to left + up - up_left.
            low = np.minimum(left, up)
            high = np.maximum(left, up)
            pivot = 3 * up_left - left - up
            np.putmask(
                predictor,
                is_paeth,
                np.where(pivot <= low, high, np.where(high <= pivot, low, up_left)),
            )
        current += predictor
        current &= 255
    samples[:] = image_view
