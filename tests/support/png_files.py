"""Byte-level reference PNG encoder and decoder, implemented directly from the specification."""

import struct
import zlib
from collections.abc import Sequence
from functools import cache

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}
ALL_FILTERS = (0, 1, 2, 3, 4)


def chunk(chunk_type: bytes, payload: bytes = b"") -> bytes:
    return (
        struct.pack(">I", len(payload))
        + chunk_type
        + payload
        + struct.pack(">I", zlib.crc32(chunk_type + payload))
    )


def _filter_predictor(
    filter_type: int, row: Sequence[int], prev_row: Sequence[int], i: int, stride: int
) -> int:
    left, up, up_left = (
        (row[i - stride], prev_row[i], prev_row[i - stride])
        if i >= stride
        else (0, prev_row[i], 0)
    )
    if filter_type == 4:
        return min(
            left,
            up,
            up_left,
            key=lambda neighbour: abs(left + up - up_left - neighbour),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def write_png(
    image: np.ndarray,
    filters: Sequence[int] = ALL_FILTERS,
    palette: np.ndarray | None = None,
    bit_depth: int = 8,
    interlace: int = 0,
) -> bytes:
    """Encode an image as PNG, cycling through ``filters`` by row and splitting the data across two IDAT chunks."""
    height, width, channels = image.shape
    data, prev_row = bytearray(), [0] * (width * channels)
    for row_index, row in enumerate(image.reshape(height, -1).tolist()):
        filter_type = filters[row_index % len(filters)]
        data += bytes(
            [
                filter_type,
                *[
                    (value - _filter_predictor(filter_type, row, prev_row, i, channels))
                    % 256
                    for i, value in enumerate(row)
                ],
            ]
        )
        prev_row = row
    colour_type = COLOUR_TYPES[channels] if palette is None else 3
    idat = zlib.compress(data)
    header = chunk(
        b"IHDR",
        struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlace),
    )
    palette_chunk = b"" if palette is None else chunk(b"PLTE", palette.tobytes())
    return (
        SIGNATURE
        + header
        + palette_chunk
        + chunk(b"IDAT", idat[:5])
        + chunk(b"IDAT", idat[5:])
        + chunk(b"IEND")
    )


@cache
def read_png(content: bytes | None) -> np.ndarray | None:
    """Decode a non-interlaced 8-bit PNG, or return None if the content is missing, corrupt or unsupported."""
    if not content or not content.startswith(SIGNATURE):
        return None
    payloads, offset = {}, len(SIGNATURE)
    while b"IEND" not in payloads:
        length = int.from_bytes(content[offset : offset + 4])
        type_code = content[offset + 4 : offset + 8]
        payload = content[offset + 8 : offset + 8 + length]
        if content[offset : offset + 12 + length] != chunk(type_code, payload):
            return None
        payloads[type_code], offset = (
            payloads.get(type_code, b"") + payload,
            offset + 12 + length,
        )
    width, height, bit_depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", payloads[b"IHDR"]
    )
    channels = {0: 1, 2: 3, 3: 1, 6: 4}.get(colour_type)
    if bit_depth != 8 or interlace or not channels:
        return None
    data = iter(zlib.decompress(payloads[b"IDAT"]))
    rows = [[0] * (width * channels)]
    for _ in range(height):
        type_code, row = next(data), []
        for offset in range(width * channels):
            row.append(
                (
                    next(data)
                    + _filter_predictor(type_code, row, rows[-1], offset, channels)
                )
                % 256
            )
        rows.append(row)
    image = np.array(rows[1:], np.uint8).reshape(height, width, channels)
    return (
        np.frombuffer(payloads[b"PLTE"], np.uint8).reshape(-1, 3)[image[..., 0]]
        if colour_type == 3
        else image
    )
