"""Resizing, pooling and colour conversion of images stored as ``height x width x channels`` arrays."""

import numpy as np

COLOUR_MODES = ("grey", "rgb", "rgba")

# RGB-to-greyscale weights, in thousandths (ITU-R BT.601).
LUMA_WEIGHTS = (299, 587, 114)


def resize(image: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    """Resize with nearest-neighbour sampling at pixel centres. The aspect ratio is not preserved."""
    row_indices, col_indices = (
        (2 * np.arange(new_dim) + 1) * old_dim // (2 * new_dim)
        for old_dim, new_dim in zip(image.shape, size)
    )
    return image.take(col_indices, axis=1).take(row_indices, axis=0)


def max_pool_2x2(images: np.ndarray) -> np.ndarray:
    """Apply 2x2 max pooling with stride 2 to a batch of images of even height and width."""
    pooled_rows = np.maximum(images[:, 0::2], images[:, 1::2])
    return np.maximum(pooled_rows[:, :, 0::2], pooled_rows[:, :, 1::2])


def convert_colour_mode(image: np.ndarray, mode: str) -> np.ndarray:
    """Convert an image to one of ``COLOUR_MODES``.

    Greyscale is replicated across the RGB channels. Alpha defaults to 255 and never affects colour values.
    """
    channels = image.shape[2]
    rgb = image.repeat(3, axis=2) if channels == 1 else image[..., :3]
    if mode == "rgb":
        return rgb
    if mode == "grey":
        return (rgb @ np.array(LUMA_WEIGHTS, np.int32) // 1000).astype(np.uint8)[
            ..., None
        ]
    if mode == "rgba":
        return (
            image
            if channels == 4
            else np.dstack([rgb, np.full(image.shape[:2], 255, np.uint8)])
        )
    raise ValueError(f"unknown colour mode {mode!r}; choose from {COLOUR_MODES}")
