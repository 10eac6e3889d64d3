"""Forward and backward passes for individual layers, run on one mini-batch within a task.

Each layer returns its output and a backward function that maps the output gradient to the
input gradient. Images have shape ``batch x height x width x channels``. ``weights`` has one row
per input and the bias as its last row; the backward pass fills ``gradient`` in the same layout.
"""

import math
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pixelmill.conventions import NOISE_RATE

ForwardResult = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray | None]]

# Pixels per convolution chunk: large enough for an efficient matrix multiply, small enough to fit in the CPU cache.
_CHUNK_PIXELS = 2048


def dense(
    x: np.ndarray, weights: np.ndarray, gradient: np.ndarray | None, is_first: bool
) -> ForwardResult:
    """Apply a fully connected layer."""

    def backward(grad_output: np.ndarray) -> np.ndarray | None:
        np.matmul(x.T, grad_output, out=gradient[:-1])
        # einsum is much faster than sum on many short rows.
        gradient[-1] = np.einsum("ij->j", grad_output)
        return None if is_first else grad_output @ weights[:-1].T

    output = x @ weights[:-1]
    output += weights[-1]
    return output, backward


def split_into_tiles(x: np.ndarray, tile_size: int) -> np.ndarray:
    """Return a view of the images as square tiles, indexed by image, tile row and tile column."""
    return x.reshape(
        len(x), x.shape[1] // tile_size, tile_size, x.shape[2] // tile_size, -1
    ).swapaxes(2, 3)


def convolve_tiles(
    x: np.ndarray, weights: np.ndarray, gradient: np.ndarray | None, tile_size: int
) -> ForwardResult:
    """Apply a first-layer convolution whose kernel size and stride both equal ``tile_size``."""
    tiles = split_into_tiles(x, tile_size)
    output, backward = dense(
        tiles.reshape(-1, len(weights) - 1), weights, gradient, is_first=True
    )
    return output.reshape(*tiles.shape[:3], -1), lambda grad_output: backward(
        grad_output.reshape(output.shape)
    )


def convolve(
    x: np.ndarray,
    weights: np.ndarray,
    gradient: np.ndarray | None,
    is_first: bool,
    pool_size: int,
) -> ForwardResult:
    """Apply a 2x2 convolution with "same" padding, followed by max pooling over square windows of ``pool_size``."""
    kernel = weights[:-1]
    num_filters = weights.shape[1]
    padded = np.pad(x, ((0, 0), (0, 1), (0, 1), (0, 0)))
    patches = _patches(padded, pool_size)
    images_per_chunk = math.ceil(_CHUNK_PIXELS / math.prod(x.shape[1:3]))
    chunks = [
        slice(offset, offset + images_per_chunk)
        for offset in range(0, len(x), images_per_chunk)
    ]
    pooled = np.empty((*patches.shape[2:5], num_filters), x.dtype)
    argmax_masks = []
    for chunk in chunks:
        conv_output = (patches[:, :, chunk].reshape(-1, len(kernel)) @ kernel).reshape(
            -1, *pooled[chunk].shape
        )
        conv_output.max(axis=0, out=pooled[chunk])
        if gradient is not None:
            argmax_masks.append(_keep_first_true(conv_output == pooled[chunk]))
    pooled += weights[-1]

    def backward(grad_output: np.ndarray) -> np.ndarray | None:
        gradient[:-1], gradient[-1] = 0, grad_output.sum(axis=0).sum(axis=(0, 1))
        grad_input = np.zeros_like(padded)
        grad_input_patches = _patches(grad_input, pool_size)
        for chunk, argmax_mask in zip(chunks, argmax_masks):
            grad_conv = (argmax_mask * grad_output[chunk]).reshape(-1, num_filters)
            gradient[:-1] += patches[:, :, chunk].reshape(-1, len(kernel)).T @ grad_conv
            if not is_first:
                grad_input_chunk = grad_input_patches[:, :, chunk]
                grad_patches = (grad_conv @ kernel.T).reshape(grad_input_chunk.shape)
                for row, col in np.ndindex(2, 2):
                    grad_input_chunk[..., row, col, :] += grad_patches[..., row, col, :]
        return None if is_first else grad_input[:, :-1, :-1]

    return pooled, backward


def _patches(padded: np.ndarray, pool_size: int) -> np.ndarray:
    """Return a view of each pixel's 2x2 patch, indexed first by the pixel's row and column in its pooling window."""
    windows = np.moveaxis(
        sliding_window_view(padded, (2, 2), axis=(1, 2), writeable=True), 3, -1
    )
    batch, height, width, *patch_shape = windows.shape
    return np.moveaxis(
        windows.reshape(
            batch,
            height // pool_size,
            pool_size,
            width // pool_size,
            pool_size,
            *patch_shape
        ),
        (2, 4),
        (0, 1),
    )


def _keep_first_true(masks: np.ndarray) -> np.ndarray:
    """Keep only the first true value along axis 0, to break max pooling ties in uniformly coloured regions."""
    seen = masks[0].copy()
    for mask in masks[1:]:
        mask &= ~seen
        seen |= mask
    return masks


def flatten(x: np.ndarray) -> ForwardResult:
    """Flatten each image into a single row."""
    return x.reshape(len(x), -1), lambda grad_output: grad_output.reshape(x.shape)


def relu(x: np.ndarray) -> ForwardResult:
    """Apply ReLU in place, setting negative values to 0."""
    return np.maximum(x, 0, out=x), lambda grad_output: np.multiply(
        grad_output, x > 0, out=grad_output
    )


class GaussianNoise:
    """Multiplicative Gaussian noise with mean 1 (Srivastava et al., 2014), sampled independently for each value."""

    def __init__(self, rng: np.random.Generator, rate: float = NOISE_RATE):
        self._random = rng
        self._deviation = math.sqrt(rate / (1 - rate))

    def __call__(self, x: np.ndarray) -> ForwardResult:
        factors = self._random.standard_normal(x.shape, x.dtype)
        factors *= self._deviation
        factors += 1
        return x * factors, lambda grad_output: grad_output * factors

    def paired_factors(self, count: int) -> np.ndarray:
        """Sample float32 noise factors with the Box-Muller transform, which is much faster for thousands of values."""
        bits = (
            self._random.bit_generator.random_raw(-(-count // 2))
            .view(np.int32)
            .reshape(2, -1)
        )
        radius, angle = bits.astype(np.float32)
        np.abs(radius, out=radius)
        radius += 0.5
        radius *= 2.0**-31
        np.log(radius, out=radius)
        radius *= -2 * self._deviation**2
        angle *= math.pi * 2.0**-31
        factors = np.empty(bits.shape, np.float32)
        np.cos(angle, out=factors[0])
        np.sin(angle, out=factors[1])
        factors *= np.sqrt(radius, out=radius)
        factors += 1
        return factors.ravel()[:count]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities using a numerically stable softmax."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
