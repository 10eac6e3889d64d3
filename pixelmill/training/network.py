"""A classifier stored as a list of layers and one flat weight vector, for Spark to broadcast and aggregate."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import NamedTuple

import numpy as np

from pixelmill.conventions import NUM_CLASSES, SEED, TABLE_PIXEL_SCALE
from pixelmill.training.blocks import conv_block
from pixelmill.training.layers import (
    GaussianNoise,
    convolve,
    split_into_tiles,
    dense,
    flatten,
    relu,
    softmax,
    convolve_tiles,
)

# Cap the model size because the weights are broadcast to every executor.
MAX_WEIGHTS = 50_000_000

# Approximate standard deviations of scaled pixels and ReLU outputs, used to scale the initial weights.
_PIXEL_STD = 0.25
_RELU_STD = math.sqrt(0.5)

# The (kind, activation) sequence that runs as a single fused operation.
_CONV_BLOCK = [("conv", "relu"), ("pool", "none"), ("noise", "none")]


class Layer(NamedTuple):
    """A layer spec: ``dense``, ``conv`` or ``tile`` (with a weight shape), or ``pool``, ``flatten`` or ``noise``."""

    kind: str
    activation: str = "none"
    shape: tuple[int, ...] = ()

    @property
    def size(self) -> int:
        """Number of weights and biases."""
        return math.prod(self.shape) + self.shape[-1] if self.shape else 0

    def output_shape(self, shape: tuple[int, ...]) -> tuple[int, ...]:
        """Return the output shape for an input shape. Raises ValueError if the input is incompatible."""
        if self.kind == "noise":
            return shape
        if self.kind == "flatten":
            return (math.prod(shape),)
        if (
            self.kind == "pool"
            and len(shape) == 3
            and shape[0] % 2 == shape[1] % 2 == 0
        ):
            return (shape[0] // 2, shape[1] // 2, shape[2])
        if (
            self.kind == "conv"
            and len(shape) == 3
            and self.shape[:3] == (2, 2, shape[2])
        ):
            return (*shape[:2], self.shape[3])
        if (
            self.kind == "tile"
            and shape[2:] == self.shape[2:3]
            and not math.gcd(*shape[:2]) % self.shape[0]
        ):
            return (shape[0] // self.shape[0], shape[1] // self.shape[0], self.shape[3])
        if self.kind == "dense" and shape == self.shape[:1]:
            return self.shape[1:]
        raise ValueError(f"an input of shape {shape} does not fit {self}")


def check_size(layers: Sequence[Layer]) -> int:
    """Return the total weight count. Raises ValueError if the model is too large to broadcast."""
    size = sum(layer.size for layer in layers)
    if size > MAX_WEIGHTS:
        raise ValueError(
            f"a model of {size} weights exceeds the limit of {MAX_WEIGHTS}"
        )
    return size


def _count_leading_pools(layers: Sequence[Layer]) -> int:
    """Count the consecutive pooling layers at the start of ``layers``."""
    return len(list(takewhile(lambda layer: layer.kind == "pool", layers)))


def _starts_with_conv_block(layers: Sequence[Layer]) -> bool:
    """Return whether ``layers`` starts with a ReLU convolution, one pooling layer and a noise layer."""
    return [layer[:2] for layer in layers[: len(_CONV_BLOCK)]] == _CONV_BLOCK


@dataclass(frozen=True, eq=False)
class Network:
    """A softmax classifier defined by its layers, input shape, weights and pixel scaling divisor."""

    layers: tuple[Layer, ...]
    input_shape: tuple[int, ...]
    weights: np.ndarray
    divisor: float = TABLE_PIXEL_SCALE

    @property
    def classes(self) -> int:
        """Number of output classes."""
        return self.layers[-1].shape[-1]

    @property
    def arranged_shape(self) -> tuple[int, ...]:
        """Shape of an image after :meth:`arrange`."""
        if self.layers[0].kind != "tile" or any(
            layer.kind == "conv" for layer in self.layers
        ):
            return self.input_shape
        (height, width, channels), tile_size = self.input_shape, self.layers[0].shape[0]
        return height * width // tile_size, tile_size, channels

    def arrange(self, pictures: np.ndarray) -> np.ndarray:
        """Convert shaped images to a layout that speeds up repeated passes without changing the outputs.

        If no layer reads neighbouring tiles, the tiles are stacked in one column to avoid gathering them on each pass.
        """
        if self.arranged_shape == self.input_shape:
            return pictures
        return split_into_tiles(pictures, self.layers[0].shape[0]).reshape(
            -1, *self.arranged_shape
        )

    def summary(self) -> list[dict]:
        """Return each layer's kind, output shape and weight count. Raises ValueError if the architecture is invalid."""
        *hidden, last = self.layers
        allowed = [("none", "relu") if layer.shape else ("none",) for layer in hidden]
        if last.activation != "softmax" or any(
            layer.activation not in valid for layer, valid in zip(hidden, allowed)
        ):
            raise ValueError(
                "a network needs softmax on its last layer, and relu only on layers with weights"
            )
        shape, summaries = self.input_shape, []
        for layer in self.layers:
            prev_kind = summaries[-1]["kind"] if summaries else None
            if (layer.kind == "pool" and prev_kind not in ("conv", "pool")) or (
                layer.kind == "tile" and prev_kind
            ):
                raise ValueError(
                    "pooling must follow a convolution, and tiles must come first"
                )
            shape = layer.output_shape(shape)
            summaries.append(
                {"kind": layer.kind, "output_shape": list(shape), "weights": layer.size}
            )
        return summaries

    def with_weights(self, weights: np.ndarray) -> "Network":
        """Return a copy of the network with the given weights."""
        return replace(self, weights=weights)

    def outline(self) -> "Network":
        """Return a copy with the same layers and dtype but no weights, which is cheap to serialise with a task."""
        return self.with_weights(np.empty(0, self.weights.dtype))

    def split(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a weight-shaped vector into per-layer views, each with one row per input and a final bias row."""
        views, offset = [], 0
        for layer in self.layers:
            views.append(
                vector[offset : offset + layer.size].reshape(
                    -1, layer.shape[-1] if layer.shape else 1
                )
            )
            offset += layer.size
        return views

    def step_sizes(
        self, rate: float, fan_in_threshold: int | None
    ) -> list[tuple[int, float]]:
        """Return each layer's weight count and learning rate, scaled down if fan-in exceeds ``fan_in_threshold``."""
        limit = fan_in_threshold or math.inf
        return [
            (layer.size, rate * min(1, limit / math.prod(layer.shape[:-1])))
            for layer in self.layers
        ]

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return class scores before softmax, with the noise layers disabled."""
        return self._forward(inputs, None, None)[0]

    def learn(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray,
        noise: GaussianNoise | None,
    ) -> np.ndarray:
        """Backpropagate the batch's mean cross-entropy into ``gradient`` and return the class probabilities."""
        logits, backward_fns = self._forward(inputs, gradient, noise)
        probs = softmax(logits)
        error = (probs - targets) / len(inputs)
        for backward in reversed(backward_fns):
            if (error := backward(error)) is None:
                break
        return probs

    def _forward(
        self,
        inputs: np.ndarray,
        gradient: np.ndarray | None,
        noise: GaussianNoise | None,
    ) -> tuple[np.ndarray, list]:
        """Return the logits and, in training, each step's backward function. Pooling is fused into convolutions."""
        shape = (
            self.arranged_shape
            if inputs.shape[1:] == self.arranged_shape
            else self.input_shape
        )
        x = inputs.astype(self.weights.dtype, copy=False).reshape(-1, *shape)
        backward_fns = []
        is_first = True
        gradients = (
            [None] * len(self.layers) if gradient is None else self.split(gradient)
        )

        def record_op(output: np.ndarray, backward: object) -> np.ndarray:
            if gradient is not None:
                backward_fns.append(backward)
            return output

        block_end = 0
        for i, (layer, weights, layer_grad) in enumerate(
            zip(self.layers, self.split(self.weights), gradients)
        ):
            if _starts_with_conv_block(self.layers[i:]):
                x = record_op(*conv_block(x, weights, layer_grad, is_first, noise))
                block_end, is_first = i + len(_CONV_BLOCK), False
            if i < block_end:
                continue
            if layer.kind == "conv":
                x = record_op(
                    *convolve(
                        x,
                        weights,
                        layer_grad,
                        is_first,
                        2 ** _count_leading_pools(self.layers[i + 1 :]),
                    )
                )
            elif layer.kind == "dense":
                x = record_op(*dense(x, weights, layer_grad, is_first))
            elif layer.kind == "flatten":
                x = record_op(*flatten(x))
            elif layer.kind == "noise" and noise:
                x = record_op(*noise(x))
            elif layer.kind == "tile":
                x = record_op(*convolve_tiles(x, weights, layer_grad, layer.shape[0]))
            if layer.activation == "relu":
                x = record_op(*relu(x))
            is_first = is_first and not layer.shape
        return x, backward_fns


def softmax_regression(features: int, classes: int = NUM_CLASSES) -> Network:
    """Build a double-precision network with a single zero-initialised dense softmax layer."""
    layers = (Layer("dense", "softmax", (features, classes)),)
    return Network(layers, (features,), np.zeros(check_size(layers)))


def build_network(
    input_shape: tuple[int, ...],
    *,
    tiles: tuple[int, int] | None = None,
    filters: Sequence[int] = (),
    units: Sequence[int] = (),
    copies: int = 1,
    classes: int = NUM_CLASSES,
    seed: int = SEED,
) -> Network:
    """Build a single-precision network with randomly initialised weights.

    The network has an optional tile layer, given by ``tiles`` as (tile size, units), then one convolution and pooling
    block per entry of ``filters``, one dense ReLU layer per entry of ``units``, and a softmax output. In training,
    Gaussian noise follows every block and hidden layer. The output layer is zero-initialised, so training does not
    have to correct a random bias towards any class.

    Filters and hidden units are initialised in groups of about ``copies`` identical replicas (Chen, Goodfellow and
    Shlens, 2016). The next layer averages each group, which damps the noise until the noise makes the replicas diverge.
    """
    layers, shape = [], input_shape

    def add_layers(*new_layers: Layer) -> None:
        nonlocal shape
        for layer in new_layers:
            layers.append(layer)
            shape = layer.output_shape(shape)

    if tiles:
        add_layers(
            Layer("tile", "relu", (tiles[0], tiles[0], shape[-1], tiles[1])),
            Layer("noise"),
        )
    for count in filters:
        add_layers(
            Layer("conv", "relu", (2, 2, shape[-1], count)),
            Layer("pool"),
            Layer("noise"),
        )
    if len(shape) > 1:
        add_layers(Layer("flatten"))
    for count in units:
        add_layers(Layer("dense", "relu", (*shape, count)), Layer("noise"))
    add_layers(Layer("dense", "softmax", (*shape, classes)))

    network = Network(
        tuple(layers), input_shape, np.zeros(check_size(layers), np.float32)
    )
    rng, input_std, input_copies = np.random.default_rng(seed), _PIXEL_STD, 1
    for layer, layer_weights in zip(layers[:-1], network.split(network.weights)):
        if layer.shape:
            layer_weights[:-1] = (
                _init_weights(rng, layer.shape, input_copies, copies) / input_std
            )
            input_std, input_copies = _RELU_STD, copies
        if layer.kind == "tile":
            # Most tiles are a single colour, so also initialise alternate units to respond to dark and light tiles.
            brightness_gain = np.resize([-1, 1], layer.shape[-1]) / _PIXEL_STD
            layer_weights[:-1] += brightness_gain / (len(layer_weights) - 1)
            layer_weights[-1] = -brightness_gain / 2
    return network


def _init_weights(
    rng: np.random.Generator, shape: tuple[int, ...], input_copies: int, copies: int
) -> np.ndarray:
    """Sample one row of weights per input, scaled so that unit-variance inputs give unit-variance outputs."""
    *kernel_shape, num_inputs, num_units = shape
    input_group = np.arange(num_inputs) % math.ceil(num_inputs / input_copies)
    unit_group = np.arange(num_units) % math.ceil(num_units / copies)
    group_sizes = np.bincount(input_group)
    weights = rng.standard_normal(
        (math.prod(kernel_shape), len(group_sizes), unit_group.max() + 1)
    )
    # Pixels and ReLU outputs are non-negative; zero-sum weights cancel their shared mean.
    weights = (weights - weights.mean(axis=(0, 1))) / math.sqrt(
        math.prod(weights.shape[:2])
    )
    return (weights / group_sizes[:, None])[:, input_group][..., unit_group].reshape(
        -1, num_units
    )
