"""Naive reference implementations that share no code with the library."""

import math
import re
from collections.abc import Callable
from itertools import product
from types import SimpleNamespace

import numpy as np

from tests.support.png_files import read_png
from tests.support.tables import Tables

INTEGER = re.compile(r" *[+-]?[0-9]{1,9} *")
NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")

# Values of this magnitude or greater overflow to infinity in float32.
FLOAT_LIMIT = 2.0**128 - 2.0**103


def line_status(line: str | None, length: int = 12288) -> str:
    if not line:
        return "empty"
    label, *values = line.split(",")
    if label == "label":
        return "header"
    if not INTEGER.fullmatch(label):
        return "bad_label"
    if not values or not all(
        NUMBER.fullmatch(value) and abs(float(value)) < FLOAT_LIMIT
        for value in set(values)
    ):
        return "bad_number"
    if len(values) != length:
        return "wrong_length"
    return "good" if 0 <= int(label) <= 8 else "unknown_class"


def good_lines(tables: Tables) -> list[SimpleNamespace]:
    """Return the valid rows of ``pixel_lines`` with their parsed ``label`` and ``values``."""
    rows = [
        row for row in tables.rows("pixel_lines") if line_status(row.line) == "good"
    ]
    parsed = [np.array(row.line.split(","), np.float32).astype(float) for row in rows]
    return [
        SimpleNamespace(**vars(row), label=int(fields[0]), values=fields[1:])
        for row, fields in zip(rows, parsed)
    ]


def good_record_labels(tables: Tables, dataset: str) -> dict[tuple[int, int], int]:
    """Return the label of each valid CSV record, keyed by file ID and record number."""
    required_columns = ["label", *[f"px{i}" for i in range(4096)]]
    labels = {}
    for file in tables.rows("csv_files"):
        rows = [
            line.split(",")
            for line in re.split(r"\r?\n", file.content or "")
            if line and file.dataset == dataset
        ]
        for record_no, fields in enumerate(rows[1:], 1):
            record = (
                dict(zip(rows[0][::-1], fields[::-1]))
                if len(fields) == len(rows[0])
                else {}
            )
            if (
                line_status(
                    ",".join(record.get(name, "") for name in required_columns), 4096
                )
                == "good"
            ):
                labels[file.file_id, record_no] = int(record["label"])
    return labels


def thumbnail_pixels(row: SimpleNamespace) -> list[int | None]:
    return [getattr(row, f"px{i}") for i in range(64)]


def complete_thumbnails(tables: Tables) -> list[SimpleNamespace]:
    """Return the thumbnails with no null pixels, sorted by ID, with their pixels in ``values``."""
    rows = sorted(tables.rows("thumbnails"), key=lambda row: row.example_id)
    complete = [row for row in rows if None not in thumbnail_pixels(row)]
    return [
        SimpleNamespace(**vars(row), values=np.array(thumbnail_pixels(row), float))
        for row in complete
    ]


def labelled_thumbnails(tables: Tables, dataset: str) -> list[SimpleNamespace]:
    return [
        row
        for row in complete_thumbnails(tables)
        if row.dataset == dataset and row.label in range(9)
    ]


def usable_scores(tables: Tables) -> list[SimpleNamespace]:
    """Return the scores with a valid label and nine valid probabilities, deduplicated by ``score_id``."""
    scores = {
        row.score_id: row
        for row in tables.rows("score_log")
        if len(row.probs or ()) == 9
    }.values()
    return [
        row
        for row in scores
        if row.label in range(9)
        and all(p is not None and 0 <= p <= 1 for p in row.probs)
    ]


def latest_per_path(files: list[SimpleNamespace]) -> list[SimpleNamespace]:
    sorted_files = sorted(files, key=lambda file: (file.modified_at, file.file_id))
    return list({(file.folder, file.file_name): file for file in sorted_files}.values())


def decode_readable_files(files: list[SimpleNamespace]) -> list[SimpleNamespace]:
    """Decode each file into ``picture``, dropping files that fail to decode."""
    decoded = [
        SimpleNamespace(**vars(file), picture=read_png(file.content)) for file in files
    ]
    return [file for file in decoded if file.picture is not None]


def labelled_files(tables: Tables) -> list[SimpleNamespace]:
    """Return the latest file for each path, with its ``label`` and ``is_default`` flag."""
    return with_range_labels(
        latest_per_path(tables.rows("image_files")), tables.rows("label_ranges")
    )


def with_range_labels(
    files: list[SimpleNamespace], ranges: list[SimpleNamespace]
) -> list[SimpleNamespace]:
    ranges, labelled = [
        span for span in ranges if None not in (span.lo, span.hi, span.cls)
    ], []
    for file in files:
        siblings = [
            (other.file_name, other.file_id)
            for other in files
            if other.folder == file.folder
        ]
        pos = sorted(siblings).index((file.file_name, file.file_id))
        folder_ranges = [span for span in ranges if span.folder == file.folder]
        matches = [
            (span.range_id, span.cls)
            for span in folder_ranges
            if span.lo <= pos < span.hi
        ]
        labelled.append(
            SimpleNamespace(
                **vars(file),
                label=max(matches)[1] if matches else 1,
                is_default=not matches,
            )
        )
    return labelled


def resize_image(image: np.ndarray, size: int) -> np.ndarray:
    rows, columns = (
        [math.floor((k + 0.5) * old_size / size) for k in range(size)]
        for old_size in image.shape[:2]
    )
    return image[np.ix_(rows, columns)]


def as_rgba(image: np.ndarray) -> np.ndarray:
    rgba = np.full((*image.shape[:2], 4), 255, np.uint8)
    rgba[..., : max(3, image.shape[2])] = image
    return rgba


def as_rgb(image: np.ndarray) -> np.ndarray:
    return as_rgba(image)[..., :3]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class ReferenceModel:
    """A model built from ``model_layers`` rows that runs a layer-by-layer forward pass on a single image."""

    def __init__(self, rows: list, name: str):
        layer_rows = sorted(
            (row for row in rows if row.model_name == name),
            key=lambda row: row.layer_no,
        )
        self.layers = [
            (row, np.reshape(row.weights, row.shape or [0]), np.array(row.bias))
            for row in layer_rows
        ]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        for layer, weights, bias in self.layers:
            if layer.kind == "dense":
                x = x @ weights + bias
            elif layer.kind == "conv":
                (height, width, channels), padded = x.shape, np.pad(
                    x, ((0, 1), (0, 1), (0, 0))
                )
                shifted = {
                    (dy, dx): padded[dy : dy + height, dx : dx + width]
                    for dy in (0, 1)
                    for dx in (0, 1)
                }
                x = bias + sum(
                    view.reshape(-1, channels) @ weights[offset]
                    for offset, view in shifted.items()
                )
                x = x.reshape(height, width, -1)
            elif layer.kind == "pool":
                x = x.reshape(len(x) // 2, 2, -1, 2, x.shape[2]).max(axis=(1, 3))
            elif layer.kind == "flatten":
                x = x.ravel()
            x = {
                "relu": lambda z: np.maximum(z, 0),
                "softmax": softmax,
                "none": np.asarray,
            }[layer.activation](x)
        return x


def regression_data(rows: list[SimpleNamespace]) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled thumbnail features with a trailing bias column of ones, and their labels."""
    inputs = np.array([[*row.values / 250, 1] for row in rows]).reshape(-1, 65)
    return inputs, np.array([row.label for row in rows], int)


def regression_gradient(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return (
        inputs.T @ (softmax(inputs @ weights) - np.eye(9)[labels]) / max(len(labels), 1)
    )


def loss_and_accuracy(
    probs: np.ndarray, labels: np.ndarray
) -> tuple[float | None, float | None]:
    if not len(labels):
        return None, None
    losses = [
        -math.log(max(row_probs[label], 1e-7))
        for row_probs, label in zip(probs, labels)
    ]
    return np.mean(losses), np.mean(probs.argmax(axis=1) == labels)


def gradient_descent(
    inputs: np.ndarray, labels: np.ndarray, epochs: int = 50
) -> list[np.ndarray]:
    """Return the weights after each full-batch step, using a learning rate of 0.5."""
    history = [np.zeros((65, 9))]
    for _ in range(epochs):
        history.append(
            history[-1] - 0.5 * regression_gradient(history[-1], inputs, labels)
        )
    return history[1:]


def simulate_distributed_training(
    inputs: np.ndarray,
    labels: np.ndarray,
    workers: int = 20,
    batch_size: int = 100,
    window: int = 5,
    epochs: int = 50,
    lr_schedule: Callable[[int], float] = lambda epoch: 0.001,
) -> tuple[np.ndarray, int]:
    """Run the workers sequentially in one process and return the final weights and the commit count."""
    shards = [list(range(worker, len(labels), workers)) for worker in range(workers)]
    batches = [
        [shard[i : i + batch_size] for i in range(0, len(shard), batch_size)]
        for shard in shards
    ]
    global_weights, commits = np.zeros((65, 9)), 0
    m = [0.0] * workers
    v = [0.0] * workers
    steps = [0] * workers
    for epoch, start in product(range(epochs), range(0, len(batches[0]), window)):
        deltas = []
        for k in range(workers):
            local_weights = global_weights
            window_batches = batches[k][start : start + window]
            for batch in window_batches:
                gradient, steps[k] = (
                    regression_gradient(local_weights, inputs[batch], labels[batch]),
                    steps[k] + 1,
                )
                m[k], v[k] = (
                    0.9 * m[k] + 0.1 * gradient,
                    0.999 * v[k] + 0.001 * gradient**2,
                )
                m_hat = m[k] / (1 - 0.9 ** steps[k])
                v_hat = v[k] / (1 - 0.999 ** steps[k])
                local_weights = local_weights - lr_schedule(epoch) * m_hat / (
                    np.sqrt(v_hat) + 1e-8
                )
            if window_batches:
                deltas.append((local_weights - global_weights) / len(window_batches))
        global_weights = global_weights + sum(deltas)
        commits = commits + len(deltas)
    return global_weights, commits


def weight_rows(weights: np.ndarray) -> list[tuple]:
    return [
        (cls, feature, weight) for (feature, cls), weight in np.ndenumerate(weights)
    ]
