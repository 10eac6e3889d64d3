"""Model persistence. Models are stored with one row per layer, using the ``model_layers`` schema."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.conventions import LINE_SHAPE, TABLE_PIXEL_SCALE
from pixelmill.sources.storage import exists, read_json, write_json
from pixelmill.sources.tables import SCHEMAS
from pixelmill.training.network import Layer, Network, check_size

_INPUT_FILE = "_input.json"


def load_models(
    model_layers: DataFrame, names: Sequence[str], input_shape: tuple[int, ...]
) -> dict[str, Network]:
    """Load the named models for images of shape ``input_shape``.

    Model size and input compatibility are validated from the layer shapes before any weights are read.
    """
    layers_df = model_layers.filter(F.col("model_name").isin(*names))
    layer_specs = sorted(
        layers_df.select(
            "model_name", "layer_no", "kind", "activation", "shape"
        ).collect()
    )
    layers_by_model = {name: [] for name in names}
    for row in layer_specs:
        layers_by_model[row.model_name].append(
            Layer(row.kind, row.activation, tuple(row.shape))
        )
    if missing := [name for name in names if not layers_by_model[name]]:
        raise ValueError(f"there is no saved model named {', '.join(missing)}")
    check_size([layer for layers in layers_by_model.values() for layer in layers])
    networks = {
        name: Network(
            tuple(layers), tuple(input_shape), np.empty(check_size(layers), np.float32)
        )
        for name, layers in layers_by_model.items()
    }
    for network in networks.values():
        network.summary()

    param_table = (
        layers_df.select("model_name", "layer_no", "weights", "bias")
        .toArrow()
        .sort_by("layer_no")
    )
    param_iterators = {
        name: iter(network.split(network.weights)) for name, network in networks.items()
    }
    for name, weights, bias in zip(
        param_table["model_name"].to_pylist(),
        param_table["weights"],
        param_table["bias"],
    ):
        params = next(param_iterators[name])
        if params.size:
            params[:-1] = weights.values.to_numpy().reshape(params[:-1].shape)
            params[-1] = bias.values.to_numpy().reshape(params[-1].shape)
    return networks


def load_model(
    model_layers: DataFrame, name: str, input_shape: tuple[int, ...]
) -> Network:
    """Load a single model by name. See :func:`load_models`."""
    return load_models(model_layers, [name], input_shape)[name]


def read_model(
    spark: SparkSession,
    path: str,
    name: str,
    input_shape: tuple[int, ...] | None = None,
    divisor: float | None = None,
) -> Network:
    """Read a model from a Parquet table of layers using :func:`load_model`.

    ``input_shape`` and ``divisor`` default to the values saved by :func:`write_input_metadata`, or to the
    pixel line defaults if there is no metadata file.
    """
    meta_path = f"{path}/{_INPUT_FILE}"
    meta = (
        read_json(spark, meta_path)
        if exists(spark, meta_path)
        else {"shape": LINE_SHAPE, "divisor": TABLE_PIXEL_SCALE}
    )
    network = load_model(
        spark.read.schema(SCHEMAS["model_layers"]).parquet(path),
        name,
        input_shape or meta["shape"],
    )
    return replace(network, divisor=divisor or meta["divisor"])


def write_input_metadata(spark: SparkSession, path: str, network: Network) -> None:
    """Write the input shape and scaling divisor used in training to the directory of the network's layer table."""
    write_json(
        spark,
        f"{path}/{_INPUT_FILE}",
        {"shape": network.input_shape, "divisor": network.divisor},
    )


def model_to_dataframe(spark: SparkSession, network: Network, name: str) -> DataFrame:
    """Convert a network to a DataFrame with one row per layer, readable by :func:`load_model`."""
    layer_numbers = range(1, len(network.layers) + 1)
    layer_params = network.split(network.weights.astype(np.float32))
    columns = {
        "layer_id": layer_numbers,
        "model_name": [name] * len(layer_numbers),
        "layer_no": layer_numbers,
        "kind": [layer.kind for layer in network.layers],
        "activation": [layer.activation for layer in network.layers],
        "shape": [layer.shape for layer in network.layers],
        "weights": [params[:-1].ravel() for params in layer_params],
        "bias": [params[-1:].ravel() for params in layer_params],
    }
    return spark.createDataFrame(pa.table(columns), SCHEMAS["model_layers"])
