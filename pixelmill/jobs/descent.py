"""Softmax regression by full-batch gradient descent, on rows with a ``dataset``, ``label_encoded`` and ``features``.

Both jobs initialize the weights to zero, fit on the ``train`` rows only, and publish the result as ``model``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.jobs.training import store_model
from pixelmill.operators.features import filter_by_dataset
from pixelmill.sources.outputs import Version, publish
from pixelmill.training.descent import (
    run_gradient_descent,
    run_resumable_gradient_descent,
)
from pixelmill.training.network import Network, softmax_regression
from pixelmill.training.passes import history_table
from pixelmill.training.samples import pack_samples

DEFAULT_LEARNING_RATE = 0.5
DEFAULT_EPOCHS = 50


def _prepare_samples(examples: DataFrame, network: Network) -> DataFrame:
    dataset = F.col("dataset")
    df = examples.filter(dataset.isin("train", "test")).withColumn(
        "held_out", dataset == "test"
    )
    return pack_samples(df.select("held_out", "label_encoded", "features"), network)


def fit_with_validation(
    examples: DataFrame,
    features: int,
    output: str | None = None,
    rate: float = DEFAULT_LEARNING_RATE,
    epochs: int = DEFAULT_EPOCHS,
) -> Version:
    """Train the model and write per-epoch loss and accuracy on the ``train`` and ``test`` rows to ``history``."""
    initial_network = softmax_regression(features)
    network, history = run_gradient_descent(
        _prepare_samples(examples, initial_network), initial_network, rate, epochs
    )
    with publish(examples.sparkSession, output) as version:
        store_model(version, network)
        version.write("history", history_table(version.spark, history))
        version.report(epochs=len(history))
    return version


def fit_with_checkpoints(
    examples: DataFrame,
    features: int,
    output: str,
    rate: float = DEFAULT_LEARNING_RATE,
    epochs: int = DEFAULT_EPOCHS,
    stop_after: int | None = None,
) -> Network:
    """Train the model, checkpointing under ``output`` and resuming from the latest complete checkpoint.

    ``stop_after`` limits the number of epochs in this run. The model is published once all epochs are complete.
    """
    initial_network = softmax_regression(features)
    samples = _prepare_samples(filter_by_dataset(examples, "train"), initial_network)
    network, completed_epochs = run_resumable_gradient_descent(
        samples, initial_network, rate, epochs, f"{output}/saves", stop_after
    )
    if completed_epochs == epochs:
        with publish(examples.sparkSession, output) as version:
            store_model(version, network)
            version.report(epochs=completed_epochs)
    return network
