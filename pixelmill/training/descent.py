"""Full-batch gradient descent, with one weight update and one Spark job per epoch."""

import numpy as np
from pyspark.sql import DataFrame

from pixelmill.sources.outputs import list_committed_versions, publish
from pixelmill.sources.storage import read_json, write_json
from pixelmill.training.network import Network
from pixelmill.training.passes import Figures, cached_passes

CHECKPOINT_INTERVAL_EPOCHS = 5


def run_gradient_descent(
    samples: DataFrame, network: Network, learning_rate: float, epochs: int
) -> tuple[Network, list[Figures]]:
    """Take one step per epoch and return the network and per-epoch metrics (empty if there are no training rows).

    The pass that evaluates one epoch's weights also computes the next epoch's gradient.
    """
    history = []
    with cached_passes(samples, network) as passes:
        metrics, gradient = passes.run(network, with_gradient=True)
        while metrics.loss is not None and len(history) < epochs:
            network = network.with_weights(network.weights - learning_rate * gradient)
            metrics, gradient = passes.run(network, with_gradient=True)
            history.append(metrics)
    return network, history


def run_resumable_gradient_descent(
    samples: DataFrame,
    network: Network,
    learning_rate: float,
    epochs: int,
    checkpoint_path: str,
    stop_after: int | None = None,
) -> tuple[Network, int]:
    """Resume from the latest committed checkpoint and train to ``epochs``, or for at most ``stop_after`` more epochs.

    The weights and epoch number are saved together under ``checkpoint_path``, periodically and at the end of a run.
    After a crash, epochs since the last checkpoint are recomputed. Return the network and the last completed epoch.
    """
    spark, completed_epochs = samples.sparkSession, 0
    if versions := list_committed_versions(spark, checkpoint_path, last=1):
        state = read_json(spark, versions[0].path("state.json"))
        if (
            state["rate"] != learning_rate
            or state["epoch"] > epochs
            or len(state["weights"]) != len(network.weights)
        ):
            raise ValueError(
                f"the saves under {checkpoint_path} belong to a run with other settings"
            )
        completed_epochs = state["epoch"]
        network = network.with_weights(
            np.array(state["weights"], network.weights.dtype)
        )
    last_epoch = (
        epochs if stop_after is None else min(epochs, completed_epochs + stop_after)
    )
    with cached_passes(samples, network) as passes:
        for epoch in range(completed_epochs + 1, last_epoch + 1):
            _, gradient = passes.run(network, with_gradient=True)
            network = network.with_weights(network.weights - learning_rate * gradient)
            if epoch % CHECKPOINT_INTERVAL_EPOCHS == 0 or epoch == last_epoch:
                with publish(spark, checkpoint_path) as version:
                    state = {
                        "epoch": epoch,
                        "rate": learning_rate,
                        "weights": network.weights.tolist(),
                    }
                    write_json(spark, version.path("state.json"), state)
    return network, last_epoch
