import tracemalloc

import numpy as np

from pixelmill.training.layers import dense


def test_dense_layer_allocates_output_once_for_many_tiles():
    rng = np.random.default_rng(0)
    x, (weights, gradient) = rng.random((20_000, 48), np.float32), rng.random(
        (2, 49, 8), np.float32
    )
    tracemalloc.start()
    output, backward = dense(x, weights, gradient, is_first=True)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    backward(output)
    assert peak_bytes < 1.5 * output.nbytes
    np.testing.assert_array_equal(output, x @ weights[:-1] + weights[-1])
    np.testing.assert_array_equal(gradient[-1], output.sum(axis=0))
