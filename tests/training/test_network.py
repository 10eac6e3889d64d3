import numpy as np
import pytest
from pixelmill.training.layers import GaussianNoise, softmax
from pixelmill.training.network import build_network


@pytest.mark.parametrize("flat_areas", [False, True])
@pytest.mark.parametrize("tiles", [None, (2, 3)])
def test_gradient_matches_finite_differences(flat_areas, tiles):
    rng = np.random.default_rng(0)
    network = build_network(
        (16, 24, 2), tiles=tiles, filters=[3, 4], units=[6], classes=3
    )
    weights = network.weights + rng.normal(0, 0.05, len(network.weights))
    inputs = rng.random((9, 16, 24, 2))
    targets = np.eye(3)[rng.integers(0, 3, 9)]
    if flat_areas:
        inputs[:, :8] = 0.5

    def loss(params, gradient):
        probs = network.with_weights(params).learn(
            inputs, targets, gradient, GaussianNoise(np.random.default_rng(1))
        )
        return -np.log((probs * targets).sum(axis=1)).mean()

    gradient, scratch = np.empty((2, len(weights)))
    loss(weights, gradient)
    steps = 1e-7 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + step, scratch) - loss(weights - step, scratch)) / 2e-7
        for step in steps
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_noise_has_unit_mean_and_expected_variance():
    factors, _ = GaussianNoise(np.random.default_rng(0))(np.ones((100, 1000)))
    assert (factors.mean(), factors.var()) == pytest.approx((1, 0.3 / 0.7), abs=0.01)


def test_noise_does_not_reuse_factors():
    noise = GaussianNoise(np.random.default_rng(0))
    assert len(np.unique([noise(np.ones(1000))[0] for _ in range(10)])) == 10_000


def test_softmax_is_numerically_stable():
    assert softmax(np.array([[1e5, -1e5, 1e5]])).tolist() == [[0.5, 0, 0.5]]


@pytest.mark.parametrize(("filters", "shape"), [([], (96, 4, 3)), ([2], (16, 24, 3))])
def test_prearranged_images_produce_identical_gradients(filters, shape):
    rng = np.random.default_rng(0)
    network = build_network((16, 24, 3), tiles=(4, 8), filters=filters)
    network = network.with_weights(
        rng.standard_normal(len(network.weights), np.float32) / 20
    )
    images = rng.random((9, 16, 24, 3), np.float32)
    gradients = np.empty((2, len(network.weights)), np.float32)
    for inputs, gradient in zip((images, network.arrange(images)), gradients):
        network.learn(
            inputs,
            np.eye(9, dtype=np.float32),
            gradient,
            GaussianNoise(np.random.default_rng(1)),
        )
    assert network.arrange(images).shape[1:] == shape and gradients.any()
    np.testing.assert_array_equal(*gradients)
