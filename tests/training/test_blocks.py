import math
import tracemalloc

import numpy as np
import pytest
from pixelmill.training.layers import GaussianNoise


def test_paired_factors_are_independent_within_pairs_and_across_calls():
    noise = GaussianNoise(np.random.default_rng(0))
    halves = (
        np.reshape([noise.paired_factors(2_000_000) for _ in range(2)], (4, -1)) - 1
    )
    np.testing.assert_allclose(np.corrcoef([*halves, *halves**2]), np.eye(8), atol=0.01)
    assert [len(noise.paired_factors(count)) for count in (0, 1, 7)] == [0, 1, 7]
