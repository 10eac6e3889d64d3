"""Test that randomized and approximate plans produce complete, reproducible and unbiased results."""

import math
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

from pixelmill.plans import features, splits
from tests.support.tables import assert_rows


def assert_uncorrelated_with_order(positions):
    if len(positions) >= 100:
        assert abs(
            np.corrcoef(positions, range(len(positions)))[0, 1]
        ) <= 5 / math.sqrt(len(positions))
        assert (np.diff(positions) == 1).sum() <= 12


@pytest.fixture(scope="module")
def backwards(sample, tmp_path_factory):
    reversed_rows = [
        tuple(vars(row).values()) for row in reversed(sample.rows("thumbnails"))
    ]
    return sample.with_rows(
        tmp_path_factory.mktemp("backwards"), {"thumbnails": reversed_rows}
    )


@pytest.mark.parametrize(
    "plan",
    [
        splits.seeded_shuffle,
        splits.split_exact,
        splits.split_stable,
        features.gaussian_dropout_noise,
    ],
)
def test_results_depend_on_seed_but_not_row_order(spark, sample, backwards, plan):
    result_df = plan(spark, sample.path)
    assert_rows(plan(spark, backwards.path), result_df.toArrow())
    assert not plan(spark, sample.path, seed=5).exceptAll(result_df).isEmpty()
