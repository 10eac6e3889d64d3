"""Deterministic random values derived from a seed and a row key.

Unlike ``rand()``, they do not depend on partitioning or row order, so a task retried
after executor loss produces exactly the same values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelmill.conventions import NOISE_RATE, SEED
from pixelmill.functions.arrays import bind

RANDOM_BITS = 60


def deterministic_random_int(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform random integer in ``[0, 2**RANDOM_BITS)``. Different salts give independent values."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), 64 - RANDOM_BITS
    )


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform random double in ``(0, 1]``."""
    return (deterministic_random_int(seed, salt, *keys) + 1) / float(2**RANDOM_BITS)


def _standard_normal(bits: Column) -> Column:
    """Apply the Box-Muller transform to the two halves of a random 64-bit value."""
    radius = F.sqrt(-2.0 * F.log((F.shiftrightunsigned(bits, 32) + 1) / float(2**32)))
    return radius * F.cos(bits.bitwiseAND(2**32 - 1) * (math.tau / 2**32))


def gaussian_dropout(
    values: Column, key: Column, rate: float = NOISE_RATE, seed: int = SEED
) -> Column:
    """Multiply each value by independent Gaussian noise with mean 1 and variance ``rate / (1 - rate)``."""
    if not 0 <= rate < 1:
        raise ValueError(f"the noise rate must be at least 0 and below 1, not {rate}")
    stddev = math.sqrt(rate / (1 - rate))

    def apply_noise(row_seed: Column) -> Column:
        return F.transform(
            values,
            lambda x, index: x
            + x * stddev * _standard_normal(F.xxhash64(row_seed, index)),
        )

    return bind(deterministic_random_int(seed, "noise", key), apply_noise)
