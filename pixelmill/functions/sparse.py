"""Column expressions over sparse vectors stored as ``struct<dim, indices, vals>``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelmill.conventions import LINE_SHAPE
from pixelmill.functions.arrays import bind

MAX_DIM = math.prod(LINE_SHAPE)


def is_valid_sparse(vector: Column, max_dim: int = MAX_DIM) -> Column:
    """Check that indices and values have equal length, indices are unique and in range, and values are finite."""
    dim = vector["dim"]
    indices = vector["indices"]
    vals = vector["vals"]
    is_valid = (
        dim.between(1, max_dim)
        & (F.array_size(indices) == F.array_size(vals))
        & F.forall(indices, lambda index: (index >= 0) & (index < dim))
        & F.forall(vals, lambda value: F.abs(value) < math.inf)
        & (F.array_size(F.array_distinct(indices)) == F.array_size(indices))
    )
    return F.coalesce(is_valid, F.lit(False))


def densify(vector: Column) -> Column:
    """Convert a valid sparse vector to a dense array.

    The index-value pairs are sorted and the gaps zero-filled, so the cost is linear in the
    vector length instead of requiring a search for each position.
    """
    sentinel = F.struct(vector["dim"].alias("indices"), F.lit(0.0).alias("vals"))
    pairs = F.arrays_zip(
        vector["indices"].alias("indices"), vector["vals"].alias("vals")
    )

    def fill_gaps(sorted_pairs: Column) -> Column:
        def prepend_zeros(pair: Column, position: Column) -> Column:
            prev_index = F.coalesce(
                F.get(sorted_pairs, position - 1)["indices"], F.lit(-1)
            )
            return F.concat(
                F.array_repeat(F.lit(0.0), pair["indices"] - prev_index - 1),
                F.array(pair["vals"]),
            )

        return F.flatten(F.transform(sorted_pairs, prepend_zeros))

    return F.slice(
        bind(F.concat(F.sort_array(pairs), F.array(sentinel)), fill_gaps),
        1,
        vector["dim"],
    )
