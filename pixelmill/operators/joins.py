"""Join a large, often wide, DataFrame to a lookup table whose size is only known at runtime."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.session import shuffle_partitions
from pixelmill.sources.storage import materialize_with_metrics

BROADCAST_BYTES = 64 * 2**20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    salt_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, without letting a skewed key overload a task.

    The lookup is measured and, if small enough, broadcast to avoid shuffling ``df``. Otherwise the
    join is salted with a hash of ``salt_by``, which should distinguish rows that share a key, and
    each lookup row is replicated only for the salt values that occur with its key. Omit ``salt_by``
    if the keys cannot be skewed.
    """
    join_keys = list(join_keys)
    lookup, metrics = materialize_with_metrics(
        lookup, size=F.sum(F.octet_length(F.to_json(F.struct(*lookup.columns))))
    )
    if (metrics["size"] or 0) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), join_keys, how)
    if salt_by is None:
        return df.join(lookup.hint("merge"), join_keys, how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(df.sparkSession)))
    )
    salted_lookup = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup.hint("merge"), join_keys)
    )
    return salted_df.join(salted_lookup.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
