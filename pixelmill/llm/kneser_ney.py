"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), stored in sorted arrays of n-gram hashes.

Spark estimates the parameters from all counts, without pruning. The probability of a character given a context is::

    (kept(context + character) + spare(context) * P(character | context[1:])) / total(context)

Here ``kept`` is the discounted count, ``spare`` is the backoff mass and ``total`` is the context's total count.

Each task keeps the parameters in memory. If they do not all fit, it keeps those of the frequent n-grams, and those
of the rare n-grams are fetched with a join. Both paths produce the same probabilities.

In tables, n-grams are UTF-32 bytes. Shorter ones are left-padded with U+0000, which texts must not contain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.operators.joins import join_lookup
from pixelmill.sources.storage import materialize, materialize_with_metrics

CODE_POINTS = 0x110000
_CHARACTER_BYTES = 4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARAMETER_COLUMNS = ("kept", "spare", "total")


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points. Padding does not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def pack_ngrams(ngrams: np.ndarray) -> pa.Array:
    """Encode rows of code points as an Arrow binary array."""
    fixed_type = pa.binary(_CHARACTER_BYTES * ngrams.shape[1])
    return pa.Array.from_buffers(
        fixed_type, len(ngrams), [None, pa.py_buffer(ngrams.tobytes())]
    ).cast(pa.binary())


def _unpack_ngrams(ngrams: pa.Array | pa.ChunkedArray, order: int) -> np.ndarray:
    return (
        np.array(ngrams.to_pylist(), f"S{_CHARACTER_BYTES * order}")
        .view("<u4")
        .reshape(-1, order)
    )


@dataclass(frozen=True)
class HashArray:
    """Binary search lookup from n-gram hash to (kept, spare, total) for one language."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parameters: pa.Table, order: int) -> "HashArray":
        """Build the lookup from :func:`estimate_parameters` rows, deduplicating and sorting them by hash."""
        hashes, indices = np.unique(
            hash_ngrams(_unpack_ngrams(parameters["gram"], order)), return_index=True
        )
        return cls(
            hashes,
            np.column_stack(
                [parameters[name].to_numpy()[indices] for name in _PARAMETER_COLUMNS]
            ),
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the parameter row for each hash, or zeros if the hash is not found."""
        if not len(self.hashes):
            return np.zeros((len(hashes), len(_PARAMETER_COLUMNS)))
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return self.values[indices] * (self.hashes[indices] == hashes)[:, None]


@dataclass(frozen=True)
class CharacterModels:
    """In-memory models for all languages. Unless ``complete``, they can only score the n-grams they contain."""

    order: int
    languages: list[str]
    arrays: list[HashArray]
    complete: bool

    @classmethod
    def of(
        cls, parameters: pa.Table, order: int, languages: list[str], complete: bool
    ) -> "CharacterModels":
        """Build one model per language from :func:`estimate_parameters` rows."""
        arrays = [
            HashArray.of(parameters.filter(pc.equal(parameters["lang"], lang)), order)
            for lang in languages
        ]
        return cls(order, languages, arrays, complete)

    def serve(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams that can be scored from in-memory parameters alone."""
        in_memory = np.full(len(ngrams), self.complete)
        if not self.complete:
            hashes = hash_ngrams(ngrams)
            for array in self.arrays:
                in_memory |= array.get(hashes)[:, 0] > 0
        return in_memory

    def surprisals(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of the last character given its context, per language and n-gram."""
        probs = np.full((len(self.arrays), len(ngrams)), 1 / CODE_POINTS)
        for length in range(1, self.order + 1):
            hashes, ngram_ids = np.unique(
                hash_ngrams(ngrams[:, -length:]), return_inverse=True
            )
            contexts, context_ids = np.unique(
                hash_ngrams(ngrams[:, -length:-1]), return_inverse=True
            )
            for lang_probs, array in zip(probs, self.arrays):
                discounted, (_, backoff, total) = (
                    array.get(hashes)[ngram_ids, 0],
                    array.get(contexts)[context_ids].T,
                )
                np.divide(
                    discounted + backoff * lang_probs,
                    total,
                    out=lang_probs,
                    where=total > 0,
                )
        return -np.log2(probs)


def _slice_ngram(start: Column | int, stop: int, order: int) -> Column:
    """Return characters [start, stop) of ``gram``, left-padded to ``order`` characters."""
    characters = F.substring(
        "gram", _CHARACTER_BYTES * start + 1, _CHARACTER_BYTES * (stop - start)
    )
    return F.lpad(characters, _CHARACTER_BYTES * order, F.lit(b"\0"))


def estimate_parameters(counts: DataFrame, order: int) -> DataFrame:
    """Estimate (lang, gram, uses, kept, spare, total) for all orders from highest-order (lang, gram, count) rows.

    Lower-order n-grams use continuation counts: the number of distinct characters that precede them. ``uses`` ranks
    rows by lookup frequency; an n-gram's value never exceeds that of any of its suffixes or their contexts.
    """
    count = F.col("count")
    discount = F.col("discount")
    uses = F.sum("uses").alias("uses")
    levels = [
        counts.select(
            "lang", "gram", "count", count.alias("uses"), F.lit(0).alias("padding")
        )
    ]
    for padding in range(1, order):
        by_suffix = levels[-1].groupBy(
            "lang", _slice_ngram(padding, order, order).alias("gram")
        )
        levels.append(
            by_suffix.agg(
                F.count("*").alias("count"), uses, F.lit(padding).alias("padding")
            )
        )
    ngrams = materialize(reduce(DataFrame.union, levels))

    n1 = F.count_if(count == 1)
    n2 = F.count_if(count == 2)
    discount_estimate = F.least(
        F.greatest(F.try_divide(n1, n1 + 2 * n2), F.lit(0.1)), F.lit(0.9)
    )
    discounts = ngrams.groupBy("lang", "padding").agg(
        discount_estimate.alias("discount")
    )
    ngrams = join_lookup(ngrams, discounts, ["lang", "padding"], salt_by="gram")
    ngram_rows = ngrams.select(
        "lang", "gram", "uses", count - discount, F.lit(0), F.lit(0)
    )
    context_rows = ngrams.select(
        "lang",
        _slice_ngram(F.col("padding"), order - 1, order),
        "uses",
        F.lit(0),
        discount,
        count,
    )
    combined = ngram_rows.union(context_rows).toDF(
        "lang", "gram", "uses", *_PARAMETER_COLUMNS
    )
    return combined.groupBy("lang", "gram").agg(
        uses, *[F.sum(name).cast("float").alias(name) for name in _PARAMETER_COLUMNS]
    )


def load(
    parameters: DataFrame, order: int, max_held: int
) -> tuple[CharacterModels, DataFrame | None]:
    """Load at most ``max_held`` rows from :func:`estimate_parameters` into memory.

    Returns the models and a lookup table of all parameters keyed by n-gram. The table is None if all rows fit.
    """
    parameters, metrics = materialize_with_metrics(parameters, n=F.count("*"))
    if metrics["n"] <= max_held:
        collected = parameters.drop("uses").toArrow()
        return (
            CharacterModels.of(
                collected,
                order,
                sorted(collected["lang"].unique().to_pylist()),
                complete=True,
            ),
            None,
        )

    entries = F.collect_list(F.struct("lang", "gram", *_PARAMETER_COLUMNS)).alias(
        "entries"
    )
    table = materialize(
        parameters.groupBy("gram").agg(
            F.floor(F.log2(F.sum("uses"))).alias("magnitude"), entries
        )
    )
    sizes = table.groupBy("magnitude").agg(F.sum(F.size("entries"))).collect()
    top_magnitudes = [
        cutoff
        for cutoff, _ in sizes
        if sum(size for mag, size in sizes if mag >= cutoff) <= max_held
    ]
    collected = (
        table.filter(F.col("magnitude").isin(top_magnitudes))
        .select(F.inline("entries"))
        .toArrow()
    )
    languages = sorted(
        lang for (lang,) in parameters.select("lang").distinct().collect()
    )
    return CharacterModels.of(collected, order, languages, complete=False), table.drop(
        "magnitude"
    )


def compute_surprisals_by_join(
    ngrams: DataFrame, table: DataFrame, order: int, languages: list[str]
) -> DataFrame:
    """Return (gram, bits per language) for distinct n-grams by joining each to the parameter rows it needs."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parameters = pa.Table.from_struct_array(batch["entries"].flatten())
            models = CharacterModels.of(parameters, order, languages, complete=False)
            bits = models.surprisals(_unpack_ngrams(batch["gram"], order))
            yield pa.record_batch(
                {
                    "gram": batch["gram"],
                    "bits": pa.array(bits.T.tolist(), pa.list_(pa.float64())),
                }
            )

    join_keys = F.array(
        *[
            _slice_ngram(start, stop, order)
            for start in range(order)
            for stop in (order - 1, order)
        ]
    )
    exploded = ngrams.select("gram", F.explode(join_keys).alias("part"))
    joined = join_lookup(
        exploded, table.withColumnRenamed("gram", "part"), ["part"], salt_by="gram"
    )
    entries_by_ngram = joined.groupBy("gram").agg(
        F.flatten(F.collect_list("entries")).alias("entries")
    )
    return entries_by_ngram.mapInArrow(
        score_partition, "gram binary, bits array<double>"
    )
