"""Helpers for applying Python functions to a column in Arrow batches, with bounded memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelmill.llm.columns import text_or_empty

CHUNK_BYTES = 2 * 2**20

# A cache holds about 250,000 words, or fewer entries if the keys are long.
_MEMO_LOAD, _ENTRY_LOAD = 6_000_000, 16


class BoundedCache(dict):
    """Memoizes a function of sequences, evicting all entries when full. A cache hit runs no Python code."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function, self._load = function, 0

    def __missing__(self, key: Sequence):
        if self._load > _MEMO_LOAD:
            self.clear()
            self._load = 0
        self._load += _ENTRY_LOAD + len(key)
        value = self[key] = self._function(key)
        return value


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices that each cost at most ``budget``, excluding their last item."""
    offsets = np.cumsum(costs, dtype=np.int64) - costs
    starts = np.flatnonzero(np.diff(offsets // budget, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the texts as Python strings in chunks of a few megabytes, replacing invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary())
    for chunk_slice in slice_by_cost(pc.binary_length(raw).to_numpy(), CHUNK_BYTES):
        yield [text.decode(errors="replace") for text in raw[chunk_slice].to_pylist()]


def map_texts(
    make_mapper: Callable[[], Callable[[list[str]], pa.Array]],
    data_type: str,
    text_col: str = "text",
) -> Column:
    """Compute a column from whole texts. Each task calls ``make_mapper`` once to get its mapper for lists of texts."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            yield from map(mapper, iter_text_chunks(batch))

    return F.arrow_udf(map_batches, data_type)(text_or_empty(text_col))
