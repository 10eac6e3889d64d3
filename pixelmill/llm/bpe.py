"""Byte-level BPE as a tree reduction.

Encodings form a monoid: the product of two is the encoding of their concatenated bytes. A piece of text is
therefore encoded by encoding its halves and joining them, and a join only re-encodes a window around the boundary.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes: the
first merge across a boundary would also have happened with only those two tokens present. So once both ends of the
re-encoded window form such a pair with the token outside, no token outside can change. Until then the window grows.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.batches import BoundedCache, map_texts
from pixelmill.llm.columns import with_struct_fields

# The pre-tokenization pattern used to train the public byte-level vocabularies; merges never cross its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Capped because the vocabulary is sent to every executor.
MAX_VOCABULARY_BYTES = 64 * 2**20

# Letters and digits added after Unicode 16. ``regex`` classifies them as such, but tiktoken does not.
_NEWER_UNICODE_CHARS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
# The first character class rules out most characters faster than the full list could.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_CHARS[0]}-{_NEWER_UNICODE_CHARS[-1]}](?<=[{_NEWER_UNICODE_CHARS}])"
)

_LEAF_BYTES = 2
_LEAF_TOKENS = 512
_MAX_CACHED_BYTES = 16

Tokens = tuple[int, ...]


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Read a file with a base64 token and its rank on each line. The folder defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to send to the executors")
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


class Codec:
    """A per-task encoder and decoder for one vocabulary that caches encoded pieces and windows."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._bytes_of = {rank: token for token, rank in ranks.items()}.__getitem__
        self._pattern = regex.compile(pattern)
        self._pieces = BoundedCache(self._encode_piece)
        self._short_halves = BoundedCache(self._reduce)
        self._short_windows = BoundedCache(self._reencode)

    def encode(self, text: str) -> list[int]:
        """Encode a whole text as token ids, without special tokens."""
        return list(
            chain.from_iterable(map(self._pieces.__getitem__, self._split(text)))
        )

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to bytes by tree reduction. An out-of-vocabulary id raises KeyError."""
        if len(ids) <= _LEAF_TOKENS:
            return b"".join(map(self._bytes_of, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text, concurrent=False)
        masked = _NEWER_UNICODE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_piece(self, piece: str) -> Tokens:
        data = piece.encode()
        return (self._ranks[data],) if data in self._ranks else self._reduce(data)

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return self._merge(data)
        # Split at the power of two nearest the middle: long runs of one byte tokenize there, so the boundary is stable.
        middle = 1 << (2 * len(data) // 3).bit_length() - 1
        if middle <= _MAX_CACHED_BYTES:
            return self._join(
                self._short_halves[data[:middle]], self._short_halves[data[middle:]]
            )
        return self._join(self._reduce(data[:middle]), self._reduce(data[middle:]))

    def _join(self, left: Tokens, right: Tokens) -> Tokens:
        window_cache = self._short_windows
        start, stop, step = len(left) - 1, 1, 1
        while True:
            window = left[start:] + right[:stop]
            reencoded = (
                window_cache[window] if len(window) <= 4 else self._reencode(window)
            )
            if reencoded == window:
                return left + right
            left_stable = (
                start == 0
                or window_cache[pair := (left[start - 1], reencoded[0])] == pair
            )
            right_stable = (
                stop >= len(right)
                or window_cache[pair := (reencoded[-1], right[stop])] == pair
            )
            if left_stable and right_stable:
                return left[:start] + reencoded + right[stop:]
            if not left_stable:
                start = max(0, start - step)
            if not right_stable:
                stop += step
            step *= 2

    def _reencode(self, window: Tokens) -> Tokens:
        return self._merge(self.decode(window))

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: repeatedly merge the lowest-ranked adjacent pair, leftmost first.

        ``ends`` and ``starts`` link each token's two boundaries; a queued merge is skipped if its tokens have changed.
        """
        get_rank = self._ranks.get
        size = len(data)
        merge_heap = []
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (rank := get_rank(data[start:end])) is not None:
                heappush(merge_heap, (rank, start, middle, end))

        for start in range(size - 1):
            push_candidate(start, start + 1, start + 2)
        while merge_heap:
            _, start, middle, end = heappop(merge_heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                if start:
                    push_candidate(starts[start], start, end)
                if end < size:
                    push_candidate(start, end, ends[end])
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full text of each document into ``token_ids``, without a shuffle.

    With ``round_trip``, the same pass also decodes the ids into the binary column ``decoded``. Null or empty text
    yields no tokens. Rows are processed independently, so duplicates are kept and empty input gives empty output.
    Existing columns are preserved, except those with the same name as an output column, which are replaced.
    """

    def make_encoder() -> Callable[[list[str]], pa.Array]:
        codec = Codec(ranks, pattern)

        def encode_texts(texts: list[str]) -> pa.Array:
            ids = [codec.encode(text) for text in texts]
            fields = {"token_ids": pa.array(ids, pa.list_(pa.int32()))}
            if round_trip:
                fields["decoded"] = pa.array(
                    [codec.decode(token_ids) for token_ids in ids], pa.binary()
                )
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return encode_texts

    return with_struct_fields(
        documents,
        map_texts(
            make_encoder,
            "token_ids array<int>" + (", decoded binary" if round_trip else ""),
        ),
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of ``token_ids``, or null if the array is null or has an unknown id."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)

        def try_decode(ids: pa.ListScalar) -> bytes | None:
            try:
                return codec.decode(ids.as_py()) if ids.is_valid else None
            except KeyError:
                return None

        for batch in batches:
            yield pa.array([try_decode(ids) for ids in batch], pa.binary())

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode_batches, "binary")("token_ids")
    )
