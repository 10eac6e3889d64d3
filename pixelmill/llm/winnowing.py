"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark SQL functions.

Each sequence of ``k`` tokens gets a Karp-Rabin rolling hash. The minimum of every ``window`` consecutive hashes (the
rightmost on ties) is selected with its position. Two texts that share ``window + k - 1`` consecutive tokens therefore
share a selected hash, whose positions locate the match. Matches shorter than ``k`` tokens are ignored as noise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.columns import bind, index_range, text_or_empty

# Matches a word, or a single character of the East Asian scripts that are written without spaces.
TOKEN_PATTERN = r"[^\x20\x09-\x0D⺀-鿿]+|[⺀-鿿]"
# Two primes whose product fits in a signed 64-bit integer.
BASE = 32_749
MODULUS = 2**48 - 59


def fingerprint(text: Column, k: int = 5, window: int = 8) -> Column:
    """Return a text's selected hashes as ``array<struct<hash, position>>``, ordered by 0-based token position.

    Case and whitespace are ignored. Fewer than ``k`` tokens are treated as one k-gram, and fewer than
    ``window`` k-grams as one window. Text with no tokens has an empty fingerprint.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    token_hashes = F.transform(
        tokens, lambda token: F.pmod(F.xxhash64(token), F.lit(MODULUS))
    )
    kgram_hashes = bind(token_hashes, lambda hashes: _rolling_hashes(hashes, k))
    return bind(
        F.reverse(kgram_hashes),
        lambda reversed_hashes: _window_minima(reversed_hashes, window),
    )


def _rolling_hashes(token_hashes: Column, k: int) -> Column:
    """Compute the hash of every k-gram. Each iteration adds the next token to the hashes at all positions at once."""
    num_kgrams = F.greatest(F.size(token_hashes) - k + 1, F.lit(1))
    hashes = F.slice(token_hashes, 1, num_kgrams)
    for offset in range(1, k):
        hashes = F.zip_with(
            hashes,
            F.slice(token_hashes, offset + 1, num_kgrams),
            lambda acc, token_hash: F.coalesce(
                (acc * BASE + token_hash) % MODULUS, acc
            ),
        )
    return hashes


def _window_minima(reversed_hashes: Column, window: int) -> Column:
    """Select each window's minimum hash. The input is reversed, so the first minimum is the rightmost in the text."""
    num_hashes = F.size(reversed_hashes)

    def find_min_position(start: Column) -> Column:
        position = bind(
            F.slice(reversed_hashes, start + 1, window),
            lambda hashes: F.array_position(hashes, F.array_min(hashes)),
        )
        return start + position.cast("int")

    window_starts = index_range(
        F.least(num_hashes, F.greatest(num_hashes - window + 1, F.lit(1)))
    )
    min_positions = F.reverse(
        F.array_distinct(F.transform(window_starts, find_min_position))
    )
    return F.transform(
        min_positions,
        lambda pos: F.struct(
            F.get(reversed_hashes, pos - 1).alias("hash"),
            (num_hashes - pos).alias("position"),
        ),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity (0 to 1) of two fingerprints' hashes. Returns 1 if both are empty."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    similarity = F.try_divide(
        F.size(F.array_intersect(left_hashes, right_hashes)),
        F.size(F.array_union(left_hashes, right_hashes)),
    )
    return F.coalesce(similarity, F.lit(1.0))


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` entries, with the hashes in hexadecimal."""
    entries = F.transform(
        fingerprint_col,
        lambda entry: F.concat_ws(
            ":", F.hex(entry["hash"]), entry["position"].cast("string")
        ),
    )
    return F.lower(F.array_join(entries, ","))


def with_fingerprints(
    documents: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    k: int = 5,
    window: int = 8,
) -> DataFrame:
    """Add the :func:`fingerprint` of each document's full text, without a shuffle.

    Null text is treated as empty. Rows are processed independently, so duplicates remain and empty input produces
    empty output. An existing ``output`` column is overwritten, and other columns are preserved.
    """
    return documents.withColumn(output, fingerprint(text_or_empty(text), k, window))
