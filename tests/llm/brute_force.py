"""Brute-force reference implementations of the text operators, sharing no code with the production versions."""

import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def winnow(text: str, k: int, window_size: int) -> list[tuple[int, int]]:
    """Return winnowing fingerprints as (hash, position) pairs, using a rolling hash over token k-grams."""
    base, modulus = 32_749, 2**48 - 59
    digests = [
        xxhash.xxh64_digest(word.encode(), 42) for word in WORD.findall(text.lower())
    ]
    token_hashes = [int.from_bytes(digest, signed=True) % modulus for digest in digests]
    hashes = []
    rolling_hash = 0
    for pos, token_hash in enumerate(token_hashes):
        outgoing_term = token_hashes[pos - k] * base ** (k - 1) if pos >= k else 0
        rolling_hash = ((rolling_hash - outgoing_term) * base + token_hash) % modulus
        if pos >= min(k, len(token_hashes)) - 1:
            hashes.append(rolling_hash)
    windows = [
        range(i, min(len(hashes), i + window_size))
        for i in range(max(1, len(hashes) - window_size + 1))
    ]
    selected = {
        min(positions, key=lambda pos: (hashes[pos], -pos))
        for positions in windows
        if positions
    }
    return [(hashes[pos], pos) for pos in sorted(selected)]


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, _: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda _, digits: 12 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda _, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def water_fill(
    sizes: dict, weights: dict, budget_fraction: float, max_epochs: float
) -> dict:
    targets, budget = {}, Fraction(budget_fraction) * sum(sizes.values())
    while active_weight := sum(
        weight for source, weight in weights.items() if source not in targets
    ):
        remaining = budget - sum(targets.values())
        shares = {
            source: remaining * weights[source] / active_weight
            for source in sizes
            if source not in targets
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > Fraction(max_epochs) * sizes[source]
        ]
        targets |= {
            source: Fraction(max_epochs) * sizes[source] for source in capped_sources
        } or shares
    return {source: float(targets.get(source, 0)) for source in sizes}


def simhash(text: str, shingle_size: int = 4) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(bool(words), len(words) - shingle_size + 1))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using all-pairs Hamming distance."""
    ids = np.array(list(fingerprints))
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += ids[
                    np.bitwise_count(values ^ np.uint64(fingerprints[node] % 2**64))
                    <= max_distance
                ].tolist()
    return component_ids


def kneser_ney(counts: dict[str, int], ngram: str) -> float:
    """Return the Kneser-Ney probability of the n-gram's last character, using the recursive definition."""
    if not ngram:
        return 1 / 0x110000
    continuation_counts = defaultdict(int)
    for observed in counts:
        continuation_counts[observed[1:]] += 1
    backoff_prob = kneser_ney(continuation_counts, ngram[1:])
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(0.9, max(0.1, n1 / max(1, n1 + 2 * n2)))
    return (
        max(counts.get(ngram, 0) - discount, 0)
        + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)
