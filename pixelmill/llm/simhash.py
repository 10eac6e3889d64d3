"""Near-duplicate detection using SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into b blocks, two fingerprints that differ in at most d bits match on at least b - d blocks. Distinct
fingerprints are joined on every combination of b - d blocks, candidate pairs are verified by Hamming distance, and
the resulting edges are grouped into connected components. There are no false negatives at any input size.

A large cluster of near-duplicates skews a few buckets. These are split into cells (sub-buckets), whose internal edges
already connect most of the cluster. Only the remaining fingerprints are then compared with the whole bucket. If many
remain, the bucket is first refined in the same way, using blocks of the bits that still vary within it.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.batches import map_texts, slice_by_cost
from pixelmill.llm.columns import nested_literal, index_range
from pixelmill.llm.components import connected_components, compute_spanning_stars
from pixelmill.llm.survivors import document_key, filter_retained_documents
from pixelmill.operators.joins import join_lookup
from pixelmill.sources.storage import materialize, materialize_with_metrics, snapshot

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_COMPARISON_BATCH_SIZE = 2**19
_TABLE_COUNT_THRESHOLD = 200
_BUCKET_KEYS = ["mask", "bits"]


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def simhash(text: str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in over half the XXH64 hashes of its word shingles.

    Only ASCII letters are lowercased. Text shorter than a shingle is treated as one shingle. Null or blank text gives 0.
    """
    return map_texts(
        lambda: lambda texts: pa.array(
            [_simhash(doc_text, shingle_words) for doc_text in texts], pa.int64()
        ),
        "long",
        text,
    )


def build_block_masks(count: int, max_distance: int) -> list[int]:
    """Build signed integer masks such that fingerprints within ``max_distance`` match under at least one.

    More blocks give more, but wider, masks. Blocks are added until few of ``count`` fingerprints collide by chance.
    """
    for num_blocks in range(max_distance + 1, FINGERPRINT_BITS + 1):
        blocks = [
            sum(1 << bit for bit in range(block_index, FINGERPRINT_BITS, num_blocks))
            for block_index in range(num_blocks)
        ]
        masks = [
            sum(combination)
            for combination in combinations(blocks, num_blocks - max_distance)
        ]
        if (
            2 ** min(mask.bit_count() for mask in masks) >= count
            or len(masks) >= _TABLE_COUNT_THRESHOLD
        ):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _group_into_cells(
    fingerprints: DataFrame, masks: list[int], cell_size: int
) -> DataFrame:
    """Bucket fingerprints by their masked bits, split each bucket into ``cells``, and collect each cell's ``members``.

    Cells are limited to roughly ``cell_size`` members, so no single task processes an entire skewed bucket.
    """
    keyed = fingerprints.select(
        "fingerprint", F.explode(nested_literal(masks, "array<long>")).alias("mask")
    )
    keyed = keyed.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    cell_counts = keyed.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / cell_size).cast("int").alias("cells")
    )
    keyed = join_lookup(
        keyed,
        cell_counts.filter("cells > 1"),
        _BUCKET_KEYS,
        "left",
        salt_by="fingerprint",
    ).fillna({"cells": 1})
    return (
        keyed.groupBy(
            *_BUCKET_KEYS,
            "cells",
            F.pmod(F.hash("mask", "fingerprint"), F.col("cells")).alias("cell"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter((F.col("cells") > 1) | (F.size("members") > 1))
    )


def _compute_bucket_stats(nodes: DataFrame, *bucket_keys: str) -> DataFrame:
    """Compute each bucket's ``largest`` component, node counts ``inside`` and ``outside`` it, and ``varying`` bits."""
    components = nodes.groupBy(*bucket_keys, "root").agg(
        F.count("*").alias("count"),
        F.bit_or("node").alias("in_some"),
        F.bit_and("node").alias("in_all"),
    )
    return components.groupBy(*bucket_keys).agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.max("count").alias("inside"),
        (F.sum("count") - F.max("count")).alias("outside"),
        F.bit_or("in_some").bitwiseXOR(F.bit_and("in_all")).alias("varying"),
    )


def _split_bits_into_masks(varying_bits: Column, count: int) -> Column:
    """Distribute the set bits round-robin across ``count`` masks."""
    single_bit_masks = nested_literal(
        (1 << np.arange(FINGERPRINT_BITS, dtype=np.int64)).tolist(), "array<long>"
    )
    set_bits = F.filter(single_bit_masks, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(block_index: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % count == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(index_range(F.lit(count)), build_mask)


def _plan_bucket_splits(
    nodes: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return ``blocks`` for splits that at least halve a bucket's cost. Shuffling a node costs ``cell_size`` comparisons."""
    outside_count = F.col("outside").cast("double")
    cost = (outside_count + cell_size) * (outside_count + F.col("inside"))
    candidates = _compute_bucket_stats(nodes, *_BUCKET_KEYS).filter(
        outside_count > cell_size
    )
    candidates = candidates.select(
        *_BUCKET_KEYS,
        cost.alias("before"),
        _split_bits_into_masks(F.col("varying"), max_distance + 1).alias("blocks"),
    )
    splits = join_lookup(nodes, candidates, _BUCKET_KEYS, salt_by="node").withColumn(
        "block", F.explode("blocks")
    )
    splits = _compute_bucket_stats(
        splits.withColumn("part", F.col("node").bitwiseAND(F.col("block"))),
        *candidates.columns,
        "block",
        "part",
    )
    split_costs = splits.groupBy(*candidates.columns).agg(F.sum(cost).alias("after"))
    return split_costs.filter("2 * after <= before").select(*_BUCKET_KEYS, "blocks")


def _refine_buckets(nodes: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Split buckets repeatedly while it reduces cost. Nodes within ``max_distance`` still share a bucket.

    Such nodes differ only in the bucket's varying bits, so they match on one of ``max_distance + 1`` blocks of those bits.
    """
    refined_mask = F.col("mask").bitwiseOR(F.coalesce("block", F.lit(0)))
    with ExitStack() as stack:
        while True:
            nodes = stack.enter_context(snapshot(nodes))
            split_plan, metrics = materialize_with_metrics(
                _plan_bucket_splits(nodes, max_distance, cell_size),
                buckets=F.count("*"),
            )
            if not metrics["buckets"]:
                return materialize(nodes)
            nodes = (
                join_lookup(nodes, split_plan, _BUCKET_KEYS, "left", salt_by="node")
                .withColumn("block", F.explode_outer("blocks"))
                .select(
                    refined_mask.alias("mask"),
                    F.col("node").bitwiseAND(refined_mask).alias("bits"),
                    "node",
                    "root",
                )
                .distinct()
            )


def _generate_candidate_pairs(nodes: DataFrame, cell_size: int) -> DataFrame:
    """Return ``left`` and ``right`` arrays covering all pairs in each bucket, except those within its largest component.

    Each bucket is split again: ``outer`` cells for nodes outside that component, then ``inner`` cells for those in it.
    Every outer cell is joined to itself and to each later cell, with a separate join key per cell pair.
    """
    cell = F.col("cell")
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    cell_counts = _compute_bucket_stats(nodes, *_BUCKET_KEYS).select(
        *_BUCKET_KEYS,
        "largest",
        F.ceil(F.col("outside") / cell_size).cast("int").alias("outer"),
        F.ceil(F.col("inside") / cell_size).cast("int").alias("inner"),
    )
    nodes = join_lookup(
        nodes, cell_counts.filter(num_outer > 0), _BUCKET_KEYS, salt_by="node"
    )
    node_hash = F.hash("node")
    assigned_cell = F.when(
        F.col("root") == F.col("largest"), num_outer + F.pmod(node_hash, num_inner)
    ).otherwise(F.pmod(node_hash, num_outer))
    cells = nodes.groupBy(
        *_BUCKET_KEYS, num_outer, num_inner, assigned_cell.alias("cell")
    ).agg(F.collect_list("node").alias("members"))
    left = cells.filter(cell < num_outer).select(
        *_BUCKET_KEYS,
        cell,
        F.explode(F.sequence(cell, num_outer + num_inner - 1)),
        "members",
    )
    right = cells.select(
        *_BUCKET_KEYS,
        F.explode(index_range(F.least(cell + 1, num_outer))),
        cell,
        "members",
    )
    join_keys = [*_BUCKET_KEYS, "i", "j"]
    return (
        left.toDF(*join_keys, "left")
        .join(right.toDF(*join_keys, "right").hint("merge"), join_keys)
        .select("left", "right")
    )


def _verify_candidate_pairs(
    pairs: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter each row's candidate pairs by Hamming distance and yield only the edges needed to preserve connectivity."""
    left, right = pairs["left"], pairs["right"]
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    left_sizes = left.value_lengths().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    pair_counts = np.repeat(right_sizes, left_sizes)
    right_offsets = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
    for chunk in slice_by_cost(pair_counts, _COMPARISON_BATCH_SIZE):
        counts = pair_counts[chunk]
        right_indices = np.arange(counts.sum()) + np.repeat(
            right_offsets[chunk] - (np.cumsum(counts) - counts), counts
        )
        src = np.repeat(left_values[chunk], counts)
        dst = right_values[right_indices]
        distance = np.bitwise_count((src ^ dst).view(np.uint64))
        is_match = (distance > 0) & (distance <= max_distance)
        yield pa.record_batch(
            list(compute_spanning_stars(src[is_match], dst[is_match])),
            names=["high", "low"],
        )


def _links(pairs: DataFrame, max_distance: int) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verify_candidate_pairs(batch, max_distance)

    return pairs.toDF("left", "right").mapInArrow(verify_batches, "high long, low long")


def _find_component_roots(
    fingerprints: DataFrame, count: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return (node, root) for each of the ``count`` distinct fingerprints that is connected to a smaller one."""
    cells = _group_into_cells(
        fingerprints, build_block_masks(count, max_distance), cell_size
    )
    is_skewed = F.col("cells") > 1
    cells, metrics = materialize_with_metrics(cells, crowded=F.count_if(is_skewed))
    roots = connected_components(
        _links(cells.select("members", "members"), max_distance)
    )
    if not metrics["crowded"]:
        return roots
    nodes = (
        cells.filter(is_skewed)
        .select(*_BUCKET_KEYS, F.explode("members").alias("node"))
        .join(roots, "node", "left")
    )
    nodes = _refine_buckets(
        nodes.withColumn("root", F.coalesce("root", "node")), max_distance, cell_size
    )
    cross_cell_edges = _links(_generate_candidate_pairs(nodes, cell_size), max_distance)
    cross_cell_edges, metrics = materialize_with_metrics(
        cross_cell_edges, links=F.count("*")
    )
    return (
        connected_components(cross_cell_edges.union(roots))
        if metrics["links"]
        else roots
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, cell_size: int = 512
) -> DataFrame:
    """Add ``leader``, the smallest identity in the connected component, to each (identity, fingerprint) row."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    deduplicated = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("first"), F.count("*").alias("rows")
    )
    deduplicated, metrics = materialize_with_metrics(deduplicated, n=F.count("*"))
    roots = _find_component_roots(
        deduplicated, metrics["n"], max_distance, cell_size
    ).toDF("fingerprint", "root")
    roots = roots.union(roots.select("root", "root").distinct())
    grouped = deduplicated.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR rows > 1"
    )
    grouped = materialize(
        grouped.select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    leaders = grouped.groupBy("root").agg(F.min("first").alias("leader"))
    leader_lookup = join_lookup(
        grouped, leaders, ["root"], salt_by="fingerprint"
    ).select("fingerprint", "leader")
    joined = join_lookup(
        fingerprints, leader_lookup, ["fingerprint"], "left", salt_by="identity"
    )
    return joined.withColumn("leader", F.coalesce("leader", "identity"))


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster documents that are connected by fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (see :func:`simhash`), ``component_id``, ``kept`` and
    ``identity``. The component id is its smallest doc_id (null only if all are null), and that document is the one
    kept. Blank texts are clustered like any others. Rows with the same id and text get the same result.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        documents.select(
            document_key().alias("identity"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    return group_fingerprints(fingerprints, max_distance).select(
        "identity.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("identity") == F.col("leader")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per component found by :func:`find_near_duplicates`, with all columns unchanged."""
    return filter_retained_documents(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )
