import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pixelmill.llm import queries, simhash
from pixelmill.llm.components import connected_components
from pixelmill.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    table,
)


def test_near_duplicate_groups_match_brute_force(spark, sample, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.components(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(texts)
    ]
    assert (
        sorted(map(tuple, queries.near_duplicate_groups(spark, sample.path).collect()))
        == expected
    )


def test_edge_case_fingerprints_match_brute_force(spark):
    texts = [row[1] for row in EDGE_CASE_ROWS] + ["A", "É b c\x1cd", "a b c d e"]
    actual = collect_by_doc_id(
        make_documents_df(spark, texts).withColumn("bits", simhash.simhash()), "bits"
    )
    assert [value % 2**64 for value in actual] == [
        brute_force.simhash(text or "") for text in texts
    ]


@pytest.mark.parametrize("count", [1, 10**6, 10**9, 10**15])
def test_any_four_bits_are_excluded_by_at_least_one_block_mask(count):
    masks = simhash.build_block_masks(count, 4)
    rng = random.Random(0)
    for bits in [
        *combinations(range(12), 4),
        *[rng.sample(range(64), 4) for _ in range(500)],
    ]:
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize("cell_size", [1, 8, 512])
def test_grouping_handles_skewed_buckets_and_transitive_matches(
    spark, as_if_large, cell_size
):
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    cluster_centre, values = rng.getrandbits(64), [2**64 - 1]
    for step in range(60):
        values.append(flip_random_bits(values[-1], 5 if step == 30 else 4))
    values += [
        flip_random_bits(cluster_centre, rng.randrange(7)) for _ in range(600)
    ] + [rng.getrandbits(64) for _ in range(300)]
    rng.shuffle(values)
    fingerprints = {
        doc_id: int.from_bytes(value.to_bytes(8), signed=True)
        for doc_id, value in enumerate(values)
    }
    df = create_small_dataframe(
        spark, list(fingerprints.items()), "identity long, fingerprint long"
    )
    groups_df = simhash.group_fingerprints(df, 4, cell_size).select(
        "identity", "leader"
    )
    assert dict(groups_df.collect()) == brute_force.components(fingerprints, 4)


@pytest.fixture
def compared(monkeypatch):
    """Record the counts of Hamming distance comparisons submitted to Spark tasks."""
    comparison_counts = []
    original_links = simhash._links

    def record_comparisons(pairs, max_distance):
        comparison_counts.extend(
            len(left) * len(right) for left, right in pairs.collect()
        )
        return original_links(pairs, max_distance)

    monkeypatch.setattr(simhash, "_links", record_comparisons)
    return comparison_counts


def test_skewed_bucket_of_dissimilar_fingerprints_is_split_without_losing_matches(
    spark, compared
):
    rng = random.Random(2)
    free_bits = [bit for bit in range(64) if bit % 5]
    # All fingerprints share the first block and half also share a block of the remaining bits, so one split is not enough.
    bit_pools = [free_bits, [bit for bit in free_bits if bit not in free_bits[::5]]]
    values = [
        sum(rng.getrandbits(1) << bit for bit in pool) for pool in bit_pools * 2000
    ]
    # These near duplicates differ in each of the other four blocks, so they collide only in the skewed bucket.
    values += [
        value ^ sum(1 << rng.randrange(block, 64, 5) for block in range(1, 5))
        for value in values[:90]
    ]
    fingerprints = {
        doc_id: int.from_bytes(value.to_bytes(8), signed=True)
        for doc_id, value in enumerate(values)
    }
    df = create_small_dataframe(
        spark, list(fingerprints.items()), "identity long, fingerprint long"
    )
    groups_df = simhash.group_fingerprints(df, 4, cell_size=16).select(
        "identity", "leader"
    )
    assert dict(groups_df.collect()) == brute_force.components(fingerprints, 4)
    assert sum(compared) < 5 * 16 * len(fingerprints)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, compared):
    near_duplicates = [
        (doc_id, sum((doc_id >> bit & 1) << 5 * bit for bit in range(12)))
        for doc_id in range(2**12)
    ]
    groups_df = simhash.group_fingerprints(
        create_small_dataframe(
            spark, near_duplicates, "identity long, fingerprint long"
        ),
        4,
        cell_size=32,
    )
    assert {row.leader for row in groups_df.collect()} == {0}
    assert sum(compared) < 5 * 32 * len(near_duplicates)


def test_connected_components_labels_long_path_with_min_node_id(spark):
    edges_df = spark.range(1, 10_000).select(
        F.col("id").alias("high"), (F.col("id") - 1).alias("low")
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 10_000), 0
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated_rows = simhash.drop_near_duplicates(
        table(spark, EDGE_CASE_ROWS)
    ).collect()
    assert sorted(map(tuple, deduplicated_rows), key=str) == sorted(
        [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[3], *EDGE_CASE_ROWS[6:]], key=str
    )
