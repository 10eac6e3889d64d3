import pytest
from pyspark.sql import functions as F

from pixelmill.llm import exact_dedup, queries
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, table
from tests.support.tables import assert_rows


def test_query_matches_reference_sql(spark, sample):
    assert_rows(
        queries.exact_duplicate_groups(spark, sample.path),
        sample.sql(queries.EXACT_DUPLICATE_GROUPS_SQL),
    )


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(
    spark, sample, tmp_path
):
    documents_df = spark.read.parquet(sample.file("documents"))
    groups_df = exact_dedup.find_exact_duplicates(
        documents_df, str(tmp_path), bucket_capacity=2, key_bits=4
    )
    assert_rows(
        groups_df.drop("identity"), sample.sql(queries.EXACT_DUPLICATE_GROUPS_SQL)
    )
    num_keys, max_link = (
        spark.read.parquet(f"{tmp_path}/buckets")
        .agg(F.count_distinct("key"), F.max("link"))
        .first()
    )
    assert num_keys == 16 and max_link > 40


def test_hash_directory_doubles_and_only_overflowing_buckets_split(spark, tmp_path):
    exact_dedup.find_exact_duplicates(
        make_documents_df(spark, list(map(str, range(300)))),
        str(tmp_path),
        bucket_capacity=16,
    )
    slots = dict(spark.read.parquet(f"{tmp_path}/directory").collect())
    entries = spark.read.parquet(f"{tmp_path}/buckets").collect()
    global_depth = len(slots).bit_length() - 1

    def count_entries(bucket):
        return sum(
            (entry.key + 2**63) >> (64 - bucket.bit_length()) == bucket
            for entry in entries
        )

    assert (
        sorted(slots) == list(range(2**global_depth))
        and len({bucket.bit_length() for bucket in slots.values()}) > 1
    )
    assert all(
        entry.bucket == slots[entry.key >> (63 - global_depth)] for entry in entries
    )
    assert all(
        count_entries(bucket) <= 16 < count_entries(bucket // 2)
        for bucket in slots.values()
    )


def test_skewed_group_is_counted_across_partitions(spark, as_if_large):
    texts = ["hot text", "hot  text", "h o t text", "hot\ttext"] * 500 + ["hot text."]
    groups_df = exact_dedup.find_exact_duplicates(make_documents_df(spark, texts))
    counts_df = groups_df.groupBy("keep_id", "group_size").agg(
        F.count("*"), F.count_if("kept")
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (2, 2000, 2000, 1),
        (2000, 1, 1, 1),
    ]


@pytest.mark.parametrize("route", ["spark", "as_if_large"])
def test_deduplication_keeps_one_longest_row_per_group(request, spark, route):
    request.getfixturevalue(route)
    tied = [
        (None, "tie", None, None),
        (9, "tie", None, None),
        (8, "tie", None, "b"),
        (8, "tie", None, "a"),
    ]
    deduped = exact_dedup.drop_exact_duplicates(
        table(spark, EDGE_CASE_ROWS + tied)
    ).collect()
    assert sorted(map(tuple, deduped), key=str) == sorted(
        [EDGE_CASE_ROWS[2], *EDGE_CASE_ROWS[5:], tied[3]], key=str
    )
