import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pixelmill.operators import splits
from pixelmill.operators.positions import (
    random_sort_keys,
    with_position,
    with_random_position,
)
from pixelmill.operators.splits import count_worker_chunks, split_by_key, split_exactly
from pixelmill.sources.tables import create_small_dataframe
from tests.support.tables import assert_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with a third of its rows in one group."""
    group_key = F.when(F.col("id") % 3 == 0, 50).otherwise(F.col("id") % 101)
    return spark.range(3000, numPartitions=5).select(
        "id", group_key.alias("g"), F.hex(F.xxhash64("id")).alias("name")
    )


@pytest.mark.parametrize("within", [[], ["g"]])
def test_positions_match_window_row_number(skewed, as_if_large, within):
    def rank_with_window(*order_cols):
        return skewed.select(
            "id",
            (
                F.row_number().over(Window.partitionBy(within).orderBy(*order_cols)) - 1
            ).alias("pos"),
        )

    assert_rows(
        with_position(skewed, ["name"], within).select("id", "pos"),
        rank_with_window("name").toArrow(),
    )
    shuffled_df = with_random_position(skewed, ["id"], within=within)
    assert_rows(
        shuffled_df.select("id", "pos"),
        rank_with_window(*random_sort_keys(["id"])).toArrow(),
    )


def test_large_group_is_numbered_across_multiple_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_position(skewed, ["name"], ["g"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert len({row.task for row in numbered_df.collect() if row.g == 50}) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    ("rows", "share", "held_out"),
    [(11, 0.2, 3), (15, 0.2, 3), (1, 0.2, 1), (7, 0, 0), (7, 1, 7)],
)
def test_exact_split_rounds_test_size_up(spark, rows, share, held_out):
    assert (
        split_exactly(spark.range(rows), "id", share).filter("side = 'test'").count()
        == held_out
    )


def test_multi_pass_exact_split_matches_single_pass(spark, monkeypatch):
    df = spark.range(100_003)
    expected = split_exactly(df, "id").toArrow()
    monkeypatch.setattr(splits, "_FEW_DRAWS", 0)
    multi_pass_df = split_exactly(df.repartition(3), "id")
    assert_rows(multi_pass_df, expected)
    assert multi_pass_df.filter("side = 'test'").count() == 20_001


def test_split_by_key_is_stable_as_table_grows(spark):
    assert_rows(
        split_by_key(spark.range(900), "id").filter("id < 300"),
        split_by_key(spark.range(300), "id").toArrow(),
    )


def test_chunk_counts_match_round_robin_assignment(spark):
    cases = [
        (num_rows, num_workers, chunk_size)
        for num_rows in (*range(30), 750)
        for num_workers in (1, 3, 20)
        for chunk_size in (1, 4, 500)
    ]
    df = create_small_dataframe(spark, cases, "n bigint, workers bigint, size bigint")
    expected = [
        (
            num_rows,
            num_workers,
            chunk_size,
            sum(
                math.ceil(len(range(worker, num_rows, num_workers)) / chunk_size)
                for worker in range(num_workers)
            ),
        )
        for num_rows, num_workers, chunk_size in cases
    ]
    assert_rows(
        df.withColumn("chunks", count_worker_chunks(*map(F.col, df.columns))), expected
    )
