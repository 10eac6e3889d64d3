"""Plans for shuffling and splitting examples, and for sharding the training rows across workers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.conventions import SEED
from pixelmill.operators.features import (
    feature_names,
    filter_by_dataset,
    columns_to_array,
)
from pixelmill.operators.positions import with_position, with_random_position
from pixelmill.operators.splits import (
    assign_round_robin,
    count_worker_chunks,
    split_by_key,
    split_exactly,
)
from pixelmill.plans.inputs import THUMBNAILS_SQL, read_labelled_thumbnails
from pixelmill.sources.outputs import publish
from pixelmill.sources.tables import read_table

RUN_SETTINGS = (
    "num_executors",
    "num_processes",
    "batch_size",
    "communication_window",
    "num_epoch",
)


def _read_all_thumbnails(spark: SparkSession, tables: str) -> DataFrame:
    thumbnails = read_table(spark, tables, "thumbnails")
    return thumbnails.select(
        "example_id",
        "label",
        columns_to_array(feature_names(thumbnails)).alias("pixels"),
    )


def _write_splits(examples: DataFrame, output: str | None) -> DataFrame:
    with publish(examples.sparkSession, output) as version:
        return version.write("examples", examples, ["side"]).select(
            "example_id", "label", "side"
        )


def seeded_shuffle(spark: SparkSession, tables: str, seed: int = SEED) -> DataFrame:
    """Return each thumbnail's position in a reproducible random order, along with its label and pixels."""
    shuffled = with_random_position(
        _read_all_thumbnails(spark, tables), ["example_id"], seed
    )
    return shuffled.select("example_id", "pos", "label", "pixels")


def split_exact(
    spark: SparkSession, tables: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Hold out exactly 20% of the thumbnails, rounded up, and write both splits to ``examples``."""
    return _write_splits(
        split_exactly(_read_all_thumbnails(spark, tables), "example_id", seed=seed),
        output,
    )


def split_stable(
    spark: SparkSession, tables: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Hold out about 20% by key, so that no thumbnail ever changes split, and write both splits to ``examples``."""
    return _write_splits(
        split_by_key(_read_all_thumbnails(spark, tables), "example_id", seed=seed),
        output,
    )


def assign_workers_and_batches(
    spark: SparkSession,
    tables: str,
    workers: int = 3,
    batch_size: int = 100,
    window: int = 5,
) -> DataFrame:
    """Assign the labelled training thumbnails to workers round-robin in ID order.

    Each worker's shard is then divided into batches and communication windows.
    """
    train_ids = filter_by_dataset(
        read_labelled_thumbnails(spark, tables), "train"
    ).select("example_id")
    return assign_round_robin(
        with_position(train_ids, ["example_id"]), workers, batch_size, window
    ).drop("pos")


WORKER_ASSIGNMENTS_SQL = f"""
WITH {THUMBNAILS_SQL},
ranked AS (SELECT example_id, row_number() OVER (ORDER BY example_id) - 1 AS r FROM labelled WHERE dataset = 'train')
SELECT example_id, r % 3 AS worker, r // 3 // 100 AS batch_no, r // 3 // 100 // 5 AS window_no FROM ranked"""


def plan_update_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the workers, batches and updates that each run's settings would need on the current training thumbnails."""
    num_rows = F.lit(
        filter_by_dataset(read_labelled_thumbnails(spark, tables), "train").count()
    ).cast("bigint")
    executors, processes, batch_size, window, epochs = (
        F.col(name).cast("bigint") for name in RUN_SETTINGS
    )
    workers = executors * processes
    is_valid_config = F.expr(" AND ".join(f"{name} >= 1" for name in RUN_SETTINGS))
    return read_table(spark, tables, "training_runs").select(
        "run_id",
        num_rows.alias("train_rows"),
        F.when(is_valid_config, workers).alias("workers"),
        F.when(
            is_valid_config, epochs * count_worker_chunks(num_rows, workers, batch_size)
        ).alias("batches"),
        F.when(
            is_valid_config,
            epochs * count_worker_chunks(num_rows, workers, batch_size * window),
        ).alias("updates"),
    )


UPDATE_COUNTS_SQL = f"""
WITH {THUMBNAILS_SQL},
runs AS (SELECT *, (SELECT count(*) FROM labelled WHERE dataset = 'train') AS train_rows FROM training_runs),
crews AS (
    SELECT *, num_executors * num_processes AS workers, unnest(range(num_executors * num_processes)) AS worker FROM runs
    WHERE num_executors > 0 AND num_processes > 0 AND batch_size > 0 AND communication_window > 0 AND num_epoch > 0),
shares AS (SELECT *, ceil(ceil((train_rows - worker) / workers) / batch_size) AS b FROM crews),
totals AS (
    SELECT run_id, workers, sum(num_epoch * b)::BIGINT AS batches,
        sum(num_epoch * ceil(b / communication_window))::BIGINT AS updates
    FROM shares GROUP BY ALL)
SELECT run_id, train_rows, workers, batches, updates FROM runs LEFT JOIN totals USING (run_id)"""
