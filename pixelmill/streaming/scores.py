"""Streaming validation metrics computed from the score log.

There is no watermark, because arbitrarily late scores must be counted and deduplicated.
Every ``score_id`` is kept in state, which is evenly partitioned by that ID. Only partial
aggregates are shuffled to a run's key, so a high-volume run does not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pixelmill.operators.metrics import accuracy
from pixelmill.operators.score_log import (
    CONFUSION_KEYS,
    compute_confusion_counts,
    filter_last_epoch_counts,
    get_usable_scores,
)
from pixelmill.sources.keyed import KeyedTable
from pixelmill.sources.outputs import list_committed_versions, publish
from pixelmill.sources.retention import RetentionPolicy
from pixelmill.streaming.runner import start

HOURLY_METRICS_SCHEMA = "run_id bigint, hour_start timestamp_ntz, scores bigint, accuracy double, loss double"
CONFUSION_COUNTS_SCHEMA = (
    "run_id bigint, label int, prediction_index int, epoch int, n bigint"
)


def hourly_metrics_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of score count, accuracy and loss per run and clock hour.

    The count increases monotonically, so it identifies the latest row for each key.
    """
    return KeyedTable(
        spark,
        f"{output}/hours",
        HOURLY_METRICS_SCHEMA,
        ["run_id", "hour_start"],
        ["scores"],
    )


def start_hourly_accuracy_stream(
    score_log: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`hourly_metrics_table`, writing only the hours changed by each micro-batch."""
    ts = F.col("scored_at")
    # Build the hour from its components, because truncation would convert through the session time zone.
    hour = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
    hourly_df = (
        get_usable_scores(
            score_log, "run_id", "scored_at", "label", "prediction_index", "loss"
        )
        .groupBy("run_id", hour.alias("hour_start"))
        .agg(
            F.count("*").alias("scores"),
            accuracy().alias("accuracy"),
            F.avg("loss").alias("loss"),
        )
    )
    table = None

    def write_batch(updates_df: DataFrame, _: int) -> None:
        nonlocal table
        table = table or hourly_metrics_table(updates_df.sparkSession, output)
        table.append(updates_df)

    return start(
        score_log.sparkSession,
        hourly_df.writeStream.outputMode("update").foreachBatch(write_batch),
        output,
        interval,
    )


def read_confusion_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the confusion matrix counts for each run's latest epoch."""
    versions = list_committed_versions(spark, f"{output}/confusion", last=1)
    return spark.read.schema(CONFUSION_COUNTS_SCHEMA).parquet(
        *[version.path("cells") for version in versions]
    )


def start_confusion_counts_stream(
    score_log: DataFrame,
    output: str,
    interval: str | None = None,
    retained_versions: int = 100,
) -> StreamingQuery:
    """Maintain the table read by :func:`read_confusion_counts`.

    The table has at most 81 rows per run, so each micro-batch rewrites it in full. Of this query's
    superseded versions, the latest ``retained_versions`` are kept for slow readers.
    """
    retention = RetentionPolicy(retained_versions)

    def write_batch(updates_df: DataFrame, _: int) -> None:
        spark = updates_df.sparkSession
        merged_df = (
            read_confusion_counts(spark, output)
            .unionByName(updates_df)
            .groupBy(*CONFUSION_KEYS)
            .agg(F.max("n").alias("n"))
        )
        with publish(spark, f"{output}/confusion") as version:
            version.write("cells", filter_last_epoch_counts(merged_df))
        retention.published(version)

    writer = (
        compute_confusion_counts(score_log)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    return start(score_log.sparkSession, writer, output, interval)
