"""Predictions and evaluation metrics for past training runs, computed from their logged probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.operators.metrics import (
    compute_class_metrics,
    is_correct,
    compute_overall_metrics,
)
from pixelmill.operators.score_log import (
    CONFUSION_KEYS,
    compute_confusion_counts,
    get_first_usable_scores,
    with_score_columns,
    filter_last_epoch_rows,
    deduplicate_scores,
)
from pixelmill.plans.inputs import SCORES_SQL
from pixelmill.sources.outputs import publish
from pixelmill.sources.tables import read_table

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8% and is nearly exact at low cardinality.
SKETCH_BITS = 14


def _last_epoch_confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    return compute_confusion_counts(
        filter_last_epoch_rows(read_table(spark, tables, "score_log"))
    )


def predicted_class_index(spark: SparkSession, tables: str) -> DataFrame:
    """Return each logged score's predicted class and its probability, or nulls if the probabilities are invalid."""
    return deduplicate_scores(
        with_score_columns(read_table(spark, tables, "score_log")),
        "prediction_index",
        "confidence",
    )


PREDICTED_CLASSES_SQL = f"""
WITH {SCORES_SQL}
SELECT score_id, prediction_index, CASE WHEN is_valid THEN list_max(probs) END AS confidence FROM scores"""


def preview_predictions(spark: SparkSession, tables: str, rows: int = 100) -> DataFrame:
    """Return the true and predicted classes of the first ``rows`` usable scores for manual inspection."""
    return get_first_usable_scores(
        read_table(spark, tables, "score_log"),
        rows,
        "run_id",
        "label",
        "prediction_index",
    )


PREDICTION_PREVIEW_SQL = f"""
WITH {SCORES_SQL} SELECT score_id, run_id, label, prediction_index FROM usable ORDER BY score_id LIMIT 100"""


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix for each run's last epoch with a usable score."""
    return _last_epoch_confusion_counts(spark, tables).drop("epoch")


CONFUSION_MATRIX_SQL = f"""
WITH {SCORES_SQL} SELECT run_id, label, prediction_index, count(*) AS n FROM final_scores GROUP BY ALL"""


def class_precision_recall(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision, recall and F1 for all nine classes in each run's last epoch."""
    return compute_class_metrics(
        _last_epoch_confusion_counts(spark, tables), ["run_id"]
    )


CLASS_METRICS_SQL = f"""
WITH {SCORES_SQL},
counts AS (
    SELECT run_id, cls, count(*) FILTER (label = cls) AS support, count(*) FILTER (prediction_index = cls) AS predicted,
        count(*) FILTER (label = cls AND prediction_index = cls) AS correct
    FROM (SELECT *, unnest(range(9)) AS cls FROM final_scores) GROUP BY ALL)
SELECT *, correct / greatest(predicted, 1) AS class_precision, correct / greatest(support, 1) AS class_recall,
    2 * correct / greatest(support + predicted, 1) AS f1
FROM counts"""


def overall_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Compute micro-averaged precision and support-weighted precision and F1 for each run's last epoch."""
    return compute_overall_metrics(class_precision_recall(spark, tables), ["run_id"])


OVERALL_METRICS_SQL = f"""
SELECT run_id, sum(support)::BIGINT AS scores, sum(correct) / sum(support) AS micro_precision,
    sum(support * class_precision) / sum(support) AS weighted_precision, sum(support * f1) / sum(support) AS weighted_f1
FROM ({CLASS_METRICS_SQL}) GROUP BY run_id"""


def validation_history(spark: SparkSession, tables: str) -> DataFrame:
    """Compute validation loss, accuracy and the number of skipped scores per run and epoch."""
    is_usable = F.col("usable")
    scores = deduplicate_scores(
        with_score_columns(read_table(spark, tables, "score_log")),
        *CONFUSION_KEYS,
        "usable",
        "loss",
    )
    return scores.groupBy("run_id", "epoch").agg(
        F.count_if(is_usable).alias("scores"),
        F.count_if(~is_usable).alias("skipped"),
        F.avg("loss").alias("val_loss"),
        F.avg(F.when(is_usable, is_correct().cast("double"))).alias("val_accuracy"),
    )


VALIDATION_HISTORY_SQL = f"""
WITH {SCORES_SQL}
SELECT run_id, epoch, count(hit) AS scores, count(*) - count(hit) AS skipped, avg(loss) AS val_loss,
    avg(hit) AS val_accuracy
FROM scores GROUP BY ALL"""


def run_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each run's worker count, training time and final accuracy, and write them to ``metrics`` as JSON Lines."""
    num_correct = F.sum(F.when(is_correct(), F.col("n")).otherwise(0))
    run_metrics = _last_epoch_confusion_counts(spark, tables).groupBy("run_id")
    run_metrics = run_metrics.agg(
        F.max("epoch").alias("last_epoch"), (num_correct / F.sum("n")).alias("accuracy")
    )
    runs = read_table(spark, tables, "training_runs").select(
        "run_id",
        "run_name",
        (F.col("num_executors").cast("bigint") * F.col("num_processes")).alias(
            "workers"
        ),
        (F.col("finished_at") - F.col("started_at"))
        .cast("decimal(26, 6)")
        .cast("double")
        .alias("training_seconds"),
    )
    report = runs.join(run_metrics, "run_id", "left")
    with publish(spark, output) as version:
        report.write.json(version.path("metrics"), ignoreNullFields=False)
    return spark.read.schema(report.schema).json(version.path("metrics"))


RUN_REPORT_SQL = f"""
WITH {SCORES_SQL},
outcomes AS (SELECT run_id, max(epoch) AS last_epoch, avg(hit) AS accuracy FROM final_scores GROUP BY run_id)
SELECT run_id, run_name, num_executors::BIGINT * num_processes AS workers,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS training_seconds, last_epoch, accuracy
FROM training_runs LEFT JOIN outcomes USING (run_id)"""


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct image and label counts per run, using fixed-size HLL sketches to avoid shuffling IDs."""
    columns = {"pictures": "picture_id", "classes": "label"}
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_BITS)).alias(name)
        for name, col in columns.items()
    ]
    return read_table(spark, tables, "score_log").groupBy("run_id").agg(*estimates)
