"""Classification metrics over rows with a ``label`` and a ``prediction_index``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.conventions import NUM_CLASSES, MIN_PROBABILITY


def is_correct() -> Column:
    """Return whether the prediction matches the label."""
    return F.col("prediction_index") == F.col("label")


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions, null for empty input."""
    return F.avg(is_correct().cast("double"))


def cross_entropy(probs: Column, label: Column) -> Column:
    """Return the negative log probability of the row's label, clipping the probability to avoid log(0)."""
    return -F.log(F.greatest(F.get(probs, label), F.lit(MIN_PROBABILITY)))


def accuracy_metrics() -> list[Column]:
    """Return aggregate expressions for ``examples``, ``correct`` and ``accuracy``."""
    return [
        F.count("*").alias("examples"),
        F.count_if(is_correct()).alias("correct"),
        accuracy().alias("accuracy"),
    ]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def compute_class_metrics(
    confusion_counts: DataFrame,
    group_cols: Sequence[str],
    num_classes: int = NUM_CLASSES,
) -> DataFrame:
    """Compute precision, recall and F1 per class, including absent classes, from confusion matrix counts ``n``."""
    cls = F.col("cls")
    is_label = F.col("label") == cls
    is_prediction = F.col("prediction_index") == cls
    conditions = {
        "support": is_label,
        "predicted": is_prediction,
        "correct": is_label & is_prediction,
    }
    counts = (
        confusion_counts.withColumn(
            "cls", F.explode(F.sequence(F.lit(0), F.lit(num_classes - 1)))
        )
        .groupBy(*group_cols, "cls")
        .agg(
            *[
                F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    support, predicted, correct = map(F.col, conditions)
    return counts.withColumns(
        {
            "class_precision": _safe_divide(correct, predicted),
            "class_recall": _safe_divide(correct, support),
            "f1": _safe_divide(2 * correct, support + predicted),
        }
    )


def compute_overall_metrics(
    class_metrics: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate :func:`compute_class_metrics` output into micro precision and support-weighted precision and F1."""
    support = F.col("support")
    return class_metrics.groupBy(*group_cols).agg(
        F.sum(support).alias("scores"),
        _safe_divide(F.sum("correct"), F.sum(support)).alias("micro_precision"),
        _safe_divide(F.sum(support * F.col("class_precision")), F.sum(support)).alias(
            "weighted_precision"
        ),
        _safe_divide(F.sum(support * F.col("f1")), F.sum(support)).alias("weighted_f1"),
    )
