"""Extract predictions from a log of class probabilities that may contain duplicate and invalid rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.conventions import NUM_CLASSES
from pixelmill.functions.arrays import argmax, is_valid_label
from pixelmill.operators.joins import join_lookup
from pixelmill.operators.metrics import cross_entropy

CONFUSION_KEYS = ("run_id", "epoch", "label", "prediction_index")


def _has_valid_probs() -> Column:
    in_range = " AND ".join(
        f"get(probs, {k}) BETWEEN 0 AND 1" for k in range(NUM_CLASSES)
    )
    return F.expr(f"array_size(probs) = {NUM_CLASSES} AND {in_range}")


def with_score_columns(score_log: DataFrame) -> DataFrame:
    """Add ``prediction_index``, ``confidence``, ``usable`` and ``loss`` to every logged row.

    The first two are null unless ``probs`` holds one value from 0 to 1 per class. A score is
    usable if it also has a valid label; otherwise its ``loss`` is null.
    """
    probs = F.col("probs")
    label = F.col("label")
    has_valid_probs = _has_valid_probs()
    is_usable = has_valid_probs & is_valid_label(label)
    return score_log.withColumns(
        {
            "prediction_index": F.when(has_valid_probs, argmax(probs)),
            "confidence": F.when(has_valid_probs, F.array_max(probs)),
            "usable": F.coalesce(is_usable, F.lit(False)),
            "loss": F.when(is_usable, cross_entropy(probs, label)),
        }
    )


def deduplicate_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Return ``score_id`` and the given columns, deduplicated by id.

    Rows sharing an id are exact duplicates, so a distinct over these few scalar columns is enough
    and pre-aggregates within each task. A stream keeps only the id in state, but would shuffle all
    duplicates of an id to one task, so each Arrow batch is deduplicated first.
    """
    projected_df = scores.select("score_id", *columns)
    if projected_df.isStreaming:
        return projected_df.mapInArrow(
            lambda batches: map(_deduplicate_and_sort_by_id, batches),
            projected_df.schema,
        ).dropDuplicates(["score_id"])
    return projected_df.distinct()


def _deduplicate_and_sort_by_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per ``score_id``, in ascending id order."""
    _, first_indices = np.unique(batch["score_id"].to_numpy(), return_index=True)
    return batch.take(first_indices)


def get_usable_scores(score_log: DataFrame, *columns: str) -> DataFrame:
    """Return ``score_id`` and the given columns for the deduplicated usable scores."""
    return deduplicate_scores(with_score_columns(score_log).filter("usable"), *columns)


def get_first_usable_scores(
    score_log: DataFrame, limit: int, *columns: str
) -> DataFrame:
    """Return the ``limit`` rows of :func:`get_usable_scores` with the lowest ids.

    Each is also among its own task's lowest ids, so only those rows are shuffled, regardless of duplicate count.
    """

    def take_lowest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = []
        for batch in batches:
            candidates = [
                _deduplicate_and_sort_by_id(pa.concat_batches([*candidates, batch]))[
                    :limit
                ]
            ]
        yield from candidates

    scores = with_score_columns(score_log).filter("usable").select("score_id", *columns)
    return (
        scores.mapInArrow(take_lowest_ids, scores.schema)
        .distinct()
        .orderBy("score_id")
        .limit(limit)
    )


def filter_last_epoch_rows(score_log: DataFrame) -> DataFrame:
    """Keep the log rows from each run's last epoch that has a usable score.

    Duplicates do not affect which epoch is last, so it is computed first and earlier epochs are never shuffled.
    """
    last_epochs = (
        with_score_columns(score_log)
        .filter("usable")
        .groupBy("run_id")
        .agg(F.max("epoch").alias("epoch"))
    )
    return join_lookup(
        score_log, last_epochs, ["run_id", "epoch"], "left_semi", salt_by="score_id"
    )


def compute_confusion_counts(score_log: DataFrame) -> DataFrame:
    """Return the count ``n`` of usable scores per run, epoch, label and prediction."""
    return (
        get_usable_scores(score_log, *CONFUSION_KEYS)
        .groupBy(*CONFUSION_KEYS)
        .agg(F.count("*").alias("n"))
    )


def filter_last_epoch_counts(confusion_counts: DataFrame) -> DataFrame:
    """Keep the confusion counts of each run's last epoch. Only counts, never raw scores, are partitioned by run."""
    epoch_rank = F.rank().over(Window.partitionBy("run_id").orderBy(F.desc("epoch")))
    return (
        confusion_counts.withColumn("_age", epoch_rank)
        .filter(F.col("_age") == 1)
        .drop("_age")
    )
