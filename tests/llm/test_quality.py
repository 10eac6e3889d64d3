import numpy as np
import pytest

from pixelmill.llm import quality, queries
from pixelmill.llm.calibration import Calibration, fit_calibration
from pixelmill.llm.samples import bounded_sample
from pixelmill.sources.tables import create_small_dataframe
from tests.llm.corpora import collect_by_doc_id, make_documents_df


def test_held_out_accuracy(spark, sample):
    true_labels = {row.doc_id: row.quality for row in sample.rows("labels")}
    rows = queries.quality_predictions(spark, sample.path).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    negative_scores, positive_scores = (
        np.array(
            [row.score for row in held_out_rows if true_labels[row.doc_id] == label]
        )
        for label in (0, 1)
    )
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.92
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.97


def test_start_and_end_of_long_text_are_weighted_equally(spark):
    prose, spam = (
        "the quick brown fox jumps over a lazy dog. ",
        "BUY!! NOW$$ CHEAP### PILLS%% CLICK&& HERE** ",
    )
    model = quality.QualityModel(prose.encode() * 2, spam.encode() * 2)
    texts = [
        prose * 4000,
        prose * 2000 + spam * 2000,
        spam * 2000 + prose * 2000,
        spam * 4000,
        None,
    ]
    prose_diff, prose_first_diff, prose_last_diff, spam_diff, null_diff = (
        collect_by_doc_id(
            quality.score_quality(make_documents_df(spark, texts), model),
            "size_difference",
        )
    )
    assert (
        prose_diff > prose_first_diff > spam_diff
        and prose_first_diff == pytest.approx(prose_last_diff, abs=0.02)
        and null_diff == 0
    )


def test_scores_default_to_half_without_training_data(spark):
    model = quality.fit_quality_model(
        create_small_dataframe(spark, [], "text string, label int")
    )
    assert collect_by_doc_id(
        quality.score_quality(make_documents_df(spark, ["any text", ""]), model),
        "quality_score",
    ) == [0.5, 0.5]


def test_calibration_recovers_coefficients_and_falls_back_for_single_class():
    rng = np.random.default_rng(0)
    true_calibration = Calibration((3.0, -0.5), 1.0)
    features = rng.normal(size=(50_000, 2))
    fitted = fit_calibration(
        features, rng.random(50_000) < true_calibration.probability(features), None
    )
    assert (*fitted.slopes, fitted.intercept) == pytest.approx((3, -0.5, 1), abs=0.1)
    assert (
        fit_calibration(features, np.ones(50_000), true_calibration) is true_calibration
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(5000, numPartitions=num_partitions), 100).collect()
        for num_partitions in (1, 7)
    )
    assert len(first) == 100 and first == second
