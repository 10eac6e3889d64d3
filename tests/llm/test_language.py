import zlib
from collections import Counter

import numpy as np
import pytest

from pixelmill.llm import kneser_ney, language, queries
from pixelmill.llm.kneser_ney import CODE_POINTS
from pixelmill.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    table,
)

TRAINING_TEXT = "the cat sat on the mat and the rat sat on the cat"
TRIGRAM_COUNTS = Counter(
    TRAINING_TEXT[start : start + 3] for start in range(len(TRAINING_TEXT) - 2)
)
SEEN_AND_UNSEEN_TRIGRAMS = [*TRIGRAM_COUNTS, "tha", "xat", "xxt", "thx", "😀😀😀"]


def code_points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


@pytest.fixture(scope="module")
def parameters(spark):
    rows = [
        ("en", ngram.encode("utf-32-le"), count)
        for ngram, count in TRIGRAM_COUNTS.items()
    ]
    return kneser_ney.estimate_parameters(
        create_small_dataframe(spark, rows, "lang string, gram binary, count long"), 3
    )


@pytest.fixture(scope="module")
def chances(parameters):
    models, _ = kneser_ney.load(parameters, 3, max_held=1000)
    return lambda ngrams: 2 ** -models.surprisals(code_points(ngrams))[0]


@pytest.fixture(scope="module")
def without_spanish(spark, sample):
    return language.fit_language_model(
        spark.read.parquet(sample.file("documents")).filter("lang != 'es'")
    )


def test_probabilities_match_recursive_definition(chances):
    expected = [
        brute_force.kneser_ney(TRIGRAM_COUNTS, ngram)
        for ngram in SEEN_AND_UNSEEN_TRIGRAMS
    ]
    np.testing.assert_allclose(chances(SEEN_AND_UNSEEN_TRIGRAMS), expected, rtol=1e-5)


def test_partially_loaded_model_is_exact_for_covered_ngrams(parameters, chances):
    models, _ = kneser_ney.load(parameters, 3, max_held=50)
    covered = [
        ngram
        for ngram, is_covered in zip(
            SEEN_AND_UNSEEN_TRIGRAMS,
            models.serve(code_points(SEEN_AND_UNSEEN_TRIGRAMS)),
        )
        if is_covered
    ]
    assert (
        len(models.arrays[0].hashes) <= 50 and "at " in covered and "mat" not in covered
    )
    np.testing.assert_allclose(
        2 ** -models.surprisals(code_points(covered))[0], chances(covered)
    )


@pytest.mark.parametrize("context", ["th", "xt", "xx"])
def test_probabilities_sum_to_one(chances, context):
    *seen_probs, unseen_prob = chances(
        [context + char for char in [*set(TRAINING_TEXT), "?"]]
    )
    assert sum(seen_probs) + unseen_prob * (
        CODE_POINTS - len(seen_probs)
    ) == pytest.approx(1, abs=1e-5)


def test_held_out_accuracy(spark, sample):
    true_labels = {row.doc_id: row.lang for row in sample.rows("documents")}
    rows = queries.language_predictions(spark, sample.path).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id] and not row.rejected
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_rejects_unseen_language(spark, sample, without_spanish):
    rows = language.identify_language(
        spark.read.parquet(sample.file("documents")), without_spanish
    ).collect()
    assert np.mean([row.language == "und" for row in rows if row.lang == "es"]) >= 0.95
    assert (
        np.mean([row.language == row.lang for row in rows if row.lang != "es"]) >= 0.98
    )


def test_baseline_entropies_are_independent_of_calibration_sample(
    spark, sample, without_spanish
):
    documents_df = spark.read.parquet(sample.file("documents")).filter("lang != 'es'")
    baseline_entropies = language.fit_language_model(
        documents_df, max_calibration_texts=1
    ).confidence.usual_entropy
    assert np.isfinite(baseline_entropies).all()
    np.testing.assert_allclose(
        baseline_entropies, without_spanish.confidence.usual_entropy
    )


def test_penalises_gibberish_nearest_to_low_resource_language(spark, sample):
    # "xx" and "yy" are synthetic languages.
    low_resource_examples = [
        ("kuku lulu mumu", "xx"),
        ("lulu mumu kuku", "xx"),
        ("zizi vivi", "yy"),
    ]
    corpus_examples = [(row.text, row.lang) for row in sample.rows("documents")[:40]]
    model = language.fit_language_model(
        table(
            spark,
            [
                (0, text, lang, None)
                for text, lang in corpus_examples + low_resource_examples
            ],
        )
    )
    best_indices, features = model.confidence.measure(
        20 - np.eye(len(model.held.languages))
    )
    assert {"xx", "yy"} <= {model.held.languages[index] for index in best_indices} and (
        features[:, 0] > 5
    ).all()


def test_texts_without_letters_are_undetermined(spark, without_spanish):
    rows = language.identify_language(
        make_documents_df(spark, [None, "", "12 + 3 😀"]), without_spanish
    ).collect()
    assert {
        (row.nearest_language, row.confidence, row.cross_entropy) for row in rows
    } == {("und", 0, None)}


def test_entropies_are_independent_of_chunk_size(without_spanish, texts, monkeypatch):
    args = (
        without_spanish.held,
        list(texts.values())[:5],
        np.zeros((5, len(without_spanish.held.languages))),
    )
    expected = language._compute_entropies(*args)
    monkeypatch.setattr(language, "_PIECE_CHARACTERS", 97)
    np.testing.assert_allclose(language._compute_entropies(*args), expected)


def test_join_based_scoring_matches_in_memory_scoring(spark, sample, as_if_large):
    rows = [
        (row.doc_id, row.text, row.lang, None) for row in sample.rows("documents")[:80]
    ]
    train_df = table(spark, rows[:60])
    test_df = table(spark, rows[50:] + EDGE_CASE_ROWS)
    models = [
        language.fit_language_model(train_df, max_held_grams=limit)
        for limit in (10**6, 5000)
    ]
    assert [model.held.complete for model in models] == [True, False]
    in_memory_rows, joined_rows = (
        sorted(language.identify_language(test_df, model).collect(), key=str)
        for model in models
    )
    assert [row[:-2] for row in joined_rows] == [row[:-2] for row in in_memory_rows]
    np.testing.assert_allclose(
        *[
            np.array([row[-2:] for row in result], float)
            for result in (joined_rows, in_memory_rows)
        ],
        atol=1e-6
    )


def test_single_word_occurrence_in_large_corpus_determines_language(spark):
    train_df = table(
        spark, [(0, "ab " * 10**6, "aa", None), (1, "ab " * 10**6 + "quux", "zz", None)]
    )
    predictions_df = language.identify_language(
        make_documents_df(spark, ["quux"]), language.fit_language_model(train_df)
    )
    assert collect_by_doc_id(predictions_df, "nearest_language") == ["zz"]


def test_ties_break_alphabetically_and_training_ignores_unlabelled_rows(spark):
    df = table(
        spark,
        [
            (0, "same words", "zz", None),
            (1, "same words", "aa", None),
            (2, "other", None, None),
        ],
    )
    predictions_df = language.identify_language(df, language.fit_language_model(df))
    assert collect_by_doc_id(predictions_df, "nearest_language") == ["aa"] * 3
