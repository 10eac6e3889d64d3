import random

import pytest
from pyspark.sql import functions as F

from pixelmill.llm import winnowing
from pixelmill.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_doc_id, make_documents_df


def collect_fingerprints(spark, texts, **kwargs):
    fingerprints = collect_by_doc_id(
        winnowing.with_fingerprints(make_documents_df(spark, texts), **kwargs),
        "fingerprint",
    )
    return [[tuple(entry) for entry in fingerprint] for fingerprint in fingerprints]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 3)])
def test_fingerprints_match_brute_force(spark, texts, k, window):
    input_texts = [
        row[1] for row in EDGE_CASE_ROWS if "漢" not in (row[1] or "")
    ] + list(texts.values())[:30]
    input_texts += ["a", "A  b\nC", "a " * 40, "a b " * 20]
    expected = [brute_force.winnow(text or "", k, window) for text in input_texts]
    assert collect_fingerprints(spark, input_texts, k=k, window=window) == expected


def test_ties_select_rightmost_hash(spark):
    (fingerprint,) = collect_fingerprints(spark, ["a " * 10], k=2, window=4)
    assert [position for _, position in fingerprint] == [3, 4, 5, 6, 7, 8]


def test_detects_shared_passage_of_guaranteed_length_at_correct_offset(spark):
    rng = random.Random(0)

    def generate_words(count):
        return [str(rng.random()) for _ in range(count)]

    passages = [generate_words(12) for _ in range(40)]
    offsets = [rng.randrange(30) for _ in range(80)]
    texts = [
        " ".join(generate_words(offset) + passages[i // 2] + generate_words(20))
        for i, offset in enumerate(offsets)
    ]
    aligned_fingerprints = [
        {(hash_value, position - offset) for hash_value, position in fingerprint}
        for fingerprint, offset in zip(collect_fingerprints(spark, texts), offsets)
    ]
    assert all(
        left & right
        for left, right in zip(aligned_fingerprints[::2], aligned_fingerprints[1::2])
    )


def test_jaccard_similarity(spark):
    chinese_text = "".join(map(chr, range(0x4E00, 0x4EC8)))
    pairs = [
        (0, "", ""),
        (1, "", "a"),
        (2, "One two", "one\ttwo"),
        (3, chinese_text, "序" + chinese_text),
    ]
    left_fingerprint, right_fingerprint = (
        winnowing.fingerprint(F.col(name)) for name in "ab"
    )
    df = create_small_dataframe(spark, pairs, "doc_id int, a string, b string")
    df = df.withColumn(
        "near", winnowing.jaccard_similarity(left_fingerprint, right_fingerprint)
    )
    assert collect_by_doc_id(df, "near") == [1, 0, 1, pytest.approx(1, abs=0.05)]


def test_empty_input_returns_no_rows(spark):
    assert collect_fingerprints(spark, []) == []
