import math
import random

import pytest

from pixelmill.llm import personal_data, queries
from pixelmill.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df, sha256

# All names, addresses and numbers in this module are synthetic test data.
EDGE_CASE_TEXTS = [
    "a@b.co.d@e.fg+h@i.j_k@l.m a@b @c.d",
    "😀 é 1.2.3.4.5.6.7.8 256.1.1.1.1 0001.002.3.0000000000000000000004 "
    + "9" * 400
    + ".1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 0000000000 0, 000000000000",
    "+1 (555) 010-0000. +12345678 +4111111111119 +1.2.3.4.5.6.7.8.9 4111111111111111@example.com",
    "1" * 8000 + " x@" + "a." * 20_000 + "b",
    "",
]


@pytest.fixture
def no_terms(spark):
    return create_small_dataframe(spark, [], "term string, replacement string")


def test_entity_spans_match_reference_patterns(spark, no_terms):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("0000123..  -+@@aé(", k=120)) for _ in range(500)
    ]
    spans_per_doc = collect_by_doc_id(
        personal_data.sanitise(make_documents_df(spark, texts), no_terms), "spans"
    )
    assert [[span[:3] for span in spans] for spans in spans_per_doc] == [
        brute_force.find_pii_spans(text) for text in texts
    ]


def test_masks_entities_including_overlapping_spans(spark, no_terms):
    texts = [
        "😀 ann@example.com, at 10.0.0.1!",
        "call +4111111111119 now",
        "a" * 500_000 + " @",
        None,
    ]
    expected = ["😀 [EMAIL], at [IP]!", "call [PHONE][CARD] now", texts[2], ""]
    assert (
        collect_by_doc_id(
            personal_data.sanitise(make_documents_df(spark, texts), no_terms),
            "sanitised",
        )
        == expected
    )


@pytest.mark.parametrize("route", ["spark", "as_if_large"])
def test_revealing_terms_are_generalised_or_removed_in_all_documents(
    request, spark, route
):
    request.getfixturevalue(route)
    mentions = [
        f"{verb} Marwick Zubrin at mz@example.com"
        for verb in ("write", "reach", "find")
    ]
    df = make_documents_df(
        spark,
        [
            *mentions,
            "then MARWICK left",
            *["write reach find at the market then left"] * 96,
        ],
    )
    terms_df = personal_data.find_revealing_terms(df, threshold=0.9, min_support=3)
    assert sorted(map(tuple, terms_df.collect())) == [
        (
            "marwick",
            pytest.approx(math.log((3 / 4) / (3 / 100)) / math.log(100 / 3)),
            "mar*",
        ),
        ("zubrin", pytest.approx(1), ""),
    ]
    sanitised = collect_by_doc_id(personal_data.sanitise(df, terms_df), "sanitised")
    assert sanitised[2:5] == [
        "find mar*  at [EMAIL]",
        "then mar* left",
        "write reach find at the market then left",
    ]


@pytest.mark.parametrize("near, far", [(0, 1), (0, 3), (5, 5)])
def test_detects_revealing_name_fifty_words_from_email(spark, near, far):
    texts = [
        f"Zubrin {'and ' * gap}mz@example.com"
        for gap in [*range(near), *range(50, 50 + far)]
    ]
    df = make_documents_df(spark, [*texts, *["and zubat"] * 90])
    assert list(map(tuple, personal_data.find_revealing_terms(df).collect())) == [
        ("zubrin", pytest.approx(1), "zub*")
    ]


def test_name_inside_email_counts_as_cooccurrence(spark):
    df = make_documents_df(
        spark, ["Zubrin at zubrin@example.com", "at zubrin@example.com", *["at"] * 8]
    )
    assert list(map(tuple, personal_data.find_revealing_terms(df).collect())) == [
        ("zubrin", pytest.approx(1), "")
    ]


@pytest.mark.parametrize("route", ["spark", "as_if_large"])
def test_disclosure_scores_match_brute_force_document_cooccurrence(
    request, spark, route
):
    request.getfixturevalue(route)
    rng = random.Random(0)
    words = [f"w{n}" for n in range(900)]
    emails = [f"a{n}@example.com" for n in range(40)]

    def sample_zipf(items, count):
        return rng.choices(
            items, [1 / rank for rank in range(1, len(items) + 1)], k=count
        )

    documents = [
        sample_zipf(words, 30) + sample_zipf(emails, rng.choice([0, 0, 1, 4]))
        for _ in range(120)
    ]
    documents += documents[:20]
    inverted_index = {
        token: {doc_id for doc_id, tokens in enumerate(documents) if token in tokens}
        for token in words + emails
    }
    expected = {}
    for word in words:
        for email in emails:
            if shared_doc_ids := inverted_index[word] & inverted_index[email]:
                disclosure = 1 + math.log(
                    len(shared_doc_ids) / len(inverted_index[word])
                ) / math.log(len(documents) / len(inverted_index[email]))
                if disclosure >= 0.7:
                    expected[word] = max(disclosure, expected.get(word, 0))
    terms_df = personal_data.find_revealing_terms(
        make_documents_df(spark, [" ".join(tokens) for tokens in documents]),
        threshold=0.7,
    )
    assert {row.term: row.disclosure for row in terms_df.collect()} == pytest.approx(
        expected
    )


def test_sanitises_long_text_with_many_entities_and_revealing_terms(spark):
    df = make_documents_df(
        spark, [" ".join(f"name{n} at{n}@example.com" for n in range(5000)), "names"]
    )
    assert collect_by_doc_id(personal_data.sanitise(df), "sanitised") == [
        " ".join(["nam* [EMAIL]"] * 5000),
        "names",
    ]


def test_duplicate_documents_count_once_towards_min_support(spark):
    df = make_documents_df(spark, ["Zubrin 10.0.0.1"] * 3 + ["other"] * 5)
    assert personal_data.find_revealing_terms(df, min_support=2).collect() == []


def test_query_lists_and_counts_spans(spark, sample, texts):
    result = queries.personal_data_spans(spark, sample.path).collect()
    assert len(result) == len(texts) and any(row.n_term for row in result)
    for row in result:
        spans = brute_force.find_pii_spans(texts[row.doc_id])
        formatted_spans = [
            f"{entity_type}:{start}:{end}" for entity_type, start, end in spans
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == formatted_spans
        assert all(
            row[f"n_{entity_type}"] == [span[0] for span in spans].count(entity_type)
            for entity_type in ("email", "ip", "card", "phone")
        )
        assert (row.sanitised_sha256 == sha256(texts[row.doc_id])) == (not spans)
