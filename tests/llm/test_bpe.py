import sys

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.llm import bpe, queries
from pixelmill.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    sha256,
)


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.Codec(ranks), reference_encoder(ranks)


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=st.text(st.characters(exclude_categories=["Cs"]))
    | st.text(" \n\t'stdlr1.-é\x1c ", max_size=60)
)
def test_encode_matches_tiktoken_for_any_text(encoders, text):
    codec, reference_encode = encoders
    assert codec.encode(text) == reference_encode(text)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_split_matches_tiktoken_for_newer_unicode_letters_and_digits(encoders):
    codec, reference_encode = encoders
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    text = " ".join(
        f"{character}'s" for character in alphanumerics if not character.isalnum()
    )
    assert codec.encode(text) == reference_encode(text)


@settings(max_examples=300, deadline=None, database=None)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    text=st.text("ab", min_size=10, max_size=80),
)
def test_cascading_merges_match_tiktoken_for_any_ranks(tokens, text):
    ranks = {bytes([value]): value for value in range(256)} | {
        token.encode(): 256 + i for i, token in enumerate(tokens)
    }
    assert bpe.Codec(ranks).encode(text) == reference_encoder(ranks)(text)


@pytest.mark.parametrize("unit", ["a", "-", " ", "ha", "0", "漢字", "\n "])
def test_encode_matches_tiktoken_for_long_repeated_input(encoders, unit):
    codec, reference_encode = encoders
    assert codec.encode(unit * 20_001) == reference_encode(unit * 20_001)


def test_merges_cascade_across_500k_bytes(encoders):
    codec, reference_encode = encoders
    first_id, repeated_id = reference_encode(" " + "a" * 1001)[:2]
    assert codec.encode(" " + "a" * 500_001)[:1000] == [first_id] + [repeated_id] * 999


def test_round_trip_query_matches_tiktoken(spark, sample, texts, encoders):
    encoded = {doc_id: encoders[1](text) for doc_id, text in texts.items()}
    expected = [
        (key, len(ids), sha256(",".join(map(str, ids))), sha256(texts[key]))
        for key, ids in encoded.items()
    ]
    assert sorted(
        map(tuple, queries.token_round_trip(spark, sample.path).collect())
    ) == sorted(expected)


def test_edge_case_texts_round_trip(spark, ranks):
    texts = [row[1] for row in EDGE_CASE_ROWS] + ["<|endoftext|>"]
    decoded_df = bpe.decode(bpe.encode(make_documents_df(spark, texts), ranks), ranks)
    assert collect_by_doc_id(decoded_df, "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_unknown_ids_decode_to_null(spark, ranks):
    df = create_small_dataframe(
        spark,
        list(enumerate([None, [], [-1], [None]])),
        "doc_id int, token_ids array<int>",
    )
    assert collect_by_doc_id(bpe.decode(df, ranks), "decoded") == [
        None,
        b"",
        None,
        None,
    ]
