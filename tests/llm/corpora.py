"""Small document tables for testing. All texts, addresses and numbers in these tests are synthetic."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixelmill.sources.tables import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"
LONG_TEXT = " ".join(f"word{i * i % 9973}" for i in range(150_000))

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n", "en", "web"),
    (4, "the same row twice", "en", "books"),
    (4, "the same row twice", "en", "books"),
    (5, "the same  row twice", None, "web"),
    (6, "one id for a first text", "en", None),
    (6, "and for a second, different one", "en", "web"),
    (None, "a row without an id", "en", "books"),
    (None, "noch eine Zeile ohne Nummer", "de", None),
    (-(2**63), "größer 😀 漢字 \0 é", "de", "web"),
    (2**63 - 1, LONG_TEXT, "en", "web"),
]


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMA).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
