"""Predefined queries and their settings, run against a directory with the ``documents`` and ``labels`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.llm import (
    bpe,
    exact_dedup,
    language,
    licences,
    mixing,
    personal_data,
    quality,
    simhash,
    toxicity,
)
from pixelmill.llm.samples import held_out, labelled_sample
from pixelmill.operators.execution import repartition_if_needed
from pixelmill.sources.tables import read_table

# Maximum number of labelled documents used to fit a classifier.
MAX_EXAMPLES = 20_000
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)


def _read_repartitioned_documents(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return repartition_if_needed(_read_documents(spark, data_dir, *columns), "doc_id")


def sample_training_examples(
    spark: SparkSession, data_dir: str, label: str
) -> DataFrame:
    """Return a bounded sample of labelled texts, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return labelled_sample(
        _read_documents(spark, data_dir), labels, label, MAX_EXAMPLES
    )


def _prediction_columns(score_col: str, threshold: float) -> list[Column]:
    predicted = (F.col(score_col) >= threshold).cast("int")
    return [
        F.col("doc_id"),
        held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        predicted.alias("predicted"),
    ]


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most probable confirmed licence family, all confirmed families and finding counts."""
    documents = _read_documents(spark, data_dir)
    scanned = licences.scan_licences(documents, licences.fit_licence_model(documents))
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return scanned.select(
        "doc_id",
        "licence",
        F.array_max(confirmed)["probability"].alias("probability"),
        F.array_max(confirmed)["similarity"].alias("similarity"),
        F.array_join("licences", ",").alias("licences"),
        F.size(confirmed).cast("long").alias("n_confirmed"),
        (F.size("findings") - F.size(confirmed)).cast("long").alias("n_unconfirmed"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of personal data and revealing terms in each document, with a digest of its sanitised text."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    entity_spans = F.filter(
        "spans", lambda span: span["kind"] != personal_data.TERM_KIND
    )
    return personal_data.sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind.name) for kind in personal_data.ENTITY_KINDS],
        F.sha2(format_spans(entity_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(personal_data.TERM_KIND),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with source weights cycling through 3, 1, 2."""
    documents = _read_documents(spark, data_dir, "source")
    planned = mixing.plan_mix(
        documents,
        mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        BUDGET_RATIO,
        MAX_EPOCHS,
    )
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split, flagging uncertain predictions."""
    documents = _read_repartitioned_documents(spark, data_dir, "lang")
    model = language.fit_language_model(documents.filter(~held_out()))
    return language.identify_language(documents.drop("lang"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        (F.col("language") == language.UNDETERMINED).alias("rejected"),
        "cross_entropy",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    groups = simhash.find_near_duplicates(
        _read_repartitioned_documents(spark, data_dir),
        SHINGLE_WORDS,
        MAX_HAMMING_DISTANCE,
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        _read_repartitioned_documents(spark, data_dir),
        bpe.read_ranks(VOCABULARY_FILE),
        round_trip=True,
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the count and digest of ``token_ids``, and the digest of ``decoded``."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model fitted on the training split."""
    model = toxicity.fit_toxicity_model(
        sample_training_examples(spark, data_dir, "toxic")
    )
    scored = toxicity.score_toxicity(
        _read_repartitioned_documents(spark, data_dir), model
    )
    return scored.select(
        *_prediction_columns("toxicity", TOXICITY_THRESHOLD),
        "abusive_clauses",
        "abuse_weight",
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best AS (PARTITION BY content ORDER BY length DESC, doc_id)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, identify the one to keep from its group of exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir)).drop(
        "identity"
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good text, using a model fitted on the training split."""
    model = quality.fit_quality_model(
        sample_training_examples(spark, data_dir, "quality")
    )
    scored = quality.score_quality(
        _read_repartitioned_documents(spark, data_dir), model
    )
    return scored.select(
        *_prediction_columns("quality_score", QUALITY_THRESHOLD), "size_difference"
    )
