"""Licence detection with a trained paragraph classifier. Scanning uses only Spark SQL functions.

A multinomial logistic regression over the word unigrams and bigrams of known notices assigns each paragraph a
licence family or ``unknown``. Families are trained on augmented copies of the notices, and ``unknown`` on
paragraphs sampled from the corpus. The odds against ``unknown`` are calibrated on held-out examples. A predicted
family is confirmed if the paragraph is also similar to one of that family's notices. Notices are often
line-wrapped, so each block (the lines between two blank lines) is classified both as a whole and line by line.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.calibration import Calibration, fit_calibration
from pixelmill.llm.columns import (
    bind,
    nested_literal,
    index_range,
    prefix_scan,
    text_or_empty,
    unpack_row,
)
from pixelmill.llm.licence_notices import HARD_NEGATIVES, NOTICES
from pixelmill.llm.samples import bounded_sample
from pixelmill.operators.execution import with_column_evaluated_once
from pixelmill.sources.storage import materialize, materialize_with_metrics

UNKNOWN = "unknown"
PARAGRAPH_BREAK_PATTERN = r"[\r\n]+"
# Matches a whole paragraph break whose first line ending is followed by a blank line.
BLOCK_BREAK_PATTERN = r"(?<![\r\n])(?=(?>\r\n|\r|\n)\h*+[\r\n])[\r\n]++"

Notices = Mapping[str, Sequence[str]]

_AUGMENTED_COPIES = 60
_CORRUPTION_RATE = 0.08
_FRAGMENT_WORDS = 12
_FRAGMENT_BIGRAMS = 8
_UNCALIBRATED = Calibration((1.0,), 0.0)


@dataclass(frozen=True)
class LicenceModel:
    """Linear model of each family's log odds against ``unknown``: a bias and a weight per n-gram hash in ``grams``."""

    notices: Notices
    grams: list[int]
    weights: list[list[float]]
    biases: list[float]
    calibration: Calibration = _UNCALIBRATED

    def log_odds(self, known_ngrams: Column) -> Column:
        """Return each family's log odds. ``grams`` is sorted by descending frequency, so most lookups exit early."""
        ngrams = nested_literal(self.grams, "array<long>")
        weights = nested_literal(self.weights, "array<array<double>>")

        def add_weights(totals: Column, ngram: Column) -> Column:
            ngram_weights = F.get(
                weights, F.array_position(ngrams, ngram).cast("int") - 1
            )
            return F.zip_with(totals, ngram_weights, lambda acc, weight: acc + weight)

        return F.aggregate(
            known_ngrams, nested_literal(self.biases, "array<double>"), add_weights
        )


def _hash_words(paragraph: Column) -> Column:
    words = F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash_bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda left, right: F.xxhash64(left, right),
    )


def _extract_ngrams(words: Column) -> Column:
    return F.concat(words, _hash_bigrams(words))


def _extract_known_ngrams(words: Column, vocabulary: Sequence[int]) -> Column:
    return F.array_distinct(
        F.filter(_extract_ngrams(words), lambda ngram: ngram.isin(list(vocabulary)))
    )


def _best_notice_match(words: Column, notices: Column) -> Column:
    """Find the notice with the highest fraction of its bigrams in a paragraph.

    Fragments are normalised by their own length. Returns a struct of that fraction (``similarity``), the bigrams
    ``shared`` with the best notice, and the bigrams ``covered`` by any notice.
    """

    def score_notice(paragraph_bigrams: Column, notice: Column) -> Column:
        expected_count = F.least(
            F.size(notice),
            F.greatest(F.size(paragraph_bigrams), F.lit(_FRAGMENT_BIGRAMS)),
        )
        return bind(
            F.array_intersect(notice, paragraph_bigrams),
            lambda shared: F.struct(
                F.coalesce(
                    F.try_divide(F.size(shared), expected_count), F.lit(0.0)
                ).alias("similarity"),
                shared.alias("shared"),
            ),
        )

    notice_bigrams = F.transform(
        notices,
        lambda notice: F.array_distinct(bind(_hash_words(notice), _hash_bigrams)),
    )
    bigrams = F.array_distinct(_hash_bigrams(words))
    matches = bind(
        bigrams,
        lambda hashes: F.transform(
            notice_bigrams, lambda notice: score_notice(hashes, notice)
        ),
    )
    return bind(
        matches,
        lambda scored: F.array_max(scored).withField(
            "covered", F.flatten(scored["shared"])
        ),
    )


def _sample_background_paragraphs(
    documents: DataFrame, notices: Notices, limit: int
) -> tuple[DataFrame, int]:
    """Return a numbered sample of paragraphs that match no notice, along with its row count."""
    texts = bounded_sample(documents.select(text_or_empty().alias("text")), limit)
    paragraphs = F.split("text", PARAGRAPH_BREAK_PATTERN)
    paragraph = F.get(paragraphs, F.pmod(F.hash("text"), F.size(paragraphs)))
    all_notices = nested_literal(
        [notice for family in notices.values() for notice in family], "array<string>"
    )
    similarity = _best_notice_match(F.col("words"), all_notices)["similarity"]
    negatives = with_column_evaluated_once(
        texts, "words", _hash_words(paragraph)
    ).filter(similarity < 0.5)
    return materialize_with_metrics(
        negatives.select("words", F.monotonically_increasing_id().alias("number")),
        n=F.count("*"),
    )


def _augment_sentences(
    sentences: DataFrame, background: DataFrame, background_count: int
) -> DataFrame:
    """Generate copies of each sentence with realistic noise: line-break truncation, typos or surrounding text."""

    def hash_uniform(salt: str, *extra_columns: Column) -> Column:
        return (
            F.pmod(
                F.xxhash64("sentence", "copy", F.lit(salt), *extra_columns),
                F.lit(2**20),
            )
            / 2**20
        )

    words = F.col("words")
    num_offsets = F.greatest(F.size(words) - _FRAGMENT_WORDS + 1, F.lit(1))
    fragment = F.slice(
        words, (hash_uniform("start") * num_offsets).cast("int") + 1, _FRAGMENT_WORDS
    )
    corrupted = F.transform(
        F.when(hash_uniform("cut") < 0.5, fragment).otherwise(words),
        lambda word, i: F.when(
            hash_uniform("typo", i) < _CORRUPTION_RATE, F.xxhash64(word)
        ).otherwise(word),
    )
    background_id = F.when(
        hash_uniform("embed") < 0.5, F.floor(hash_uniform("setting") * background_count)
    )
    copies = sentences.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(_AUGMENTED_COPIES - 1)))
    )
    copies = copies.select(
        "label", "copy", corrupted.alias("own"), background_id.alias("number")
    )
    return copies.join(F.broadcast(background), "number", "left").select(
        "label",
        F.col("copy").alias("number"),
        F.coalesce(F.concat("words", "own"), "own").alias("words"),
    )


def fit_licence_model(
    documents: DataFrame, notices: Notices = NOTICES, max_background: int = 3000
) -> LicenceModel:
    """Train on the notices, using one paragraph from each of up to ``max_background`` documents as ``unknown``.

    Model size depends only on the notices. With no documents, ``unknown`` is trained on the hard negatives alone.
    """
    classes = [HARD_NEGATIVES, *notices.values()]
    records = [
        {"label": label, "sentence": sentence}
        for label, texts in enumerate(classes)
        for sentence in texts
    ]
    sentences = documents.sparkSession.range(1, numPartitions=1)
    sentences = sentences.select(
        F.inline(nested_literal(records, "array<struct<label:int,sentence:string>>"))
    )
    sentences = sentences.withColumn("words", _hash_words(F.col("sentence")))
    ngrams = [
        ngram
        for (ngram,) in sentences.select(F.explode(_extract_ngrams(F.col("words"))))
        .distinct()
        .collect()
    ]

    background, metrics = _sample_background_paragraphs(
        documents, notices, max_background
    )
    examples = _augment_sentences(sentences, background, metrics["n"]).unionByName(
        background.withColumn("label", F.lit(0))
    )
    examples = materialize(
        examples.select(
            "label",
            "number",
            _extract_known_ngrams(F.col("words"), ngrams).alias("grams"),
        )
    )
    ngram_counts = dict(
        examples.filter("label = 0")
        .select(F.explode("grams"))
        .groupBy("col")
        .count()
        .collect()
    )
    ngrams.sort(key=lambda ngram: (-ngram_counts.get(ngram, 0), ngram))

    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(ngram) for ngram in ngrams], "grams", "features", binary=True
    )
    training = examples.filter("number % 5 > 0").withColumn(
        "grams", F.col("grams").cast("array<string>")
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = estimator.fit(vectorizer.transform(training.coalesce(1)))
    weights = lr_model.coefficientMatrix.toArray()
    biases = lr_model.interceptVector.toArray()
    model = LicenceModel(
        notices,
        ngrams,
        (weights[1:] - weights[0]).T.round(4).tolist(),
        list(biases[1:] - biases[0]),
    )

    held_out = examples.filter("number % 5 = 0").select(
        F.array_max(model.log_odds(F.col("grams"))), "label"
    )
    log_odds, labels = np.array(sorted(held_out.collect())).T
    return replace(
        model, calibration=fit_calibration(log_odds, labels > 0, _UNCALIBRATED)
    )


def _find_candidate_families(
    words: Column, model: LicenceModel, min_similarity: float
) -> Column:
    """Return the families more probable than ``unknown`` for these words, each with its best notice match."""
    families = nested_literal(list(model.notices), "array<string>")
    notices = nested_literal(list(model.notices.values()), "array<array<string>>")

    def calibrate(log_odds: Column) -> Column:
        return 0.5 + 0.5 * F.tanh(
            (log_odds * model.calibration.slopes[0] + model.calibration.intercept) / 2
        )

    def build_candidate(log_odds: Column, family_index: Column) -> Column:
        softmax_denominator = F.aggregate(
            log_odds, F.lit(0.0), lambda acc, x: acc + F.exp(x - log_odds[family_index])
        )
        return bind(
            _best_notice_match(words, F.get(notices, family_index)),
            lambda match: F.struct(
                (match["similarity"] >= min_similarity).alias("confirmed"),
                (calibrate(log_odds[family_index]) / softmax_denominator).alias(
                    "probability"
                ),
                F.get(families, family_index).alias("family"),
                *[
                    match[name].alias(name)
                    for name in ("similarity", "shared", "covered")
                ],
                (
                    F.array_position(log_odds, F.array_max(log_odds))
                    == family_index + 1
                ).alias("likeliest"),
            ),
        )

    def select_candidates(log_odds: Column) -> Column:
        family_indices = F.filter(
            index_range(F.size(log_odds)), lambda i: calibrate(log_odds[i]) >= 0.5
        )
        return F.transform(family_indices, lambda i: build_candidate(log_odds, i))

    return bind(
        model.log_odds(_extract_known_ngrams(words, model.grams)), select_candidates
    )


def _has_distinct_evidence(candidate: Column, alternatives: Column) -> Column:
    """Check that a candidate is confirmed and not fully explained by the bigrams of better-matching families.

    Related notices differ by only a word or two, so a match for one is also similar to the others.
    """

    def rank_key(match: Column) -> Column:
        return F.array(
            match["similarity"], F.size(match["shared"]), match["probability"]
        )

    better = F.filter(
        alternatives,
        lambda x: x["confirmed"]
        & (x["family"] != candidate["family"])
        & (rank_key(x) > rank_key(candidate)),
    )
    exclusive_bigrams = F.array_except(
        candidate["shared"], F.flatten(better["covered"])
    )
    return candidate["confirmed"] & (
        (F.size(better) == 0) | (F.size(exclusive_bigrams) > 0)
    )


def _scan_block(
    lines: Column, offset: Column, model: LicenceModel, min_similarity: float
) -> Column:
    """Return per-line findings, numbered from ``offset``, plus families confirmed only by the block as a whole."""

    def get_line_findings(
        candidates: Column, line_index: Column, block_candidates: Column
    ) -> Column:
        def should_report(match: Column) -> Column:
            return _has_distinct_evidence(
                match, F.concat(candidates, block_candidates)
            ) | (match["likeliest"] & ~match["confirmed"])

        return F.transform(
            F.filter(candidates, should_report),
            lambda x: x.withField("paragraph", offset + line_index),
        )

    def assign_paragraph(match: Column) -> Column:
        overlaps = F.transform(
            lines,
            lambda words: F.size(
                F.array_intersect(match["shared"], _hash_bigrams(words))
            ),
        )
        return match.withField(
            "paragraph",
            offset + F.array_position(overlaps, F.array_max(overlaps)).cast("int") - 1,
        )

    def add_multiline_findings(
        line_findings: Column, block_candidates: Column
    ) -> Column:
        def is_new(match: Column) -> Column:
            already_confirmed = F.exists(
                line_findings,
                lambda x: x["confirmed"] & (x["family"] == match["family"]),
            )
            alternatives = F.concat(
                block_candidates,
                F.transform(line_findings, lambda x: x.dropFields("paragraph")),
            )
            return ~already_confirmed & _has_distinct_evidence(match, alternatives)

        return F.concat(
            line_findings,
            F.transform(F.filter(block_candidates, is_new), assign_paragraph),
        )

    def get_block_findings(block_candidates: Column) -> Column:
        line_candidates = F.transform(
            lines, lambda words: _find_candidate_families(words, model, min_similarity)
        )
        line_findings = F.flatten(
            F.transform(
                line_candidates, lambda x, i: get_line_findings(x, i, block_candidates)
            )
        )
        return bind(
            line_findings,
            lambda findings: add_multiline_findings(findings, block_candidates),
        )

    multiline_candidates = bind(
        F.flatten(lines),
        lambda words: _find_candidate_families(words, model, min_similarity),
    )
    return bind(
        F.when(F.size(lines) > 1, multiline_candidates).otherwise(F.array()),
        get_block_findings,
    )


def _scan_text(text: Column, model: LicenceModel, min_similarity: float) -> Column:
    """Return the findings from all blocks in a text, sorted by paragraph and then family."""

    def tokenise_lines(block: Column) -> Column:
        return F.transform(F.split(block, PARAGRAPH_BREAK_PATTERN), _hash_words)

    def scan_blocks(blocks: Column) -> Column:
        ends = prefix_scan(
            F.transform(blocks, lambda lines: F.size(lines)), lambda acc, x: acc + x
        )
        return F.zip_with(
            blocks,
            ends,
            lambda lines, end: _scan_block(
                lines, end - F.size(lines), model, min_similarity
            ),
        )

    def select_fields(structs: Column, *names: str) -> Column:
        return F.transform(
            structs,
            lambda struct: F.struct(*[struct[name].alias(name) for name in names]),
        )

    findings = F.flatten(
        bind(
            F.transform(F.split(text, BLOCK_BREAK_PATTERN), tokenise_lines), scan_blocks
        )
    )
    findings = F.sort_array(
        select_fields(
            findings, "paragraph", "family", "confirmed", "probability", "similarity"
        )
    )
    return select_fields(
        findings, "confirmed", "probability", "family", "similarity", "paragraph"
    )


def scan_licences(
    documents: DataFrame, model: LicenceModel, min_similarity: float = 0.7
) -> DataFrame:
    """Classify every paragraph (the text between line breaks) of each document, without a shuffle.

    A paragraph may confirm several families. A family confirmed only by a whole block (the lines between two blank
    lines) is reported at the line that overlaps its notice the most.

    Adds ``findings``, an array of (confirmed, probability, family, similarity, paragraph) in text order;
    ``licences``, the sorted confirmed families; and ``licence``, the most probable of them (ties go to the last by
    name) or ``unknown``. Existing columns with those names are overwritten and all others are preserved. Null or
    empty text has no findings. Rows are processed independently, so duplicates are kept and empty input returns
    an empty DataFrame.
    """
    rows = documents.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    rows = with_column_evaluated_once(
        rows, "findings", _scan_text(F.col("text"), model, min_similarity)
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    new_columns = {
        "licence": F.coalesce(F.array_max(confirmed)["family"], F.lit(UNKNOWN)),
        "licences": F.sort_array(F.array_distinct(confirmed["family"])),
        "findings": F.col("findings"),
    }
    return unpack_row(rows, new_columns)
