"""Language identification with Kneser-Ney character models.

Spark counts the character n-grams of all labelled texts, and one model per language is estimated from the counts.
Each text is assigned the language with the lowest cross-entropy per character. Confidence is a logistic function of
two features: the excess over that language's median entropy, and the margin over the second-best language. It is
fitted on holdout texts, each also scored with its true language excluded to simulate an unknown language.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.llm import kneser_ney
from pixelmill.llm.batches import slice_by_cost, iter_text_chunks
from pixelmill.llm.calibration import Calibration, fit_calibration
from pixelmill.llm.columns import nested_literal, text_or_empty, unpack_row
from pixelmill.llm.kneser_ney import CharacterModels, hash_ngrams, pack_ngrams
from pixelmill.llm.samples import bounded_sample
from pixelmill.operators.joins import join_lookup
from pixelmill.session import parallelism
from pixelmill.sources.storage import materialize

UNDETERMINED = "und"
# Maximum number of n-grams sent to each executor, at 20 bytes each.
MAX_IN_MEMORY_NGRAMS = 3_000_000

_PIECE_CHARACTERS = 2**20
_MAX_BUFFERED_COUNTS = 2**20
_CALIBRATION_FOLDS = 10
# The median aggregate stores a count per distinct value, so rounding bounds its memory for any number of texts.
_ENTROPY_DECIMALS = 4
# Margin over the second-best language, in bits per character, at which a prediction is considered unambiguous.
_CONFIDENT_MARGIN = 2.0
_DEFAULT_CALIBRATION = Calibration((-1.0, 2.0), 1.0)
# Digits, punctuation and layout carry no language signal, so ASCII non-letters are replaced with spaces.
_NON_LETTERS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def _iter_ngram_batches(
    texts: list[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Extract the n-gram ending at each character of the texts' lowercased words, in batches of about a million.

    Yields (distinct n-grams, n-gram index per character, text index per character). Texts are left-padded with
    spaces, and long texts are split into segments that overlap by the context length.
    """
    segments, text_ids = [], []
    for text_id, text in enumerate(texts):
        padded = (
            " " * (order - 1)
            + b" ".join(
                text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
            ).decode()
            + " "
        )
        for start in range(0, len(padded) - order + 1, _PIECE_CHARACTERS):
            segments.append(padded[start : start + _PIECE_CHARACTERS + order - 1])
            text_ids.append(text_id)
    lengths = np.array([len(segment) for segment in segments], np.int64)
    for batch_slice in slice_by_cost(lengths, _PIECE_CHARACTERS):
        windows = sliding_window_view(
            np.frombuffer("".join(segments[batch_slice]).encode("utf-32-le"), "<u4"),
            order,
        )
        counts = lengths[batch_slice] - order + 1
        starts = np.arange(counts.sum()) + np.repeat(
            np.arange(len(counts)) * (order - 1), counts
        )
        ngram_ids, distinct_hashes = pd.factorize(
            hash_ngrams(windows)[starts], size_hint=2**16
        )
        distinct_starts = np.empty(len(distinct_hashes), np.int64)
        distinct_starts[ngram_ids] = starts
        yield windows[distinct_starts], ngram_ids, np.repeat(
            text_ids[batch_slice], counts
        )


def _compute_entropies(
    models: CharacterModels, texts: list[str], rare_bits: np.ndarray
) -> np.ndarray:
    """Compute bits per character by text and language. ``rare_bits`` is the total for n-grams not in memory."""
    bits = rare_bits.copy()
    lengths = np.zeros(len(texts))
    for ngrams, ngram_ids, text_ids in _iter_ngram_batches(texts, models.order):
        lengths += np.bincount(text_ids, minlength=len(texts))
        starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        for lang_index, surprisals in enumerate(
            models.surprisals(ngrams) * models.serve(ngrams)
        ):
            bits[text_ids[starts], lang_index] += np.add.reduceat(
                surprisals[ngram_ids], starts
            )
    return bits / lengths[:, None]


@dataclass(frozen=True)
class ConfidenceModel:
    """Baseline entropy per language, and a calibration curve for the probability that a prediction is correct."""

    usual_entropy: np.ndarray
    calibration: Calibration = _DEFAULT_CALIBRATION

    def measure(self, entropies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's best language index and its features: excess entropy and margin over the second best."""
        best = entropies.argmin(axis=1)
        ranked = np.sort(
            np.column_stack([entropies, np.full(len(best), np.inf)]), axis=1
        )
        excess = np.fmax(ranked[:, 0] - self.usual_entropy[best], 0)
        return best, np.column_stack(
            [excess, np.minimum(ranked[:, 1] - ranked[:, 0], _CONFIDENT_MARGIN)]
        )


@dataclass(frozen=True)
class LanguageModel:
    """One character model per language, sorted by name. ``table`` has all parameters if they do not fit in ``held``."""

    held: CharacterModels
    table: DataFrame | None
    confidence: ConfidenceModel


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return (lang, gram, count, reserved): each n-gram's total count and its count in the calibration holdout."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["lang", "reserved", "gram"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        groups = (
            batch.select(["lang", "reserved"])
            .to_pandas()
            .groupby(["lang", "reserved"])
            .indices
        )
        for (lang, is_holdout), row_indices in groups.items():
            for texts in iter_text_chunks(batch["text"].take(row_indices)):
                for ngrams, ngram_ids, _ in _iter_ngram_batches(texts, order):
                    keys = {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "reserved": pa.repeat(bool(is_holdout), len(ngrams)),
                    }
                    yield pa.table(
                        keys
                        | {"gram": pack_ngrams(ngrams), "count": np.bincount(ngram_ids)}
                    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for table in count_batch(batch):
                buffer.append(table)
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    yield from merge_counts(buffer).to_batches()
                    buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    counts = examples.mapInArrow(
        count_partition, "lang string, reserved boolean, gram binary, count long"
    )
    holdout_count = F.sum(F.when(F.col("reserved"), F.col("count")).otherwise(0))
    return counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), holdout_count.alias("reserved")
    )


def _extract_rare_ngrams(texts: DataFrame, models: CharacterModels) -> DataFrame:
    """Count each distinct text's n-grams that the in-memory models cannot score, as (digest, gram, times)."""

    def count_chunk(chunk: list[str]) -> pa.Table:
        tables = []
        for ngrams, ngram_ids, text_ids in _iter_ngram_batches(chunk, models.order):
            is_rare = ~models.serve(ngrams)[ngram_ids]
            tables.append(
                pa.table(
                    {
                        "text": text_ids[is_rare],
                        "gram": pack_ngrams(ngrams[ngram_ids[is_rare]]),
                    }
                )
            )
        return (
            pa.concat_tables(tables)
            .group_by(["text", "gram"], use_threads=False)
            .aggregate([([], "count_all")])
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["digest"]
            for chunk in iter_text_chunks(batch["text"]):
                counts = count_chunk(chunk)
                columns = {
                    "digest": digests.take(counts["text"]),
                    "gram": counts["gram"],
                    "times": counts["count_all"],
                }
                yield from pa.table(columns).to_batches()
                digests = digests[len(chunk) :]

    return (
        texts.select("digest", "text")
        .mapInArrow(count_partition, "digest binary, gram binary, times long")
        .distinct()
    )


def _with_rare_ngram_bits(
    df: DataFrame, model: LanguageModel, salt_by: str
) -> DataFrame:
    """Add ``rare_bits``: the total surprisal per language of the n-grams in ``text`` that are not in memory."""
    models = model.held
    lang_indices = range(len(model.held.languages))
    zeros = F.array_repeat(F.lit(0.0), len(lang_indices))
    if model.table is None:
        return df.withColumn("rare_bits", zeros)
    df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rare_ngrams = materialize(_extract_rare_ngrams(df, models))
    surprisals = kneser_ney.compute_surprisals_by_join(
        rare_ngrams.select("gram").distinct(),
        model.table,
        models.order,
        models.languages,
    )
    totals = F.array(
        *[F.sum(F.col("times") * F.col("bits")[i]) for i in lang_indices]
    ).alias("rare_bits")
    bits_by_text = (
        join_lookup(rare_ngrams, surprisals, ["gram"], salt_by="digest")
        .groupBy("digest")
        .agg(totals)
    )
    df = join_lookup(df, bits_by_text, ["digest"], "left", salt_by)
    return df.withColumn("rare_bits", F.coalesce("rare_bits", zeros))


def _map_entropies(
    models: CharacterModels,
    func: Callable[[list[str], np.ndarray], pa.Array],
    schema: str,
) -> Column:
    """Apply ``func`` to texts and their entropies in an Arrow UDF. Expects rows from :func:`_with_rare_ngram_bits`."""

    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, rare_bits in batches:
            remaining_bits = (
                rare_bits.flatten()
                .to_numpy()
                .reshape(len(batch), len(models.languages))
            )
            for texts in iter_text_chunks(batch):
                chunk_bits, remaining_bits = np.split(remaining_bits, [len(texts)])
                yield func(texts, _compute_entropies(models, texts, chunk_bits))

    return F.arrow_udf(apply, schema)("text", "rare_bits")


def _build_language_model(
    counts: DataFrame, order: int, max_held_grams: int
) -> LanguageModel:
    models, table = kneser_ney.load(
        kneser_ney.estimate_parameters(counts.where("count > 0"), order),
        order,
        max_held_grams,
    )
    return LanguageModel(
        models, table, ConfidenceModel(np.full(len(models.languages), np.nan))
    )


def _is_calibration_holdout(examples: DataFrame) -> Column:
    """Flag the holdout texts: one hash-based fold, or a single text for a language that the fold does not split."""
    digest = F.xxhash64("text")
    in_fold = F.pmod(digest, F.lit(_CALIBRATION_FOLDS)) == 0
    needs_fallback = (F.min(in_fold) == F.max(in_fold)) & (
        F.min(digest) < F.max(digest)
    )
    fallbacks = dict(
        examples.groupBy("lang")
        .agg(F.when(needs_fallback, F.min(digest)).alias("digest"))
        .dropna()
        .collect()
    )
    return F.coalesce(
        digest
        == F.try_element_at(
            nested_literal(fallbacks, "map<string,long>"), F.col("lang")
        ),
        in_fold,
    )


def _score_texts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (lang, entropies): each text's label and its cross-entropy under every language in the model."""

    def to_list_array(_: list[str], entropies: np.ndarray) -> pa.Array:
        return pa.array(entropies.tolist(), pa.list_(pa.float64()))

    df = _with_rare_ngram_bits(texts, model, salt_by="lang")
    return df.select(
        "lang",
        _map_entropies(model.held, to_list_array, "array<double>").alias("entropies"),
    )


def _compute_median_entropies(
    eval_model: LanguageModel, reserved: DataFrame
) -> dict[str, float]:
    """Compute each language's median entropy over all its holdout texts."""
    lang_index = (
        F.array_position(
            nested_literal(eval_model.held.languages, "array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    label_entropy = F.round(F.get("entropies", lang_index), _ENTROPY_DECIMALS)
    return dict(
        _score_texts(reserved, eval_model)
        .groupBy("lang")
        .agg(F.median(label_entropy))
        .collect()
    )


def _fit_confidence(
    languages: list[str], eval_model: LanguageModel, reserved: DataFrame, max_texts: int
) -> ConfidenceModel:
    """Fit the confidence model on holdout texts that ``eval_model`` was not trained on.

    Baseline entropies use all holdout texts, while the calibration curve is fitted on a sample.
    """
    medians = _compute_median_entropies(eval_model, reserved)
    eval_languages = eval_model.held.languages
    max_median = max(medians.values(), default=np.nan)
    eval_confidence, confidence = (
        ConfidenceModel(np.array([medians.get(lang, max_median) for lang in langs]))
        for langs in (eval_languages, languages)
    )
    if not medians or len(eval_languages) < 2:
        return confidence
    sample = bounded_sample(reserved, max_texts).repartition(
        parallelism(reserved.sparkSession)
    )
    scored = sorted(_score_texts(sample, eval_model).collect())
    if not scored:
        return confidence
    labels = np.array([eval_languages.index(lang) for lang, _ in scored])
    entropies = np.array([text_entropies for _, text_entropies in scored])
    predicted, known_features = eval_confidence.measure(entropies)
    entropies[np.arange(len(labels)), labels] = np.inf
    _, unknown_features = eval_confidence.measure(entropies)
    is_correct = np.concatenate([predicted == labels, np.zeros(len(labels), bool)])
    return replace(
        confidence,
        calibration=fit_calibration(
            np.vstack([known_features, unknown_features]),
            is_correct,
            _DEFAULT_CALIBRATION,
        ),
    )


def fit_language_model(
    examples: DataFrame,
    order: int = 4,
    max_calibration_texts: int = 4000,
    max_held_grams: int = MAX_IN_MEMORY_NGRAMS,
) -> LanguageModel:
    """Train on all n-grams of the ``text`` and ``lang`` rows, ignoring rows with a null or with no letters.

    ``max_held_grams`` limits the n-grams each task keeps in memory and does not affect scores. A language's baseline
    entropy is computed from all its holdout texts. A language with a single text has no holdout and falls back to
    the highest baseline of the other languages. ``max_calibration_texts`` limits only the sample used to fit the
    calibration curve; if there are too few texts, a default curve is used.
    """
    examples = examples.select(
        text_or_empty().alias("text"), F.col("lang").cast("string")
    )
    examples = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    is_holdout = _is_calibration_holdout(examples)
    counts = materialize(
        _count_ngrams(examples.withColumn("reserved", is_holdout), order)
    )
    model = _build_language_model(counts, order, max_held_grams)
    eval_model = _build_language_model(
        counts.withColumn("count", F.col("count") - F.col("reserved")),
        order,
        max_held_grams,
    )
    holdout = materialize(
        examples.where(
            is_holdout & F.col("lang").isin(eval_model.held.languages)
        ).distinct()
    )
    return replace(
        model,
        confidence=_fit_confidence(
            model.held.languages, eval_model, holdout, max_calibration_texts
        ),
    )


def _predict_language(
    models: CharacterModels, confidence_model: ConfidenceModel, min_confidence: float
) -> Column:
    def predict(texts: list[str], entropies: np.ndarray) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        entropy = np.full(len(texts), np.nan)
        confidence = np.zeros(len(texts))
        valid_rows = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
        if valid_rows and models.languages:
            best, features = confidence_model.measure(entropies[valid_rows])
            labels[valid_rows], entropy[valid_rows] = (
                np.array(models.languages, object)[best],
                entropies[valid_rows, best],
            )
            confidence[valid_rows] = confidence_model.calibration.probability(features)
        fields = {
            "language": pa.array(
                np.where(confidence >= min_confidence, labels, UNDETERMINED),
                pa.string(),
            ),
            "nearest_language": pa.array(labels, pa.string()),
            "confidence": pa.array(confidence),
            "cross_entropy": pa.array(entropy, from_pandas=True),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "language string, nearest_language string, confidence double, cross_entropy double"
    return _map_entropies(models, predict, schema)


def identify_language(
    documents: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Score each full text against every language. No shuffle is needed if the whole model is in memory.

    Adds ``nearest_language`` (ties go to the first by name), its ``cross_entropy`` in bits per character, the
    ``confidence`` that it is correct, and ``language``, which is ``und`` below ``min_confidence``. Existing columns
    with these names are replaced and others are preserved. A text gets ``und``, confidence 0 and null entropy if it
    is null or has no letters, or if the model has no languages. Rows are scored independently, so duplicates are
    preserved and empty input produces empty output.
    """
    df = documents.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    df = _with_rare_ngram_bits(df, model, salt_by="row.doc_id")
    scored = df.select(
        "row",
        _predict_language(model.held, model.confidence, min_confidence).alias(
            "verdict"
        ),
    )
    return unpack_row(
        scored,
        {
            name: F.col("verdict")[name]
            for name in scored.schema["verdict"].dataType.names
        },
    )
