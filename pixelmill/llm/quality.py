"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good texts and another on bad texts. Text similar to the good examples
compresses better with the good dictionary, so the normalised difference between the two compressed sizes measures
quality. A logistic calibration fitted on held-out texts converts it to a probability. The calibration also uses
the compression ratio, since repetitive text compresses well without either dictionary. Texts are compressed in
short blocks because, in a long stream, back-references to the text itself would outweigh the dictionary.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.batches import map_texts
from pixelmill.llm.calibration import Calibration, fit_calibration
from pixelmill.llm.columns import index_range, with_struct_fields
from pixelmill.llm.samples import bounded_sample
from pixelmill.sources.storage import materialize

BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_CALIBRATION_FOLDS = 3
_FEATURE_NAMES = ("size_difference", "compression_ratio")
_DEFAULT_CALIBRATION = Calibration((50.0, 0.0), 0.0)


@dataclass(frozen=True)
class QualityModel:
    """Good and bad text dictionaries, with a calibration from compression features to the probability of good text."""

    good: bytes
    bad: bytes
    calibration: Calibration = _DEFAULT_CALIBRATION

    def start(self) -> Callable[[list[str]], np.ndarray]:
        """Create a per-task function that maps texts to rows of (normalised size difference, best compression ratio)."""
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (self.good, self.bad)
        )

        def extract_features(text: str) -> tuple[float, float]:
            data = memoryview(text.encode())
            blocks = [
                data[start : start + BLOCK_BYTES]
                for start in range(0, len(data), BLOCK_BYTES)
            ]
            good_size = sum(map(len, map(compress_good, blocks)))
            bad_size = sum(map(len, map(compress_bad, blocks)))
            return (bad_size - good_size) / max(1, bad_size + good_size), min(
                good_size, bad_size, len(data)
            ) / max(1, len(data))

        return lambda texts: np.array([extract_features(text) for text in texts])


def _extract_discriminative_blocks(examples: DataFrame) -> DataFrame:
    """Split lines into blocks and return the distinct blocks that occur under only one label.

    Boilerplate shared by both classes could end up in either dictionary by chance and dominate short texts' scores.
    """
    lines = examples.select(
        "label",
        F.explode(F.split("text", "(?<=\n)").cast("array<binary>")).alias("line"),
    )
    numbered = lines.withColumn(
        "number",
        F.explode(index_range(F.ceil(F.length("line") / BLOCK_BYTES).cast("int"))),
    )
    block = F.substring("line", F.col("number") * BLOCK_BYTES + 1, BLOCK_BYTES).alias(
        "block"
    )
    labelled = numbered.groupBy(block).agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return materialize(labelled.filter("label = highest").drop("highest"))


def _train_dictionary(
    candidates: DataFrame, dictionary_bytes: int, max_blocks: int
) -> bytes:
    """Train a dictionary on sampled blocks, falling back to the concatenated blocks if there are too few to train on."""
    blocks = [
        bytes(block)
        for (block,) in bounded_sample(candidates.select("block"), max_blocks).collect()
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:dictionary_bytes]


def fit_quality_model(
    examples: DataFrame, dictionary_bytes: int = 2**16, max_blocks: int = 20_000
) -> QualityModel:
    """Fit a model on a bounded sample of ``text`` and ``label`` (1 is good), e.g. from ``samples.labelled_sample``.

    Two thirds of the texts supply up to ``max_blocks`` blocks per dictionary, and the rest are held out for
    calibration. The default calibration is used if the held-out set is missing a label. Empty texts are ignored;
    if there are no other examples, every text scores 0.5.
    """
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    blocks = _extract_discriminative_blocks(examples.filter(~is_held_out))
    good, bad = (
        _train_dictionary(
            blocks.filter(F.col("label") == label), dictionary_bytes, max_blocks
        )
        for label in (1, 0)
    )
    model = QualityModel(good, bad)
    scored = score_quality(examples.filter(is_held_out & (F.col("text") != "")), model)
    rows = np.array(sorted(scored.select(*_FEATURE_NAMES, "label").collect())).reshape(
        -1, 3
    )
    return replace(
        model,
        calibration=fit_calibration(rows[:, :-1], rows[:, -1], _DEFAULT_CALIBRATION),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score each document by compressing its full text with both dictionaries, without a shuffle.

    Adds ``size_difference``, which is (bad size - good size) / (bad size + good size), ``compression_ratio`` and
    ``quality_score``, the probability that the text is good. Existing columns with those names are overwritten and
    all others are preserved. Null or empty text gets 0 for both features and is scored accordingly. Rows are
    processed independently, so duplicates are kept and empty input returns an empty DataFrame.
    """
    field_names = [*_FEATURE_NAMES, "quality_score"]

    def create_scorer() -> Callable[[list[str]], pa.Array]:
        extract_features = model.start()

        def score_batch(texts: list[str]) -> pa.Array:
            features = extract_features(texts)
            return pa.StructArray.from_arrays(
                [*features.T, model.calibration.probability(features)], field_names
            )

        return score_batch

    return with_struct_fields(
        documents,
        map_texts(create_scorer, ", ".join(f"{name} double" for name in field_names)),
    )
