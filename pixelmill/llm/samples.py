"""Size-limited, deterministic samples for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.columns import text_or_empty
from pixelmill.sources.storage import materialize

_HASH_RANGE = 2**48


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set for evaluation. A null id gives false."""
    return (F.crc32(F.col(id_col).cast("string")) % 5).eqNullSafe(0)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by a hash of their values.

    A hash threshold pre-filters the input to about twice the limit, so only those rows are shuffled.
    """
    row_hash = F.pmod(F.xxhash64(F.lit("sample"), *df.columns), F.lit(_HASH_RANGE))
    fraction = min(1.0, 2 * limit / max(1, df.count()))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE))
        .distinct()
        .orderBy(row_hash, *df.columns)
        .limit(limit)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return the distinct (text, label) pairs of at most ``limit`` documents labelled 0 or 1.

    The sample is drawn from the labels, so the corpus is scanned once and not shuffled.
    """
    labels_with_id = labels.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    sampled_labels = bounded_sample(
        labels_with_id.filter(F.col("label").isin(0, 1)), limit
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
