"""Apply deduplication results to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.columns import text_or_empty
from pixelmill.operators.joins import join_lookup
from pixelmill.sources.storage import materialize_with_metrics


def document_key() -> Column:
    """Build a composite key that identifies documents even with duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def filter_retained_documents(
    documents: DataFrame, dedup_results: DataFrame
) -> DataFrame:
    """Filter documents using the ``identity`` and ``kept`` columns of ``dedup_results``, preserving all columns.

    Rows with the same id and text are deduplicated. Only dropped or duplicated keys are joined to the documents.
    """
    key_stats = dedup_results.groupBy("identity").agg(
        F.count("*").alias("rows"), F.bool_or("kept").alias("kept")
    )
    affected_keys = key_stats.filter(~F.col("kept") | (F.col("rows") > 1))
    affected_keys, metrics = materialize_with_metrics(
        affected_keys, repeated=F.count_if(F.col("rows") > 1)
    )
    keyed = documents.select(
        F.struct("*").alias("row"), document_key().alias("identity")
    )
    joined = join_lookup(keyed, affected_keys.drop("rows"), ["identity"], "left")
    retained = joined.filter(F.col("kept").isNull()).select("row")
    if metrics["repeated"]:
        deduplicated = (
            joined.filter("kept")
            .groupBy("identity")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        retained = retained.union(deduplicated.select("row"))
    return retained.select("row.*")
