"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

A word budget is allocated to the sources by weight, with each source capped at ``max_epochs`` repetitions. Any
budget a source cannot fill is redistributed to the others by weight. Each source's documents are then repeated
once per full epoch, and a seeded sample of them fills the remaining fractional epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.llm.columns import WORD_PATTERN, index_range, text_or_empty, unpack_row
from pixelmill.operators.joins import join_lookup
from pixelmill.operators.positions import with_position
from pixelmill.sources.storage import materialize, materialize_with_metrics

# Each source's sampling hashes (``draw``) are split into 4,096 buckets, only one of which needs sorting.
_BUCKET_BITS = 12


def _source_key() -> Column:
    """Return a null-safe join key for the source that sorts nulls last."""
    return F.struct(F.col("source").isNull().alias("unnamed"), "source").alias(
        "source_key"
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning ``weights`` round-robin to the sources in name order, nulls last."""
    ranked = with_position(documents.select(_source_key()).distinct(), ["source_key"])
    weight = F.get(
        F.lit([float(value) for value in weights]),
        (F.col("pos") % len(weights)).cast("int"),
    )
    return ranked.select("source_key.source", weight.alias("weight"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, given its ``weight`` and ``source_size``.

    Each iteration caps the sources that reach their limit at the current level and redistributes the remaining
    budget. If the caps sum to less than the budget, every source with a positive weight is allocated its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        allocated, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (allocated or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _with_cutoffs(plan: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``cutoff``, the largest ``draw`` included in each source's fractional epoch.

    Documents are selected in ``draw`` order while at least half of the next one fits in the remainder.
    Per-bucket totals locate that boundary, so a large source is never processed by a single task.
    """

    def sum_preceding_sizes(order_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source_key").orderBy(order_by)
        ) - F.col("size")

    bucketed = sizes.withColumn("slice", F.shiftright("draw", 63 - _BUCKET_BITS))
    totals = bucketed.groupBy("source_key", "slice").agg(F.sum("size").alias("size"))
    totals = totals.join(plan.select("source_key", "remainder"), "source_key")
    cutoff_buckets = totals.withColumn(
        "room", F.col("remainder") - sum_preceding_sizes("slice")
    ).filter("room > 0 AND room <= size")
    candidates = join_lookup(
        bucketed,
        cutoff_buckets.select("source_key", "slice", "room"),
        ["source_key", "slice"],
    )
    candidates = candidates.groupBy("source_key", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    candidates = candidates.withColumn(
        "fits", sum_preceding_sizes("draw") + F.col("size") / 2 <= F.col("room")
    )
    cutoff = F.coalesce(F.max(F.when(F.col("fits"), F.col("draw"))), F.min("draw") - 1)
    return plan.join(
        candidates.groupBy("source_key").agg(cutoff.alias("cutoff")),
        "source_key",
        "left",
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document go into a mix of ``budget_share`` times the corpus word count.

    ``weights`` has the columns ``source`` and ``weight``. Missing, null or negative weights count as 0, and multiple
    weights for a source are summed. Adds ``size`` (word count), ``source_size``, the source's ``target``, ``copies``
    and ``taken`` (copies times size), overwriting existing columns with those names. Each source's total ``taken``
    is within half a document of its target.

    A null source is treated as a separate source, null text has size 0, and a source with no words gets no copies.
    Sampling depends only on the seed, ids and texts. Ids may be duplicated or null; rows with the same id and text
    are sampled together, as if they were one longer document. Empty input returns an empty DataFrame.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    rows = documents.select(
        F.struct("*").alias("row"),
        _source_key(),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 1
        ).alias("draw"),
    )
    sizes, metrics = materialize_with_metrics(rows.drop("row"), words=F.sum("size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sources.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )

    plan = water_fill(sources, budget_share * (metrics["words"] or 0), max_epochs)
    plan = plan.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )
    plan = plan.withColumn(
        "remainder", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    planned = join_lookup(
        rows, _with_cutoffs(plan, sizes), ["source_key"], salt_by="draw"
    )
    copies = (
        F.col("epochs") + F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(0)
    ).cast("int")
    new_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_row(
        planned, new_columns | {"copies": copies, "taken": copies * F.col("size")}
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row the number of times computed by :func:`plan_mix`, leaving all columns unchanged."""
    rows = documents.select("doc_id", "text", "source", F.struct("*").alias("document"))
    planned = plan_mix(rows, weights, budget_share, max_epochs, seed)
    return planned.select("document", F.explode(index_range(F.col("copies")))).select(
        "document.*"
    )
