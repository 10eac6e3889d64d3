"""Exact deduplication with an extendible hash index (Fagin et al., 1979), using only DataFrame operations.

1. Hash each text to a short key. A directory maps the key's leading bits to a bucket. Double the directory and
   split overflowing buckets until every bucket is within capacity.
2. Assign each bucket, a range of keys, to a single task. The task compares the bytes of texts with equal keys,
   chains hash collisions, and writes the entries to shared files.
3. Match each document to its entry by comparing bytes along its key's collision chain.

A text with a unique key needs no comparison, so its bytes are not stored. Hot keys are salted (the ``lane``
column): each salt is pre-aggregated before the shuffle by bucket and is probed separately.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.llm.columns import WHITESPACE_PATTERN, index_range, text_or_empty
from pixelmill.llm.survivors import document_key, filter_retained_documents
from pixelmill.operators.joins import join_lookup
from pixelmill.session import shuffle_partitions
from pixelmill.sources.storage import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

# Caps the broadcast directory at about a million slots. At this depth, buckets grow instead of splitting.
MAX_DEPTH = 20
_ROWS_PER_SALT = 256


@dataclass(frozen=True)
class Directory:
    """Hash index directory with 2^depth slots. A bucket ID is a 1 bit followed by the bit prefix of its keys."""

    slots: DataFrame
    depth: int
    key_bits: int

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` for each row's ``key``."""
        slot = F.shiftright("key", self.key_bits - self.depth)
        return (
            df.withColumn("slot", slot)
            .join(F.broadcast(self.slots), "slot", "left")
            .drop("slot")
        )

    def doubled(self, overflowing: DataFrame) -> "Directory":
        """Return a directory with twice the slots. Overflowing buckets split; others are shared by both new slots."""
        flagged = self.slots.join(
            F.broadcast(overflowing.withColumn("split", F.lit(True))), "bucket", "left"
        )
        slots = flagged.withColumn("bit", F.explode(F.lit([0, 1]))).select(
            (F.col("slot") * 2 + F.col("bit")).alias("slot"),
            F.when(F.col("split"), F.col("bucket") * 2 + F.col("bit"))
            .otherwise(F.col("bucket"))
            .alias("bucket"),
        )
        return Directory(slots, self.depth + 1, self.key_bits)


def grow_directory(
    keys: DataFrame, num_keys: int, capacity: int, key_bits: int
) -> Directory:
    """Build a directory for ``num_keys`` distinct keys, doubling from a lower-bound size until all buckets fit."""
    max_depth = min(MAX_DEPTH, key_bits)
    depth = min(max_depth, max(1, num_keys // capacity).bit_length() - 1)
    slots = keys.sparkSession.range(2**depth, numPartitions=1).toDF("slot")
    directory = Directory(
        slots.withColumn("bucket", F.col("slot") + 2**depth), depth, key_bits
    )
    while directory.depth < max_depth:
        sizes = directory.with_bucket(keys.select("key")).groupBy("bucket").count()
        overflowing, metrics = materialize_with_metrics(
            sizes.filter(F.col("count") > capacity).select("bucket"), n=F.count("*")
        )
        if not metrics["n"]:
            break
        directory = directory.doubled(overflowing)
    return directory


def _normalised_text_bytes() -> Column:
    return F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "").cast("binary")


def _build_probes(
    rows: DataFrame, key_counts: DataFrame, directory: Directory
) -> DataFrame:
    """Build an index probe per document with its bucket, key and salt, plus its bytes if the key is not unique."""
    num_salts = F.least(
        F.ceil(F.col("count") / _ROWS_PER_SALT),
        F.lit(shuffle_partitions(rows.sparkSession)),
    )
    duplicate_keys = key_counts.filter(F.col("count") > 1).select(
        "key", num_salts.cast("int").alias("lanes")
    )
    joined = join_lookup(rows, duplicate_keys, ["key"], "left", salt_by="identity")
    num_salts = F.coalesce("lanes", F.lit(1))
    return directory.with_bucket(joined).select(
        "bucket",
        "key",
        F.pmod(F.hash("identity"), num_salts).alias("lane"),
        num_salts.alias("lanes"),
        F.when(F.col("lanes").isNotNull(), F.col("content")).alias("content"),
        F.struct((-F.col("length")).alias("shortness"), "identity").alias("claim"),
        F.sha2("content", 256).alias("text_sha256"),
    )


def _build_index_entries(probes: DataFrame) -> DataFrame:
    """Build one entry per distinct text with its collision chain position, row count and the row to retain."""
    common_aggs = [F.min("claim").alias("claim"), F.max("lanes").alias("lanes")]
    by_salt = probes.groupBy("bucket", "key", "lane", "content").agg(
        F.count("*").alias("group_size"), *common_aggs
    )
    grouped = by_salt.repartition("bucket").groupBy("bucket", "key", "content")
    entries = grouped.agg(F.sum("group_size").alias("group_size"), *common_aggs)
    return entries.withColumn(
        "link",
        F.row_number().over(Window.partitionBy("bucket", "key").orderBy("content")),
    )


def _probe_index(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each document to the entry with identical bytes in its key's collision chain."""
    chains = entries.withColumn("lane", F.explode(index_range(F.col("lanes"))))
    chains = chains.withColumnsRenamed({"content": "stored", "claim": "winner"})
    same_bytes = F.col("stored").isNull() | (F.col("stored") == F.col("content"))
    return (
        probes.join(chains.hint("merge"), ["bucket", "key", "lane"])
        .filter(same_bytes)
        .select(
            "claim.identity.doc_id",
            F.col("winner.identity.doc_id").alias("keep_id"),
            "group_size",
            (F.col("claim") == F.col("winner")).alias("kept"),
            "text_sha256",
            "claim.identity",
        )
    )


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_exact_duplicates(
    documents: DataFrame,
    index_folder: str | None = None,
    bucket_capacity: int = 512,
    key_bits: int = 63,
) -> DataFrame:
    """Group documents whose texts are byte-identical after removing whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
    normalised text) and ``identity``. The row with the most code points is retained, with ties broken by smallest
    ID, nulls last. Null, empty and blank texts form one group. Rows with the same ID and text are counted
    separately and get the same result. Other columns are ignored, and empty input produces empty output.

    The result does not depend on ``bucket_capacity`` (distinct keys per bucket) or ``key_bits``. Set
    ``index_folder`` to a new folder to persist the index as the tables ``directory`` and ``buckets``.
    """
    if bucket_capacity < 1 or not 1 <= key_bits <= 63:
        raise ValueError("bucket_capacity must be positive and key_bits from 1 to 63")
    rows = documents.select(
        document_key().alias("identity"),
        F.length(text_or_empty()).alias("length"),
        _normalised_text_bytes().alias("content"),
    ).withColumn("key", F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits))
    key_counts, metrics = materialize_with_metrics(
        rows.groupBy("key").count(), n=F.count("*")
    )
    directory = grow_directory(key_counts, metrics["n"], bucket_capacity, key_bits)
    with scratch_folder(documents.sparkSession, "hash-index") as scratch:
        folder = index_folder or scratch
        directory = Directory(
            _materialise(directory.slots, f"{folder}/directory"),
            directory.depth,
            key_bits,
        )
        probes = _materialise(
            _build_probes(rows, key_counts, directory), f"{scratch}/probes"
        )
        return materialize(
            _probe_index(
                probes, _materialise(_build_index_entries(probes), f"{folder}/buckets")
            )
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per group from :func:`find_exact_duplicates`, with all columns unchanged."""
    return filter_retained_documents(documents, find_exact_duplicates(documents))
