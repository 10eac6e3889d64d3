"""A merge-on-read table, backed by plain Parquet, that holds the latest row for each key."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelmill.operators.joins import join_lookup
from pixelmill.operators.listings import get_latest_records
from pixelmill.sources.outputs import list_committed_versions, publish
from pixelmill.sources.retention import RetentionPolicy
from pixelmill.sources.storage import read_json, write_json

# Each version has a manifest listing the versions, including itself, whose rows make up the table.
_LIVE_FILE = "live.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table that holds the latest row for each combination of ``keys``, as ordered by ``recency``.

    An upsert commits only new or newer rows (see :meth:`winners`), so existing rows are not rewritten.
    Conflicts are resolved by ``recency`` rather than arrival order, so upserts are idempotent and may
    arrive out of order. The table is compacted once it exceeds ``max_commits`` commits. Each compaction
    cleans up this instance's commits that were superseded by the previous compaction.

    Concurrent writers are not supported.
    ``row_bytes`` is the approximate row size, for tables that store full images.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    recency: Sequence[str]
    row_bytes: int | None = None
    max_commits: int = 256
    _retention: RetentionPolicy = field(
        default_factory=lambda: RetentionPolicy(grace=1), init=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the latest row for each key. A key has at most one row per commit, which limits skew.

        For image tables, superseded rows are identified without reading the images, then removed with an anti join.
        """
        history = self._history().withColumn("_file", F.col("_metadata.file_name"))
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*map(F.desc, self.recency), "_file")
        )
        ranked = history.withColumn("_age", row_number)
        join_keys = [*self.keys, "_file"]
        if self.row_bytes:
            latest = join_lookup(
                history,
                ranked.filter(F.col("_age") > 1).select(join_keys),
                join_keys,
                "left_anti",
            )
        else:
            latest = ranked.filter(F.col("_age") == 1)
        return latest.select(history.drop("_file").columns)

    def winners(self, batch: DataFrame) -> DataFrame:
        """Return the latest row per key in ``batch``, if the key is new or the row is newer than the stored one."""
        incoming = get_latest_records(batch, self.keys, self.recency)
        recency = F.struct(*self.recency)
        if not self._live():
            return incoming
        existing = join_lookup(
            self._history(), incoming.select(*self.keys), self.keys, "left_semi"
        )
        joined = incoming.join(
            existing.groupBy(*self.keys).agg(F.max(recency).alias("_stored")),
            [*self.keys],
            "left",
        )
        return joined.filter(
            F.col("_stored").isNull() | (recency > F.col("_stored"))
        ).select(*batch.columns)

    def append(self, updates: DataFrame) -> None:
        """Commit ``updates``, which must already be deduplicated by key, and compact the table if needed."""
        if self._commit(updates, keep_earlier=True) > self.max_commits:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as a single commit, so that readers skip all earlier commits."""
        self._commit(self.read(), keep_earlier=False)

    def _commit(self, df: DataFrame, keep_earlier: bool) -> int:
        """Commit ``df`` and return the number of commits that now make up the table."""
        with publish(self.spark, self.path) as version:
            live_versions = (
                [*self._live(), version.name] if keep_earlier else [version.name]
            )
            version.write(
                "rows", df.to(StructType.fromDDL(self.schema)), row_bytes=self.row_bytes
            )
            write_json(self.spark, version.path(_LIVE_FILE), live_versions)
        self._retention.published(version, replaces_earlier=not keep_earlier)
        return len(live_versions)

    def _live(self) -> list[str]:
        versions = list_committed_versions(self.spark, self.path, last=1)
        return read_json(self.spark, versions[0].path(_LIVE_FILE)) if versions else []

    def _history(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{name}/rows" for name in self._live()]
        )
