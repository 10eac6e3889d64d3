"""Atomic, versioned publishing of job outputs.

Each run writes to a new version folder under its output path and then writes a commit
marker. Readers resolve versions through the markers, so incomplete runs are never visible,
a new run supersedes the previous one atomically, and existing data is never deleted::

    output/
      _commits/1.json
      v000000001-3fa94c1e/{examples/, report.json}
"""

import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pixelmill.session import SMALL_BATCH_SETTINGS, default_settings
from pixelmill.sources.parquet import Expansion, write_expanded
from pixelmill.sources.storage import (
    exists,
    new_folder,
    read_json,
    wide_row_options,
    write_json,
)

# Concurrent writers keep one file open per partition, so tasks avoid sorting and spilling image rows.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

OUTPUT_FOLDER_SETTING = "spark.pixelmill.output.dir"

_SCHEMA_FILE = "_schema.json"

logger = logging.getLogger("pixelmill")


def log_metrics(job: str, **metrics: object) -> None:
    """Log a job's metrics on one line."""
    logger.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )


@dataclass(frozen=True)
class Version:
    """The output tables and metrics of a single job run."""

    spark: SparkSession
    folder: str

    @property
    def name(self) -> str:
        """The name of this version's folder under the output path."""
        return self.folder.rpartition("/")[2]

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this version."""
        return f"{self.folder}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        row_bytes: int | None = None,
    ) -> DataFrame:
        """Create or append to a Parquet table in this version, save its schema, and return the stored table.

        ``row_bytes`` is the approximate row size, for tables that contain full images.
        """
        writer = (
            df.write.mode("append")
            .options(**wide_row_options(row_bytes))
            .partitionBy(*partition_by)
        )
        with default_settings(
            df.sparkSession, UNSORTED_WRITE_SETTINGS | SMALL_BATCH_SETTINGS
        ):
            writer.parquet(self.path(name))
        schema_file = self.path(f"{name}/{_SCHEMA_FILE}")
        if not exists(self.spark, schema_file):
            write_json(self.spark, schema_file, df.schema.jsonValue())
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def write_expanded(
        self,
        name: str,
        df: DataFrame,
        expand: Expansion,
        schema: str,
        partition_by: str,
        row_bytes: int,
    ) -> None:
        """Write a new table using :func:`~pixelmill.sources.parquet.write_expanded` and save its ``schema``."""
        spark_schema = StructType.fromDDL(schema)
        write_json(
            self.spark, self.path(f"{name}/{_SCHEMA_FILE}"), spark_schema.jsonValue()
        )
        write_expanded(
            df, expand, spark_schema, self.path(name), partition_by, row_bytes
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its saved schema, even if the table is empty."""
        schema = StructType.fromJson(
            read_json(self.spark, self.path(f"{name}/{_SCHEMA_FILE}"))
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def report(self, **metrics: object) -> None:
        """Log the run's metrics and write them to ``report.json``."""
        log_metrics(self.folder, **metrics)
        write_json(self.spark, self.path("report.json"), metrics)

    @property
    def figures(self) -> dict:
        """The metrics reported by the run."""
        return read_json(self.spark, self.path("report.json"))


def _commit_marker_path(output: str, commit_number: int) -> str:
    return f"{output}/_commits/{commit_number}.json"


def _commit_count(spark: SparkSession, output: str) -> int:
    """Count commits by exponential search, which stays cheap for long-running streams.

    Relies on markers being numbered from 1 without gaps.
    """

    def is_marker_missing(commit_number: int) -> bool:
        return not exists(spark, _commit_marker_path(output, commit_number))

    upper_bound = 1
    while not is_marker_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_marker_missing
        )
        - 1
    )


def list_committed_versions(
    spark: SparkSession, output: str, last: int | None = None
) -> list[Version]:
    """List the committed versions under an output path, oldest first, optionally only the ``last`` N."""
    numbers = range(_commit_count(spark, output), 0, -1)[:last]
    return [
        Version(
            spark, f"{output}/{read_json(spark, _commit_marker_path(output, number))}"
        )
        for number in reversed(numbers)
    ]


def get_latest_version(spark: SparkSession, output: str) -> Version:
    """Return the latest committed version under an output path."""
    versions = list_committed_versions(spark, output, last=1)
    if not versions:
        raise FileNotFoundError(f"no finished run under {output}")
    return versions[0]


def default_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.pixelmill.output.dir``, or a scratch path in the shared folder if unset."""
    root = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    return (
        f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        if root
        else new_folder(spark, purpose)
    )


@contextmanager
def publish(spark: SparkSession, output: str | None) -> Iterator[Version]:
    """Yield a new version and commit it if the block succeeds. ``output`` defaults to :func:`default_output_path`.

    If a concurrent run commits to the same output first, this commit fails instead of silently superseding it.
    """
    output = output or default_output_path(spark, "output")
    commit_number = _commit_count(spark, output) + 1
    version = Version(spark, f"{output}/v{commit_number:09d}-{uuid.uuid4().hex[:8]}")
    yield version
    write_json(spark, _commit_marker_path(output, commit_number), version.name)
