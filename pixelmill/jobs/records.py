"""Jobs that preprocess CSV files with one column per pixel."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pixelmill.conventions import CSV_SHAPE
from pixelmill.operators.features import encode, with_split
from pixelmill.operators.lines import with_validation_outcome
from pixelmill.operators.records import CSV_FEATURES, CsvRecords, parse_records
from pixelmill.sources.outputs import Version, publish
from pixelmill.sources.storage import observe_metrics, require_disjoint_paths
from pixelmill.sources.text import snapshot_records, unread_files


def prepare_records(
    files: CsvRecords, output: str | None = None, **extra_metrics: object
) -> Version:
    """One-hot encode, scale and reshape the records into ``examples``, adding ``extra_metrics`` to the report.

    Valid records are written under ``outcome=stored``, partitioned by ``split``. Invalid records are written under
    ``outcome=quarantined`` with their raw text and a rejection reason.
    """
    is_valid = F.col("status") == "good"
    dataset = F.col("dataset")
    records, counts = observe_metrics(
        parse_records(files),
        train_rows=F.count_if(is_valid & (dataset == "train")),
        test_rows=F.count_if(is_valid & (dataset == "test")),
        skipped=F.count_if(~is_valid),
    )
    prepared = encode(with_validation_outcome(records), CSV_SHAPE, strict=False).drop(
        "category", "features"
    )
    with publish(records.sparkSession, output) as version:
        version.write(
            "examples",
            with_split(prepared),
            ["outcome", "split"],
            row_bytes=24 * len(CSV_FEATURES),
        )
        version.report(**counts.get, **extra_metrics)
    return version


def prepare_csv_files(
    spark: SparkSession, paths: Mapping[str, str], output: str | None = None
) -> Version:
    """Run :func:`prepare_records` on one CSV file or folder per dataset."""
    require_disjoint_paths(spark, paths.values(), output)
    with snapshot_records(spark, paths) as files:
        return prepare_records(files, output, **unread_files(spark, paths))
