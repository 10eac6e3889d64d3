"""A job that preprocesses many text files into one table and can resume after an interruption at any point."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.conventions import LINE_LENGTH
from pixelmill.operators.features import encode
from pixelmill.operators.joins import join_lookup
from pixelmill.operators.lines import good_lines
from pixelmill.operators.positions import with_position
from pixelmill.operators.splits import integer_divide
from pixelmill.sources.outputs import list_committed_versions, publish

EXAMPLES_SCHEMA = (
    "line_id bigint, file_name string, label int, features_normalized array<double>"
)
PROCESSED_FILES_SCHEMA = "file_name string, lines_read bigint"


@dataclass(frozen=True)
class ResumablePreparation:
    """Writes scaled examples under ``output``, one batch of files at a time.

    A batch's examples and its list of processed files are committed atomically, so an interrupted
    batch has no effect and a processed file is never ingested again.
    All state is stored in ``output``, which does not support concurrent runs.
    """

    spark: SparkSession
    output: str

    def examples(self) -> DataFrame:
        """Return the examples from all processed files."""
        return self._read("examples", EXAMPLES_SCHEMA)

    def finished(self) -> DataFrame:
        """Return each processed file with the number of lines read from it."""
        return self._read("finished", PROCESSED_FILES_SCHEMA)

    def run(
        self, lines: DataFrame, waves: int = 8, stop_after: int | None = None
    ) -> None:
        """Process pending files in up to ``waves`` batches, stopping after ``stop_after`` batches if set.

        Each batch is a range filter on the file name, which lets the scan skip the other batches' data.
        """
        line_counts = lines.groupBy("file_name").agg(F.count("*").alias("lines_read"))
        pending = with_position(
            line_counts.join(self.finished(), "file_name", "left_anti"), ["file_name"]
        )
        batch_id = integer_divide(F.col("pos") * waves, max(pending.count(), 1))
        batch_ranges = (
            pending.groupBy(batch_id)
            .agg(F.min("file_name"), F.max("file_name"))
            .collect()
        )
        for _, first, last in sorted(batch_ranges)[:stop_after]:
            in_batch = F.col("file_name").between(first, last)
            self._commit(lines.filter(in_batch), pending.filter(in_batch).drop("pos"))

    def _commit(self, lines: DataFrame, files: DataFrame) -> None:
        examples = join_lookup(
            good_lines(lines),
            files.select("file_name"),
            ["file_name"],
            "left_semi",
            "line_id",
        )
        scaled = encode(examples).select(
            "line_id", "file_name", "label", "features_normalized"
        )
        with publish(self.spark, self.output) as version:
            version.write("examples", scaled, row_bytes=8 * LINE_LENGTH)
            version.write("finished", files)

    def _read(self, name: str, schema: str) -> DataFrame:
        paths = [
            version.path(name)
            for version in list_committed_versions(self.spark, self.output)
        ]
        return self.spark.read.schema(schema).parquet(*paths)
