"""Data preparation jobs for the standard tables. Each writes its output tables and returns a view of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.functions.tensors import channel_sums, pixel_sum
from pixelmill.jobs.images import export_lines, prepare_images, write_pixel_table
from pixelmill.jobs.resumable import ResumablePreparation
from pixelmill.jobs.text import prepare_lines, shuffle_lines
from pixelmill.operators.features import filter_by_dataset
from pixelmill.plans.inputs import LINES_SQL, read_images_and_ranges
from pixelmill.sources.outputs import default_output_path
from pixelmill.sources.tables import read_table

RGBA_CHANNELS = 4


def prepare_text_examples(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Index, one-hot encode, scale and reshape the pixel lines, and write them as train and test sets."""
    examples = prepare_lines(read_table(spark, tables, "pixel_lines"), output).read(
        "examples"
    )
    return examples.drop("features_normalized", "split")


def shuffle_training_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rewrite each training file in random order, and return each line's new position and digest."""
    return shuffle_lines(
        filter_by_dataset(read_table(spark, tables, "pixel_lines"), "train"), output
    ).read("places")


def resume_stopped_preparation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Prepare half of the text files, stop, resume using only the persisted state, and return per-file totals."""
    lines = read_table(spark, tables, "pixel_lines")
    output = output or default_output_path(spark, "prepared")
    ResumablePreparation(spark, output).run(lines, waves=2, stop_after=1)
    resumed_job = ResumablePreparation(spark, output)
    resumed_job.run(lines, waves=1)

    pixel_sums = resumed_job.examples().select(
        "file_name", pixel_sum(F.col("features_normalized")).alias("pixel_sum")
    )
    return (
        resumed_job.finished()
        .unionByName(pixel_sums, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.sum("lines_read").alias("lines_read"),
            F.count("pixel_sum").alias("examples"),
            F.coalesce(F.sum("pixel_sum"), F.lit(0.0)).alias("pixel_sum"),
        )
    )


PREPARED_FILE_TOTALS_SQL = f"""
WITH {LINES_SQL}
SELECT file_name, count(*) AS lines_read, count(*) FILTER (status = 'good') AS examples,
    coalesce(sum(list_sum(features) / 250) FILTER (status = 'good'), 0) AS pixel_sum
FROM judged GROUP BY file_name"""


def prepare_image_examples(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write train and test sets from the image folders, and return each image's split, label and checksums."""
    examples = prepare_images(*read_images_and_ranges(spark, tables), output).read(
        "examples"
    )
    return examples.select(
        "file_id", "side", "label", "label_encoded", "pixel_sum", "weighted_sum"
    )


def write_pixel_table_by_label(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the converted images partitioned by label, and return counts and channel sums per label."""
    images = write_pixel_table(*read_images_and_ranges(spark, tables), output).read(
        "pixels"
    )
    images = images.withColumn(
        "channel_sums", channel_sums(F.col("pixels"), RGBA_CHANNELS)
    )
    return images.groupBy("label").agg(
        F.count("*").alias("images"),
        F.count_distinct("folder").alias("folders"),
        F.array(*[F.sum(F.col("channel_sums")[k]) for k in range(RGBA_CHANNELS)]).alias(
            "channel_sums"
        ),
    )


def export_images_as_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the labelled images as text files of pixel lines, and return the line for each image file."""
    return export_lines(*read_images_and_ranges(spark, tables), output).read("lines")
