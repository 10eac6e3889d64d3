"""Listing, probing, decoding and converting image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.conventions import IMAGE_SIZE, Size
from pixelmill.functions.arrays import array_sum
from pixelmill.jobs.images import convert_to_jpegs, ingest_pictures, store_jpeg_matrix
from pixelmill.operators.execution import repartition_if_needed
from pixelmill.operators.images import (
    decode_to_array,
    decode_to_bytes,
    decode_to_modes,
    with_jpeg_shape,
)
from pixelmill.operators.listings import (
    PATH_COLUMNS,
    RECENCY_COLUMNS,
    get_current_files_with_content,
    get_current_files,
)
from pixelmill.plans.inputs import FILES_SQL
from pixelmill.sources.folders import read_contents
from pixelmill.sources.outputs import default_output_path
from pixelmill.sources.pictures import PictureFiles
from pixelmill.sources.tables import read_table


def _read_image_contents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, tables, "image_files").select("file_id", "content"), "file_id"
    )


def list_image_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Return each folder's delivery count, and the count, total size and first and last name of its current files."""
    size = F.coalesce(F.octet_length("content"), F.lit(0))
    deliveries = read_table(spark, tables, "image_files").select(
        *PATH_COLUMNS, *RECENCY_COLUMNS, size.alias("size")
    )
    path_stats = deliveries.groupBy(*PATH_COLUMNS).agg(
        F.count("*").alias("deliveries"),
        F.max_by("size", F.struct(*RECENCY_COLUMNS)).alias("size"),
    )
    return path_stats.groupBy("folder").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("n_files"),
        F.sum("size").alias("total_bytes"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )


FOLDER_LISTING_SQL = f"""
WITH {FILES_SQL}
SELECT folder, (SELECT count(*) FROM image_files i WHERE i.folder = c.folder) AS deliveries, count(*) AS n_files,
    coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes, min(file_name) AS first_file,
    max(file_name) AS last_file
FROM current_files c GROUP BY folder"""


def probe_jpeg_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the dimensions of each folder's first readable JPEG, and count the images with other dimensions.

    Files are aggregated by dimensions first, which avoids joining each file back to its folder's dimensions.
    """
    files = repartition_if_needed(
        read_table(spark, tables, "jpeg_files").select(
            "file_id", *PATH_COLUMNS, "content"
        ),
        "file_id",
    )
    sizes = with_jpeg_shape(files).groupBy("folder", "height", "width")
    sizes = sizes.agg(
        F.count("*").alias("n"), F.min(F.struct("file_name", "file_id")).alias("first")
    )
    is_readable = F.col("height").isNotNull()
    image_count = F.sum(F.when(is_readable, F.col("n")).otherwise(0))
    reference_size = F.min(
        F.when(is_readable, F.struct("first", "height", "width", "n"))
    )
    return sizes.groupBy("folder").agg(
        image_count.alias("images"),
        (F.sum("n") - image_count).alias("unreadable"),
        reference_size["height"].alias("height"),
        reference_size["width"].alias("width"),
        (image_count - F.coalesce(reference_size["n"], F.lit(0))).alias("other_size"),
    )


def decode_images(spark: SparkSession, tables: str) -> DataFrame:
    """Decode every readable delivery to a flat float array at its original size."""
    return decode_to_array(_read_image_contents(spark, tables)).withColumn(
        "pixels", F.col("pixels").cast("array<float>")
    )


def resized_pixels(
    spark: SparkSession, tables: str, size: Size = IMAGE_SIZE
) -> DataFrame:
    """Resize every readable delivery to ``size`` and return flat bytes in its original colour mode."""
    return decode_to_bytes(_read_image_contents(spark, tables), size)


def resize_images(
    spark: SparkSession, tables: str, size: Size = IMAGE_SIZE
) -> DataFrame:
    """Return the pixel sum and SHA-256 digest of each image from :func:`resized_pixels`."""
    return resized_pixels(spark, tables, size).select(
        "file_id",
        "channels",
        array_sum(F.col("channel_sums")).cast("bigint").alias("sample_sum"),
        F.sha2("pixels", 256).alias("pixels_sha256"),
    )


def convert_colour_modes(spark: SparkSession, tables: str) -> DataFrame:
    """Convert every readable delivery to RGBA and greyscale bytes at its original size."""
    return decode_to_modes(_read_image_contents(spark, tables), ("rgba", "grey"))


def convert_image_folders(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save the current images as 256x256 JPEGs in the ``output`` folder, and return the written files."""
    output_path = output or default_output_path(spark, "converted")
    converted = convert_to_jpegs(
        read_table(spark, tables, "image_files"), output_path
    ).read("converted")
    return read_contents(converted, output_path)


def jpeg_folders_to_matrix(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store the readable JPEGs as a matrix of floats, and return each stored image's shape and means."""
    files = PictureFiles.in_table(read_table(spark, tables, "jpeg_files"))
    return store_jpeg_matrix(files, output).read("matrix").drop("pixels", "format")


def ingest_mixed_image_folders(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest both image sources into one table, detecting formats from content, and return each file's metadata."""
    deliveries = read_table(spark, tables, "image_files")
    sources = {
        "image_files": PictureFiles(
            get_current_files(deliveries),
            get_current_files_with_content(deliveries).drop(*PATH_COLUMNS),
        ),
        "jpeg_files": PictureFiles.in_table(read_table(spark, tables, "jpeg_files")),
    }
    version = ingest_pictures(spark, sources, output)
    metadata_df = version.read("pictures").unionByName(
        version.read("unreadable"), allowMissingColumns=True
    )
    return metadata_df.select(
        "source",
        "file_id",
        "format",
        "height",
        "width",
        "channel_means",
        "corner_means",
    )
