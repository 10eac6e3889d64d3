"""Decode JPEG, GIF, BMP and PNG files with Spark's image data source.

The image source only reads files, skips names such as ``_DSC0001.JPG``, and silently pads truncated images.
Files are therefore validated by content, and folders are decoded in place. Only binary column values and files
that the source missed are staged in a scratch folder, named by file ID.
"""

import math
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.conventions import SEED, Size
from pixelmill.functions.formats import FORMATS, picture_format
from pixelmill.functions.pictures import resize
from pixelmill.functions.png import (
    reinterpret_grey16_as_8bit,
    encode_png,
    is_supported_png,
)
from pixelmill.functions.randomness import deterministic_random_int
from pixelmill.operators.cells import map_cells
from pixelmill.operators.execution import repartition_if_needed
from pixelmill.operators.images import map_pictures
from pixelmill.operators.joins import join_lookup
from pixelmill.session import SMALL_BATCH_SETTINGS, default_settings
from pixelmill.sources.folders import (
    list_files,
    path_below,
    read_contents,
    relative_path,
    scattered,
    write_files,
)
from pixelmill.sources.outputs import Version
from pixelmill.sources.storage import (
    ensure_folder,
    materialize,
    materialize_with_metrics,
    qualify_path,
    scratch_folder,
)

# The image source holds its file listing in one process, so each batch is limited to roughly this many files,
# spread over enough folders to trigger Spark's parallel file listing.
FILES_PER_WAVE = 500_000
_FILES_PER_FOLDER = 5_000

# The default file open cost limits a task to 32 images. A lower cost allows hundreds, sent to Python in small batches.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(2**18)
} | SMALL_BATCH_SETTINGS
_FIRST_CHANNEL_SUFFIX = ".grey"


@dataclass(frozen=True)
class DecodeSpec:
    """The ``formats`` to decode and a ``describe`` function that maps each image to the columns in ``schema``."""

    describe: Callable[[np.ndarray], tuple]
    schema: str
    formats: Collection[str] = FORMATS


@dataclass(frozen=True)
class PictureFiles:
    """A metadata ``listing`` keyed by ``file_id``, and the ``source`` of the file contents.

    The source is either a table with ``file_id`` and ``content``, or the root folder for the listing's ``path`` column.
    """

    listing: DataFrame
    source: DataFrame | str

    @classmethod
    def in_table(cls, files: DataFrame) -> "PictureFiles":
        """Create an instance from a table with ``file_id`` and ``content`` columns."""
        return cls(files.drop("content"), files.select("file_id", "content"))

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "PictureFiles":
        """Create an instance by listing ``root`` recursively. The folder is never modified."""
        return cls(list_files(spark, root).withColumn("path", relative_path()), root)

    def decode(
        self,
        spec: DecodeSpec,
        append: Callable[[DataFrame], DataFrame],
        keep_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Decode the files, then write and return ``file_id``, ``format``, the ``spec`` columns and ``keep_cols``.

        ``keep_cols`` are passed through from the listing. ``append`` appends rows to a table and returns the
        full table. Invalid or truncated images produce no row.
        """
        contents = self.source
        file_count = self.listing.count()
        if isinstance(self.source, str):
            remaining_df = self.listing
            if 0 < file_count <= FILES_PER_WAVE:
                with default_settings(remaining_df.sparkSession, _SMALL_FILE_SETTINGS):
                    decoded_df = append(
                        _decode_in_place(
                            remaining_df.select("file_id", "path", *keep_cols),
                            self.source,
                            spec,
                        )
                    )
                remaining_df, metrics = materialize_with_metrics(
                    self.missing_from(decoded_df), files=F.count("*")
                )
                if not (file_count := metrics["files"]):
                    return decoded_df
            contents = read_contents(
                scattered(remaining_df.select("file_id", "path")), self.source
            )
        for batch_df in _decode_binary_contents(contents, file_count, spec):
            decoded_df = append(
                join_lookup(
                    batch_df, self.listing.select("file_id", *keep_cols), ["file_id"]
                )
                if keep_cols
                else batch_df
            )
        return decoded_df

    def missing_from(self, decoded_df: DataFrame) -> DataFrame:
        """Return the listing rows that were not decoded."""
        return self.listing.join(decoded_df.select("file_id"), "file_id", "left_anti")

    @contextmanager
    def as_png(
        self, size: Size, formats: Collection[str] = FORMATS
    ) -> Iterator[DataFrame]:
        """Yield the listing with ``content`` converted to a PNG of ``size``, or null if the file was not decoded.

        The result is valid only inside the ``with`` block. Converting lets every image job accept every format.
        ``size`` is the job's own target size, so the job sees the same pixels and large photos are never
        stored at full resolution.
        """
        spark = self.listing.sparkSession
        columns = self.listing.drop("file_id", "path").columns
        spec = DecodeSpec(
            lambda image: (encode_png(resize(image, size)),), "content binary", formats
        )
        with scratch_folder(spark, "decoded") as folder:
            append = partial(
                Version(spark, folder).write, "pictures", row_bytes=3 * math.prod(size)
            )
            decoded_df = self.decode(spec, append, columns)
            all_files_df = decoded_df.unionByName(
                materialize(self.missing_from(decoded_df)), allowMissingColumns=True
            )
            yield all_files_df.select("file_id", *columns, "content")


def snapshot_images(
    spark: SparkSession, root: str, size: Size
) -> AbstractContextManager[DataFrame]:
    """Snapshot a folder tree of mixed-format images as a job input table of PNGs resized to ``size``."""
    return PictureFiles.in_folder(spark, root).as_png(size)


def _read_images(
    spark: SparkSession, folder: str, spec: DecodeSpec, in_place: bool = False
) -> DataFrame:
    """Return ``origin`` and the ``spec`` columns for every image that the image source finds under a folder.

    With ``in_place``, files that cannot be opened by name are skipped, to be staged by file ID later.
    """

    def describe_image(image: dict) -> tuple:
        shape = image["height"], image["width"], image["nChannels"]
        pixels = np.frombuffer(image["data"], np.uint8).reshape(shape)
        rgb_pixels = (
            pixels.take([2, 1, 0, 3][: shape[2]], axis=2) if shape[2] > 1 else pixels
        )
        return spec.describe(
            rgb_pixels[..., :1] if image["first_channel"] else rgb_pixels
        )

    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    reader = spark.read.format("image").options(
        dropInvalid=True, recursiveFileLookup=True
    )
    images = reader.load(
        escaped_path, ignoreCorruptFiles=in_place, ignoreMissingFiles=in_place
    )
    origin = F.col("image.origin")
    image = F.col("image").withField(
        "first_channel", origin.endswith(_FIRST_CHANNEL_SUFFIX) & F.lit(not in_place)
    )
    return map_cells(
        images.select(origin, image.alias("image")),
        "image",
        describe_image,
        spec.schema,
    )


def _decode_in_place(listing: DataFrame, root: str, spec: DecodeSpec) -> DataFrame:
    """Decode the valid images that the image source can open and decode correctly without staging."""
    spark = listing.sparkSession
    formats = spec.formats

    def detect_decodable_format(content: bytes) -> tuple[str] | None:
        image_format = picture_format(content)
        return (
            (image_format,)
            if image_format in formats and not reinterpret_grey16_as_8bit(content)
            else None
        )

    contents = read_contents(
        scattered(listing.withColumn("origin", F.col("path"))), root
    )
    images = _read_images(spark, root, spec, in_place=True)
    images = images.withColumn(
        "origin", path_below(F.col("origin"), qualify_path(spark, root))
    )
    return join_lookup(
        images,
        map_cells(contents, "content", detect_decodable_format, "format string"),
        ["origin"],
    ).drop("origin")


def _decode_binary_contents(
    contents: DataFrame, file_count: int, spec: DecodeSpec
) -> Iterator[DataFrame]:
    """Decode ``file_count`` binary values in batches.

    Write each batch before requesting the next, because advancing the iterator deletes its staged files.
    Natively supported PNGs need no staging and are decoded during the scan.
    """
    spark = contents.sparkSession
    formats = spec.formats
    file_id = F.col("file_id")

    def prepare_for_staging(content: bytes | None) -> tuple[str, bytes] | None:
        if (
            is_supported_png(content)
            or (image_format := picture_format(content)) not in formats
        ):
            return None
        reinterpreted = reinterpret_grey16_as_8bit(content)
        return (
            (image_format + _FIRST_CHANNEL_SUFFIX, reinterpreted)
            if reinterpreted
            else (image_format, content)
        )

    if "png" in formats:
        yield map_pictures(
            repartition_if_needed(contents, "file_id"), spec.describe, spec.schema
        ).withColumn("format", F.lit("png"))
    bucket = deterministic_random_int(SEED, "folder", file_id) % (
        min(file_count, FILES_PER_WAVE) // _FILES_PER_FOLDER + 1
    )
    path_cols = {
        "folder": bucket.cast("string"),
        "file_name": F.concat_ws(".", file_id, "ending"),
    }
    name_parts = F.split(F.substring_index("origin", "/", -1), r"\.")
    for batch_df in _split_into_waves(contents, file_count // FILES_PER_WAVE + 1):
        with scratch_folder(spark, "pictures") as staging_folder, default_settings(
            spark, _SMALL_FILE_SETTINGS
        ):
            files = map_cells(
                repartition_if_needed(batch_df, "file_id"),
                "content",
                prepare_for_staging,
                "ending string, content binary",
            )
            write_files(files.withColumns(path_cols), staging_folder)
            images = _read_images(spark, ensure_folder(spark, staging_folder), spec)
            yield images.select(
                name_parts[0].cast("bigint").alias("file_id"),
                "*",
                name_parts[1].alias("format"),
            ).drop("origin")


def _split_into_waves(files: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the files into roughly equal batches, using one partitioned write to avoid a full scan per batch."""
    spark = files.sparkSession
    if num_batches == 1:
        yield files
        return
    with scratch_folder(spark, "waves") as folder:
        batched_df = files.withColumn(
            "wave", deterministic_random_int(SEED, "wave", "file_id") % num_batches
        )
        batched_df.repartitionByRange("wave", "file_id").write.partitionBy(
            "wave"
        ).parquet(folder)
        for batch_id in range(num_batches):
            yield spark.read.schema(files.schema).parquet(
                ensure_folder(spark, f"{folder}/wave={batch_id}")
            )
