"""Jobs that convert image file deliveries to pixel tables, pixel lines and JPEG folders.

``deliveries`` has the ``image_files`` schema, such as a folder snapshot from
:func:`~pixelmill.sources.pictures.snapshot_images`. ``label_ranges`` supplies the labels,
as in :func:`~pixelmill.operators.labels.labelled_files`.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.conventions import (
    IMAGE_SHAPE,
    IMAGE_SIZE,
    LINE_LENGTH,
    LINE_SHAPE,
    SEED,
    Size,
)
from pixelmill.functions.arrays import is_valid_label, one_hot
from pixelmill.functions.fields import LABEL_NAME, format_line, pixel_column_names
from pixelmill.functions.pictures import resize, convert_colour_mode
from pixelmill.operators.execution import repartition_if_needed
from pixelmill.operators.images import (
    SHAPE_SCHEMA,
    decode_to_array,
    decode_to_bytes,
    decode_to_unit_range,
    recode_as_jpeg,
    with_readability,
)
from pixelmill.operators.labels import labelled_files
from pixelmill.operators.listings import (
    PATH_COLUMNS,
    get_current_files_with_content,
    with_content,
)
from pixelmill.operators.splits import split_exactly
from pixelmill.sources.folders import write_files
from pixelmill.sources.outputs import Version, publish
from pixelmill.sources.pictures import DecodeSpec, PictureFiles, snapshot_images
from pixelmill.sources.storage import (
    observe_metrics,
    materialize_with_metrics,
    require_disjoint_paths,
)
from pixelmill.sources.text import write_with_header

_MEANS_SCHEMA = "channel_means array<double>, corner_means array<double>"


def prepare_images(
    deliveries: DataFrame,
    label_ranges: DataFrame | None,
    output: str | None = None,
    size: Size = IMAGE_SIZE,
    seed: int = SEED,
) -> Version:
    """Write readable files with a valid label to ``examples``, partitioned into train and test.

    An exact split needs to know which files are readable. That is checked first, while scanning the compressed
    files, so that the much larger pixel rows are computed once and written directly to their table.
    """
    readable = F.col("readable")
    label = F.col("label")
    readability = with_readability(
        repartition_if_needed(deliveries.select("file_id", "content"), "file_id")
    )
    files, counts = materialize_with_metrics(
        labelled_files(deliveries, label_ranges).join(readability, "file_id"),
        files=F.count("*"),
        unreadable=F.count_if(~readable),
        default_label=F.count_if(F.col("range_id").isNull()),
        unknown_class=F.count_if(~is_valid_label(label)),
    )
    splits = split_exactly(
        files.filter(readable & is_valid_label(label)).select("file_id", "label"),
        "file_id",
        seed=seed,
    )
    examples = decode_to_unit_range(with_content(splits, deliveries), size).withColumn(
        "label_encoded", one_hot(label)
    )
    with publish(deliveries.sparkSession, output) as version:
        version.write("examples", examples, ["side"], row_bytes=12 * math.prod(size))
        version.write(
            "unreadable", files.filter(~readable).select("file_id", *PATH_COLUMNS)
        )
        version.report(**counts)
    return version


def write_pixel_table(
    deliveries: DataFrame,
    label_ranges: DataFrame | None,
    output: str | None = None,
    size: Size = IMAGE_SIZE,
) -> Version:
    """Write readable files to ``pixels`` as RGBA, partitioned by label so that each class can be read separately."""
    files = with_content(
        labelled_files(deliveries, label_ranges).select(
            "file_id", *PATH_COLUMNS, "label"
        ),
        deliveries,
    )
    images, counts = observe_metrics(
        decode_to_bytes(files, size, "rgba"), images=F.count("*")
    )
    with publish(deliveries.sparkSession, output) as version:
        version.write("pixels", images, ["label"], row_bytes=4 * math.prod(size))
        version.report(**counts.get)
    return version


def export_lines(
    deliveries: DataFrame, label_ranges: DataFrame | None, output: str | None = None
) -> Version:
    """Export readable files with a valid label as pixel lines: a ``lines`` table and ``text`` files with headers."""
    label = F.col("label")
    files = (
        labelled_files(deliveries, label_ranges)
        .filter(is_valid_label(label))
        .select("file_id", label)
    )
    images = decode_to_array(with_content(files, deliveries), LINE_SHAPE[:2], "rgb")
    line = format_line(label, F.col("pixels"))
    lines, counts = observe_metrics(
        images.select("file_id", line.alias("line")), lines=F.count("*")
    )
    with publish(deliveries.sparkSession, output) as version:
        stored = version.write("lines", lines, row_bytes=4 * LINE_LENGTH)
        write_with_header(
            stored,
            ",".join([LABEL_NAME, *pixel_column_names(LINE_LENGTH)]),
            version.path("text"),
        )
        version.report(**counts.get)
    return version


def convert_to_jpegs(
    deliveries: DataFrame,
    target: str,
    output: str | None = None,
    size: Size = IMAGE_SIZE,
) -> Version:
    """Write each readable current file to ``target`` as an RGB JPEG, preserving its folder and name.

    Only images are written to ``target``, and a rerun overwrites them. The ``converted``
    and ``unreadable`` tables are published under ``output``.
    """
    jpegs = recode_as_jpeg(get_current_files_with_content(deliveries), size)
    readable = F.col("height").isNotNull()
    jpegs, counts = observe_metrics(
        jpegs, converted=F.count_if(readable), unreadable=F.count_if(~readable)
    )
    files = write_files(jpegs, target)
    with publish(deliveries.sparkSession, output) as version:
        version.write("converted", files.filter(readable))
        version.write(
            "unreadable", files.filter(~readable).select("file_id", *PATH_COLUMNS)
        )
        version.report(**counts.get)
    return version


def convert_folders(
    spark: SparkSession,
    source: str,
    target: str,
    output: str | None = None,
    size: Size = IMAGE_SIZE,
) -> Version:
    """Run :func:`convert_to_jpegs` on a directory tree of images without modifying the source."""
    require_disjoint_paths(spark, [source], target)
    require_disjoint_paths(spark, [source, target], output)
    with snapshot_images(spark, source, size) as deliveries:
        return convert_to_jpegs(deliveries, target, output, size)


def _compute_channel_means(image: np.ndarray) -> list[np.ndarray]:
    """Return the per-channel means of the full image and of its top-left quadrant."""
    corner = image[: (image.shape[0] + 1) // 2, : (image.shape[1] + 1) // 2]
    return [
        region.mean(axis=0, dtype=np.float64).mean(axis=0) for region in (image, corner)
    ]


def store_jpeg_matrix(files: PictureFiles, output: str | None = None) -> Version:
    """Write each readable JPEG at its original size as a row of ``matrix``, and list other files in ``unreadable``.

    Each row has the flattened float ``pixels`` and the per-channel means of the image and its top-left quadrant.
    """

    def to_row(image: np.ndarray) -> tuple:
        return (
            *image.shape,
            image.size,
            *_compute_channel_means(image),
            image.ravel().astype(np.float32),
        )

    spec = DecodeSpec(
        to_row,
        f"{SHAPE_SCHEMA}, n_values int, {_MEANS_SCHEMA}, pixels array<float>",
        ["jpeg"],
    )
    with publish(files.listing.sparkSession, output) as version:
        matrix = files.decode(
            spec, partial(version.write, "matrix", row_bytes=4 * math.prod(IMAGE_SHAPE))
        )
        version.write("files", files.listing.select("file_id", *PATH_COLUMNS))
        unreadable = version.write(
            "unreadable", files.missing_from(matrix).select("file_id", *PATH_COLUMNS)
        )
        version.report(pictures=matrix.count(), unreadable=unreadable.count())
    return version


def load_jpeg_folders(
    spark: SparkSession, source: str, output: str | None = None
) -> Version:
    """Run :func:`store_jpeg_matrix` on a directory tree."""
    require_disjoint_paths(spark, [source], output)
    return store_jpeg_matrix(PictureFiles.in_folder(spark, source), output)


def ingest_pictures(
    spark: SparkSession,
    sources: Mapping[str, PictureFiles],
    output: str | None = None,
    size: Size = IMAGE_SIZE,
) -> Version:
    """Ingest images of any format from one or more named sources into a single ``pictures`` table.

    Each row has ``source``, ``file_id``, ``format``, the original height and width, and the RGB ``pixels`` at
    ``size`` with their means. ``files`` lists every file, and ``unreadable`` those that cannot be fully decoded.
    """

    def to_row(image: np.ndarray) -> tuple:
        resized = convert_colour_mode(resize(image, size), "rgb")
        return *image.shape[:2], *_compute_channel_means(resized), resized.tobytes()

    def append(
        table: str, source: str, df: DataFrame, row_bytes: int | None = None
    ) -> DataFrame:
        stored = version.write(
            table, df.select(F.lit(source).alias("source"), "*"), row_bytes=row_bytes
        )
        return stored.filter(F.col("source") == source)

    spec = DecodeSpec(to_row, f"height int, width int, {_MEANS_SCHEMA}, pixels binary")
    with publish(spark, output) as version:
        for name, files in sources.items():
            images = files.decode(
                spec, partial(append, "pictures", name, row_bytes=3 * math.prod(size))
            )
            append("files", name, files.listing.select("file_id", *PATH_COLUMNS))
            append(
                "unreadable",
                name,
                files.missing_from(images).select("file_id", *PATH_COLUMNS),
            )
        version.report(
            **{
                table: version.read(table).count()
                for table in ("files", "pictures", "unreadable")
            }
        )
    return version


def ingest_picture_folders(
    spark: SparkSession,
    sources: Sequence[str],
    output: str | None = None,
    size: Size = IMAGE_SIZE,
) -> Version:
    """Run :func:`ingest_pictures` on directory trees without modifying them, using each path as the source name."""
    require_disjoint_paths(spark, sources, output)
    return ingest_pictures(
        spark,
        {root: PictureFiles.in_folder(spark, root) for root in sources},
        output,
        size,
    )
