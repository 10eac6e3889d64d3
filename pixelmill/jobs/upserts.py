"""Tables with one row per image path, upserted as files are redelivered."""

import math
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.conventions import IMAGE_SIZE, Size
from pixelmill.jobs.scoring import classify_contents
from pixelmill.operators.execution import repartition_if_needed
from pixelmill.operators.images import decode_to_bytes, with_readability
from pixelmill.operators.listings import PATH_COLUMNS, RECENCY_COLUMNS, with_content
from pixelmill.sources.keyed import KeyedTable
from pixelmill.sources.pictures import PictureFiles
from pixelmill.sources.storage import materialize_with_metrics
from pixelmill.training.network import Network

_FILE_VERSION_SCHEMA = (
    "folder string, file_name string, file_id bigint, modified_at timestamp_ntz"
)


class ImageTable:
    """A table of columns derived from the ``content`` of the latest readable delivery for each path.

    ``rows`` holds the results; ``quarantine`` lists unreadable deliveries. During the scan, ``validate`` replaces each
    delivery's content with ``readable`` and any narrow columns. Wide columns come from ``convert``, which only receives
    the content of rows being upserted. Only plain PNGs are readable, unless ``recoded_at`` sets a size to transcode at.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        value_schema: str,
        validate: Callable[[DataFrame], DataFrame] = with_readability,
        convert: Callable[[DataFrame], DataFrame] | None = None,
        row_bytes: int | None = None,
        recoded_at: Size | None = None,
    ):
        self.rows = KeyedTable(
            spark,
            f"{output}/rows",
            f"{_FILE_VERSION_SCHEMA}, {value_schema}",
            PATH_COLUMNS,
            RECENCY_COLUMNS,
            row_bytes,
        )
        self.quarantine = KeyedTable(
            spark,
            f"{output}/quarantine",
            _FILE_VERSION_SCHEMA,
            ["file_id"],
            ["modified_at"],
        )
        self._judge = validate
        self._convert = convert
        self._recoded_at = recoded_at

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of deliveries, ignoring stale and replayed ones. Pixel data is never shuffled."""
        batch = batch.select(*PATH_COLUMNS, *RECENCY_COLUMNS, "content")
        with (
            PictureFiles.in_table(batch).as_png(self._recoded_at)
            if self._recoded_at
            else nullcontext(batch)
        ) as files:
            validated, counts = materialize_with_metrics(
                self._judge(repartition_if_needed(files, "file_id")),
                readable=F.count_if("readable"),
                unreadable=F.count_if(~F.col("readable")),
            )
            if counts["readable"]:
                updates = self.rows.winners(
                    validated.filter("readable").drop("readable")
                )
                self.rows.append(
                    self._convert(with_content(updates, files))
                    if self._convert
                    else updates
                )
        if counts["unreadable"]:
            self.quarantine.append(validated.filter(~F.col("readable")))


def build_converted_image_table(
    spark: SparkSession, output: str, size: Size = IMAGE_SIZE, any_format: bool = False
) -> ImageTable:
    """Build a table of each path's RGBA ``pixels`` at ``size``, with their ``rgba_sha256``."""

    def convert(files: DataFrame) -> DataFrame:
        return decode_to_bytes(files, size, "rgba").withColumn(
            "rgba_sha256", F.sha2("pixels", 256)
        )

    value_schema = "rgba_sha256 string, pixels binary"
    recoded_at = size if any_format else None
    return ImageTable(
        spark,
        output,
        value_schema,
        convert=convert,
        row_bytes=4 * math.prod(size),
        recoded_at=recoded_at,
    )


def build_classified_image_table(
    spark: SparkSession, output: str, network: Network, any_format: bool = False
) -> ImageTable:
    """Build a table of each path's ``prediction_index`` and ``confidence``."""

    def classify(files: DataFrame) -> DataFrame:
        return classify_contents(files, network).withColumn(
            "readable", F.col("prediction_index").isNotNull()
        )

    recoded_at = network.input_shape[:2] if any_format else None
    return ImageTable(
        spark,
        output,
        "prediction_index int, confidence double",
        classify,
        recoded_at=recoded_at,
    )
