"""Streaming classification of incoming image files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pixelmill.jobs.upserts import build_classified_image_table
from pixelmill.streaming.runner import start
from pixelmill.training.network import Network


def start_image_classification_stream(
    image_files: DataFrame,
    network: Network,
    output: str,
    interval: str | None = None,
    any_format: bool = False,
) -> StreamingQuery:
    """Upsert images into the :func:`~pixelmill.jobs.upserts.build_classified_image_table` table under ``output``.

    The target table is the only state. Merges are idempotent, so replaying a micro-batch
    after a restart is safe.
    """
    table = None

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal table
        table = table or build_classified_image_table(
            batch_df.sparkSession, output, network, any_format
        )
        table.merge(batch_df)

    return start(
        image_files.sparkSession,
        image_files.writeStream.foreachBatch(upsert_batch),
        output,
        interval,
    )
