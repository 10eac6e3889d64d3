"""Helpers for reading file streams and starting checkpointed streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixelmill.session import SMALL_BATCH_SETTINGS, default_settings
from pixelmill.sources.outputs import UNSORTED_WRITE_SETTINGS
from pixelmill.sources.tables import SCHEMAS

# Use RocksDB to keep unbounded state on disk instead of the executor heap. Row count tracking is disabled
# because it only feeds a metric and costs an extra lookup per write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_IMAGE_TABLES = ("pixel_lines", "csv_files", "image_files", "jpeg_files")


def _create_image_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the config of ``spark``, with defaults tuned for rows containing full images.

    File sources and sinks read their session's config on every micro-batch, so it must outlive query startup.
    """
    session = spark.newSession()
    for name, value in (
        SMALL_BATCH_SETTINGS | UNSORTED_WRITE_SETTINGS | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def read_stream(
    spark: SparkSession, input_path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_path`` using the schema of a standard table.

    Image streams use a dedicated ``sparkSession``, so their queries are listed in that session's ``streams``.
    """
    spark = _create_image_session(spark) if table in _IMAGE_TABLES else spark
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(input_path)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``output`` and resumes from that checkpoint on restart.

    With a trigger ``interval`` such as ``"1 minute"`` it runs indefinitely; otherwise it stops after
    processing the available data. The state store defaults to RocksDB unless the session overrides it.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(spark, _STATE_SETTINGS | UNSORTED_WRITE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
