"""Spark session configuration tuned for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each row holds a full image, so use batches much smaller than the default 4,096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Over TCP, each Python task waits about 40 ms for an ACK, and training runs hundreds of tasks sequentially.
    "spark.python.unix.domain.socket.enabled": "true",
    # Capturing the call site of each column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# With image rows, Spark's default batch sizes (4,096 rows for Parquet, 64 MB for Arrow) use several hundred
# megabytes per task. Spark does not manage that memory, so it cannot be spilled.
SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("pixelmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def task_slots(spark: SparkSession) -> int:
    """Return the number of task slots on the current executors, which limits the size of a barrier stage.

    Uses the JVM SparkContext because PySpark does not expose this value.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    return jvm_context.maxNumConcurrentTasks(
        jvm_context.resourceProfileManager().defaultResourceProfile()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in missing_settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to Parquet and Arrow batches of a few megabytes of image data."""
    return default_settings(spark, SMALL_BATCH_SETTINGS)
