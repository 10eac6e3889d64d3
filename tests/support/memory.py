"""Helpers for measuring job memory usage on a session that is not tuned for image data."""

from contextlib import contextmanager

READER_BATCH_SIZE_SETTING = "spark.sql.parquet.columnarReaderBatchSize"


@contextmanager
def untuned(spark):
    """Temporarily reset the Parquet reader batch size to Spark's default."""
    original_batch_size = spark.conf.get(READER_BATCH_SIZE_SETTING)
    spark.conf.unset(READER_BATCH_SIZE_SETTING)
    try:
        yield
    finally:
        spark.conf.set(READER_BATCH_SIZE_SETTING, original_batch_size)


def peak_execution_memory(spark, job_group):
    """Return the highest per-stage peak execution memory (used for sorts and aggregations) in a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return max(
        context.statusStore().lastStageAttempt(stage).peakExecutionMemory()
        for stage in stages
    )
