"""Helpers that control a query plan's parallelism and where expensive columns are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.session import parallelism


def repartition_if_needed(
    df: DataFrame, *partition_cols: str, splits_per_core: float = 0.5
) -> DataFrame:
    """Repartition a scan evenly across cores, unless it has more than ``splits_per_core`` partitions per core.

    Images compress so well that a single-split file can take minutes to process. Inputs with enough
    partitions, including all large ones, are not shuffled. ``partition_cols`` should form a unique key.
    """
    if df.isStreaming:
        return df
    num_cores = parallelism(df.sparkSession)
    num_partitions = df.rdd.getNumPartitions()
    return (
        df
        if num_partitions > splits_per_core * num_cores
        else df.repartition(max(num_cores, num_partitions), *partition_cols)
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row, at this point in the plan.

    With ``withColumn`` alone, predicate pushdown would copy the expression into a filter below any
    :func:`repartition_if_needed`. The ``explode`` generator blocks that pushdown.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
