from pyspark.sql import functions as F

from pixelmill.operators.score_log import get_first_usable_scores
from pixelmill.session import default_settings
from tests.support.tables import assert_rows


def test_selects_lowest_distinct_score_ids_across_partitions_and_batches(spark):
    score_id = (
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id") * 7 % 500)
        .alias("score_id")
    )
    log_df = spark.range(3000, numPartitions=5).select(
        score_id, F.array_repeat(F.lit(0.1), 9).alias("probs")
    )
    log_df = log_df.withColumn("label", (F.col("score_id") % 10).cast("int"))
    expected = [(key, key % 10) for key in range(500) if key % 10 != 9][:100]
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        assert_rows(get_first_usable_scores(log_df, 100, "label"), expected)
