from pathlib import Path

import pyarrow.parquet as pq
from pyspark import TaskContext

from pixelmill.operators.features import encode, encode_batch
from pixelmill.sources.outputs import Version
from pixelmill.sources.storage import ROW_GROUP_BYTES


def test_write_expanded_matches_spark_and_limits_row_group_size_after_task_retry(
    spark, tmp_path
):
    def encode_with_transient_failure(batch):
        if 5 in batch["label"].to_pylist() and not TaskContext.get().attemptNumber():
            raise OSError("made-up loss of an executor halfway through its files")
        return encode_batch(batch, (2, 3, 2))

    features_expr = "cast(sequence(id, id + 11) AS array<float>) AS features"
    df = spark.range(9, numPartitions=2).selectExpr(
        "int(id) AS label", features_expr, "if(id % 2 = 0, 'a', 'b') AS split"
    )
    expected_df = encode(df, (2, 3, 2)).drop("features")
    version = Version(spark, str(tmp_path))
    schema = ", ".join(map(" ".join, expected_df.dtypes))
    version.write_expanded(
        "examples",
        df,
        encode_with_transient_failure,
        schema,
        "split",
        ROW_GROUP_BYTES // 2,
    )
    assert sorted(version.read("examples").collect()) == sorted(expected_df.collect())
    file_metadata = [
        pq.read_metadata(path)
        for path in Path(version.path("examples")).glob("split=*/*.parquet")
    ]
    assert (
        max(
            metadata.row_group(index).num_rows
            for metadata in file_metadata
            for index in range(metadata.num_row_groups)
        )
        == 2
    )
