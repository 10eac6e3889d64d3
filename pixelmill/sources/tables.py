"""Explicit schemas for the standard input tables, to avoid schema inference on read."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "pixel_lines": (
        "line_id bigint, file_name string, dataset string, line_no bigint, written_at timestamp_ntz, line string"
    ),
    "csv_files": "file_id bigint, file_name string, dataset string, modified_at timestamp_ntz, content string",
    "sparse_vectors": "vector_id bigint, label int, features struct<dim:int, indices:array<int>, vals:array<double>>",
    "image_files": "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary",
    "jpeg_files": "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary",
    "label_ranges": "range_id bigint, folder string, lo bigint, hi bigint, cls int",
    "jpeg_label_ranges": "range_id bigint, folder string, lo bigint, hi bigint, cls int",
    "score_log": (
        "score_id bigint, run_id bigint, epoch int, picture_id bigint, label int, probs array<double>, "
        "scored_at timestamp_ntz"
    ),
    "training_runs": (
        "run_id bigint, run_name string, num_executors int, num_processes int, batch_size int, "
        "communication_window int, num_epoch int, started_at timestamp_ntz, finished_at timestamp_ntz"
    ),
    "model_layers": (
        "layer_id bigint, model_name string, layer_no int, kind string, activation string, shape array<int>, "
        "weights array<float>, bias array<float>"
    ),
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``. The schema is inferred for tables with one column per pixel."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{base_path}/{name}.parquet")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows via Arrow, so that reading it launches no Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
