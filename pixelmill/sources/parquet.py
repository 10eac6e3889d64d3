"""Write Parquet directly from Arrow in tasks, for rows that expand to tens of thousands of values.

Spark's writer processes arrays one value at a time, after copying them back from Python and converting them to rows.
Arrow's writer processes whole columns.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelmill.session import use_small_batches
from pixelmill.sources.storage import ROW_GROUP_BYTES, arrow_filesystem

Expansion = Callable[[pa.RecordBatch], pa.RecordBatch]


def write_expanded(
    df: DataFrame,
    expand: Expansion,
    schema: StructType,
    folder: str,
    partition_by: str,
    row_bytes: int,
) -> None:
    """Apply ``expand`` to the rows and write a new table with ``schema``, bounding each row group's decoded size.

    The ``partition_by`` column must have low cardinality and path-safe values. Files are moved into place only
    when complete and are named by task partition ID, so task retries are idempotent.
    """
    filesystem, base_path = arrow_filesystem(df.sparkSession, folder)
    file_schema = to_arrow_schema(
        StructType([field for field in schema if field.name != partition_by])
    )
    rows_per_group = max(1, ROW_GROUP_BYTES // row_bytes)

    def iter_row_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            for partition_value in batch[partition_by].unique().to_pylist():
                partition_rows = batch.filter(
                    pc.equal(batch[partition_by], partition_value)
                )
                for offset in range(0, len(partition_rows), rows_per_group):
                    yield f"{base_path}/{partition_by}={partition_value}", partition_rows.slice(
                        offset, rows_per_group
                    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".{uuid.uuid4().hex}.attempt"
        writers = {}
        with ExitStack() as open_files:
            for directory, rows in iter_row_groups(batches):
                if directory not in writers:
                    filesystem.create_dir(directory)
                    writer = pq.ParquetWriter(
                        f"{directory}/{temp_name}",
                        file_schema,
                        filesystem,
                        compression="zstd",
                    )
                    writers[directory] = open_files.enter_context(writer)
                writers[directory].write_batch(
                    expand(rows).select(file_schema.names).cast(file_schema)
                )
        for directory in writers:
            filesystem.move(
                f"{directory}/{temp_name}",
                f"{directory}/part-{TaskContext.get().partitionId():05d}.zstd.parquet",
            )
        yield pa.record_batch({"files": [len(writers)]})

    with use_small_batches(df.sparkSession):
        df.mapInArrow(write_partition, "files bigint").collect()
