"""Apply a Python function to one large value per row, such as a file's bytes."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_BATCH_BYTES = 8 * 2**20


def map_cells(
    df: DataFrame,
    column: str,
    convert: Callable[[object], tuple | None],
    schema: str,
    keep_failed: bool = False,
) -> DataFrame:
    """Replace ``column`` with the columns in ``schema`` by applying ``convert`` to each value.

    If ``convert`` returns None, the row is dropped, or gets nulls if ``keep_failed`` is set. Unlike a
    scalar UDF, this splits output batches by byte size, so a kilobyte of PNG can expand to megabytes
    of samples without the batch running out of memory.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))

    def build_batch(
        passthrough: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            values.take(row_indices) for values in passthrough.columns
        ]
        result_arrays = [
            pa.array(values, field.type) for field, values in zip(fields, zip(*results))
        ]
        return pa.record_batch(
            passthrough_arrays + result_arrays,
            names=passthrough.schema.names + [field.name for field in fields],
        )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(column)
            row_indices = []
            results = []
            size_bytes = 0
            for row_index, cell in enumerate(batch[column]):
                result = convert(cell.as_py())
                if result is None and not keep_failed:
                    continue
                row_indices.append(row_index)
                results.append(result or (None,) * len(fields))
                size_bytes += sum(map(_estimate_size_bytes, results[-1]))
                if size_bytes >= OUTPUT_BATCH_BYTES:
                    yield build_batch(passthrough, row_indices, results)
                    row_indices, results, size_bytes = [], [], 0
            if row_indices:
                yield build_batch(passthrough, row_indices, results)

    return df.mapInArrow(
        convert_batches,
        StructType(df.drop(column).schema.fields + result_schema.fields),
    )


def _estimate_size_bytes(value: object) -> int:
    return len(value) if isinstance(value, bytes | str) else getattr(value, "nbytes", 0)
