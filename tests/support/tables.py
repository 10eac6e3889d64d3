"""Helpers for reading a directory of the standard tables without Spark and asserting on DataFrame contents."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Tables:
    path: str

    def file(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    @cache
    def rows(self, name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row) for row in pq.read_table(self.file(name)).to_pylist()
        ]

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for file in Path(self.path).glob("*.parquet"):
                connection.read_parquet(str(file)).create_view(file.stem)
            return pa.table(connection.sql(query))

    def with_rows(
        self, output_dir: Path, rows_by_table: dict[str, Sequence[tuple]]
    ) -> "Tables":
        """Create tables in ``output_dir`` from the given rows, reusing these schemas and symlinking saved models."""
        new_tables = Tables(str(output_dir))
        Path(new_tables.file("model_layers")).symlink_to(
            Path(self.file("model_layers")).resolve()
        )
        for name, rows in rows_by_table.items():
            pq.write_table(
                arrow_table(rows, pq.read_schema(self.file(name))),
                new_tables.file(name),
            )
        return new_tables


def arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def assert_rows(
    df: DataFrame, expected: pa.Table | Sequence[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order, comparing floats within ``tolerance``."""
    actual = df.toArrow()
    if not isinstance(expected, pa.Table):
        expected = arrow_table(expected, actual.schema)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    keys = [
        field.name
        for field in actual.schema
        if not (field.type.num_fields or pa.types.is_floating(field.type))
    ]
    sort_order = [(name, "ascending") for name in keys]
    actual, expected = (
        table.sort_by(sort_order) if sort_order else table
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_column(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _assert_column(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(), expected.value_lengths(), f"lengths of {name}"
        )
        _assert_column(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected.cast(actual.type), tolerance, tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected.cast(actual.type), name)
