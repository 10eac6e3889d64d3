"""Column expressions shared by the text operators. All of them are evaluated in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlining it in a lambda would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal with a single JVM call instead of one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _powers_of_two(limit: Column) -> Column:
    return F.transform(
        index_range(F.length(F.bin(limit))),
        lambda exponent: F.pow(2, exponent).cast("int"),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array. ``combine`` must be associative with identity 0.

    The offset doubles on each pass, so the scan is O(n log n). Appending totals one at a time would be O(n^2).
    """

    def scan_step(totals: Column, offset: Column) -> Column:
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), offset), totals), 1, F.size(totals)
        )
        return F.zip_with(
            shifted, totals, lambda previous, current: combine(previous, current)
        )

    return bind(
        values,
        lambda array: F.aggregate(_powers_of_two(F.size(array)), array, scan_step),
    )


def with_binary_search(
    values: Column, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Return ``body(lower_bound)``, where ``lower_bound(x)`` counts the sorted values below x by binary search."""

    def make_lower_bound(array: Column, steps: Column) -> Callable[[Column], Column]:
        def lower_bound(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return F.when(
                    F.get(array, index + step - 1) < target, index + step
                ).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        return lower_bound

    def apply_body(array: Column) -> Column:
        return bind(
            F.reverse(_powers_of_two(F.size(array))),
            lambda steps: body(make_lower_bound(array, steps)),
        )

    return bind(values, apply_body)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    packed = df.select(F.struct("*").alias("row"), struct_col.alias("result"))
    return unpack_row(
        packed,
        {
            name: packed["result"][name]
            for name in packed.schema["result"].dataType.names
        },
    )


def unpack_row(packed: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, which replace fields of the same name.

    Operators pack the input columns into this struct to avoid name collisions with intermediate columns.
    """
    passthrough = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    columns = {name: F.col("row")[name] for name in passthrough} | new_columns
    return packed.select(*[value.alias(name) for name, value in columns.items()])
