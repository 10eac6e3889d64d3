"""Helpers for evaluating column expressions and inspecting physical plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import Column, DataFrame, SparkSession

from pixelmill.sources.tables import create_small_dataframe


def evaluate(
    spark: SparkSession, expression: Column, values: list, data_type: str
) -> list:
    """Evaluate an expression over column ``x`` and return one result per input value."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    ).coalesce(1)
    return [result for (result,) in df.select(expression).collect()]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
