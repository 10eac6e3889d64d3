"""Parse raw pixel lines into typed examples. All transformations support both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.conventions import LINE_LENGTH
from pixelmill.functions.arrays import raise_error_with_value
from pixelmill.functions.fields import (
    label_to_category,
    first_field,
    parse_line_label,
    line_status,
    parse_line_values,
)
from pixelmill.functions.tensors import pack_pixels, parse_uint8_pixels
from pixelmill.operators.execution import (
    repartition_if_needed,
    with_column_evaluated_once,
)

# Statuses of lines that consist of an integer followed by numbers, regardless of length and label.
PARSABLE_STATUSES = ("good", "wrong_length", "unknown_class")

EXAMPLE_COLUMNS = ("category", "label", "features")


def with_parsed_fields(
    df: DataFrame, text_col: str, length: int, packed: bool = False
) -> DataFrame:
    """Parse the pixel line in ``text_col`` and add its ``status``, ``category``, ``label`` and ``features``.

    :func:`~pixelmill.functions.fields.line_status` defines the status. The other three columns are only
    meaningful if it is in ``PARSABLE_STATUSES``. If ``packed`` is set, only valid lines have ``features``,
    stored in the binary format that :func:`~pixelmill.functions.batches.to_matrix` reads.
    """
    if packed:
        return _with_packed_features(df, text_col, length)
    line = F.col(text_col)
    parsed = with_column_evaluated_once(df, "features", parse_line_values(line))
    validated = with_column_evaluated_once(
        parsed, "status", line_status(line, F.col("features"), length)
    )
    return validated.withColumns(
        {
            "category": label_to_category(first_field(line)),
            "label": parse_line_label(line),
        }
    )


def _with_packed_features(df: DataFrame, text_col: str, length: int) -> DataFrame:
    """Parse plain uint8 lines directly to bytes, falling back to an intermediate array for other lines."""
    line = F.col(text_col)
    uint8_pixels = F.col("_plain")
    features = F.col("features")
    status = F.col("status")
    parsed = with_column_evaluated_once(df, "_plain", parse_uint8_pixels(line, length))
    parsed = with_column_evaluated_once(
        parsed, "features", F.when(uint8_pixels.isNull(), parse_line_values(line))
    )
    status_expr = F.when(
        uint8_pixels.isNull(), line_status(line, features, length)
    ).otherwise("good")
    return with_column_evaluated_once(parsed, "status", status_expr).withColumns(
        {
            "category": label_to_category(first_field(line)),
            "label": parse_line_label(line),
            "features": pack_pixels(
                F.when(status == "good", features), otherwise=uint8_pixels
            ),
        }
    )


def parse_lines(
    lines: DataFrame, length: int = LINE_LENGTH, packed: bool = False
) -> DataFrame:
    """Apply :func:`with_parsed_fields` to a scan's ``line`` column, repartitioning if needed. No rows are dropped."""
    partition_cols = ["line_id"] if "line_id" in lines.columns else []
    return with_parsed_fields(
        repartition_if_needed(lines, *partition_cols), "line", length, packed
    )


def parsable_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``line`` with ``category``, ``label`` and ``features``, accepting any length and label.

    Headers are dropped wherever they appear. Other unparsable lines are dropped, or fail the job in strict mode.
    """
    return _select_examples(parse_lines(lines), PARSABLE_STATUSES, strict)


def good_lines(
    lines: DataFrame,
    length: int = LINE_LENGTH,
    strict: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Like :func:`parsable_lines`, but accept only lines with a known class and ``length`` numbers."""
    return _select_examples(parse_lines(lines, length, packed), ("good",), strict)


def _select_examples(
    parsed: DataFrame, accepted_statuses: tuple[str, ...], strict: bool
) -> DataFrame:
    status = F.col("status")
    is_accepted = status.isin(*accepted_statuses)
    if strict:
        error_context = F.to_json(
            F.struct(*parsed.drop("line", *EXAMPLE_COLUMNS).columns)
        )
        is_accepted = F.when(is_accepted | (status == "header"), is_accepted).otherwise(
            raise_error_with_value("unusable pixel line", error_context)
        )
    return parsed.filter(is_accepted).drop("status", "line")


def with_validation_outcome(parsed: DataFrame) -> DataFrame:
    """Add an ``outcome`` column to parsed lines, so a single write can handle both valid and quarantined rows.

    Headers are dropped. Valid lines are marked ``stored`` and keep their parsed values instead of the raw text.
    Invalid lines are marked ``quarantined`` and keep their ``line``, with the status as ``reason``.
    """
    is_valid = F.col("status") == "good"
    columns = {name: F.when(is_valid, F.col(name)) for name in EXAMPLE_COLUMNS} | {
        "outcome": F.when(is_valid, "stored").otherwise("quarantined"),
        "reason": F.when(~is_valid, F.col("status")),
        "line": F.when(~is_valid, F.col("line")),
    }
    return (
        parsed.filter(F.col("status") != "header").withColumns(columns).drop("status")
    )


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of :func:`with_validation_outcome`."""
    return df.filter(F.col("outcome") == "stored").drop("outcome", "reason", "line")


def get_quarantined_rows(df: DataFrame) -> DataFrame:
    """Return the quarantined rows from the output of :func:`with_validation_outcome`."""
    return df.filter(F.col("outcome") == "quarantined").drop("outcome")
