"""Column expressions over comma-separated pixel lines: a label followed by the pixel values.

Lines are split on every comma, with no quoting, and spaces around a field are ignored.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelmill.functions.arrays import is_valid_label

LABEL_NAME = "label"

# Possessive quantifiers keep Java's regex matching linear and avoid stack overflows on long lines.
INTEGER_PATTERN = r" *+[+-]?+[0-9]{1,9}+ *+"
NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
DIGITS_PATTERN = r"[0-9]{1,9}+"

# Characters accepted in a JSON integer array (nulls aside) but invalid in a pixel line.
_JSON_ONLY_CHARS = "\t\r\n]"

_MAX_SLICE_LENGTH = 2**30


def first_field(line: Column) -> Column:
    """Return the raw text before the first comma."""
    return F.substring_index(line, ",", 1)


def field_count(line: Column) -> Column:
    """Count the fields without splitting the line."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def is_integer(field: Column) -> Column:
    """Check whether a field is an optionally signed integer of one to nine digits."""
    return field.rlike(rf"\A{INTEGER_PATTERN}\z")


def is_number(field: Column) -> Column:
    """Check whether a field is a decimal number that is finite as a 32-bit float."""
    return field.rlike(rf"\A{NUMBER_PATTERN}\z") & (
        F.abs(field.try_cast("float")) < math.inf
    )


def label_to_category(label: Column) -> Column:
    """Return the category name for a label or raw label field, or null for null input."""
    return F.concat(F.lit("class_"), label.cast("string"))


def parse_line_label(line: Column) -> Column:
    """Parse the first field of a well-formed line as an integer label."""
    return first_field(line).try_cast("int")


def parse_line_values(line: Column) -> Column:
    """Parse the fields after the label as 32-bit floats.

    The result is null or contains a null if there are no such fields or any is non-numeric.

    Nearly all lines contain only integers. Spark's JSON parser validates and converts those in one pass,
    four times as fast as the regex-and-split fallback used for other lines.
    """
    json_values = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<int>")
    fast_path = F.when(
        line.contains(",") & ~reduce(or_, map(line.contains, _JSON_ONLY_CHARS)),
        json_values.cast("array<float>"),
    )
    fallback = F.when(
        line.rlike(rf"\A[^,]*+(?:,{NUMBER_PATTERN})++\z"),
        F.split(line, ",").try_cast("array<float>"),
    )
    return F.slice(F.coalesce(fast_path, fallback), 2, _MAX_SLICE_LENGTH)


def line_status(line: Column, values: Column, length: int) -> Column:
    """Return the first validation error for a line expected to have ``length`` values, or ``good``.

    Checks run in order: ``empty``, ``header``, ``bad_label``, ``bad_number``, ``wrong_length`` and
    ``unknown_class``. ``values`` is the output of :func:`parse_line_values` for the line.
    """
    has_pos_inf, has_neg_inf = (
        F.array_contains(values, F.lit(limit).cast("float"))
        for limit in (math.inf, -math.inf)
    )
    return (
        F.when(line.isNull() | (line == ""), "empty")
        .when(first_field(line) == LABEL_NAME, "header")
        .when(~is_integer(first_field(line)), "bad_label")
        .when(F.coalesce(has_pos_inf | has_neg_inf, F.lit(True)), "bad_number")
        .when(F.size(values) != length, "wrong_length")
        .when(~is_valid_label(parse_line_label(line)), "unknown_class")
        .otherwise("good")
    )


def format_line(label: Column, pixels: Column) -> Column:
    """Format a label and integer pixel values as a pixel line."""
    return F.concat_ws(",", label.cast("string"), pixels.cast("array<string>"))


def pixel_column_names(length: int) -> list[str]:
    """Return the standard column names for a flattened image."""
    return [f"px{index}" for index in range(length)]
