"""Column expressions over labels and feature vectors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelmill.conventions import NUM_CLASSES, TABLE_PIXEL_SCALE


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    An expression referenced inside an array lambda is otherwise recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def constant_array(values: Sequence[float], element_type: str = "double") -> Column:
    """Build an array literal, sent to the JVM as a single string to avoid one call per element."""
    if not len(values):
        return F.array().cast(f"array<{element_type}>")
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def raise_error_with_value(message: str, value: Column) -> Column:
    """Fail the job with ``message`` followed by the offending value."""
    return F.raise_error(
        F.concat(F.lit(f"{message}: "), F.coalesce(value.cast("string"), F.lit("null")))
    )


def is_valid_label(label: Column, num_classes: int = NUM_CLASSES) -> Column:
    """Check whether a label is a valid class index. Return null for a null label."""
    return label.between(0, num_classes - 1)


def one_hot(
    label: Column, num_classes: int = NUM_CLASSES, strict: bool = False
) -> Column:
    """One-hot encode a label as ``num_classes`` doubles. Invalid labels return null, or fail if ``strict``."""
    encoded = F.array(*[(label == k).cast("double") for k in range(num_classes)])
    on_invalid = (
        raise_error_with_value(f"label outside 0-{num_classes - 1}", label)
        if strict
        else None
    )
    return F.when(is_valid_label(label, num_classes), encoded).otherwise(on_invalid)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the maximum value, breaking ties by lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def array_sum(values: Column) -> Column:
    """Sum a vector in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def divide(values: Column, divisor: float) -> Column:
    """Divide each element by a constant, returning doubles."""
    return F.transform(values, lambda value: value / float(divisor))


def rescale(
    values: Column,
    in_range: tuple[float, float] = (0.0, TABLE_PIXEL_SCALE),
    out_range: tuple[float, float] = (0.0, 1.0),
) -> Column:
    """Linearly rescale values from ``in_range`` to ``out_range``. Out-of-range values are not clipped."""
    in_width = float(in_range[1] - in_range[0])
    out_width = float(out_range[1] - out_range[0])
    if not in_width:
        raise ValueError(f"the range {in_range} to scale from is empty")
    return F.transform(
        values,
        lambda value: (value - float(in_range[0])) * out_width / in_width
        + float(out_range[0]),
    )
