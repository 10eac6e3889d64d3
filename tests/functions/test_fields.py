import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from pixelmill.operators.lines import good_lines, parsable_lines, parse_lines
from pixelmill.sources.tables import create_small_dataframe
from tests.support.brute_force import line_status
from tests.support.tables import assert_rows

# Synthetic fields, both valid and malformed, on which numeric parsers tend to disagree.
FIELD_FRAGMENTS = [
    "0",
    "1",
    "7",
    "25",
    "00",
    "2147483648",
    "9" * 39,
    "3.4028235e38",
    "3.4028236e38",
    "1e-50",
    "16777217",
]
FIELD_FRAGMENTS += [
    "",
    " ",
    "+",
    "-",
    ".",
    "e",
    "E2",
    "f",
    "d",
    "_",
    '"',
    "]",
    "\t",
    "\xa0",
    "NaN",
    "Infinity",
    "label",
]
FIELD_FRAGMENTS += [
    "\r",
    "\n",
    "\0",
    "\f",
    "\ufeff",
    "null",
    "true",
    '""',
    "'1'",
    "[",
    "{}",
    "/**/",
    "#",
]


def make_lines_df(spark, lines):
    return create_small_dataframe(
        spark, list(enumerate(lines)), "line_id bigint, line string"
    )


def test_parse_lines_matches_reference_parser_on_random_input(spark):
    rng = random.Random(1)

    def generate_field():
        if rng.random() < 0.6:
            return rng.choice(FIELD_FRAGMENTS[:4])
        return "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randint(1, 3)))

    lines = [
        ",".join(generate_field() for _ in range(rng.randint(1, 4)))
        for _ in range(40_000)
    ]
    rows = parse_lines(make_lines_df(spark, lines), length=2).collect()
    assert len(rows) == len(lines) and len({row.status for row in rows}) == 7
    for row in rows:
        assert row.status == line_status(row.line, length=2), row.line
        if row.status in ("good", "wrong_length", "unknown_class"):
            label, *values = row.line.split(",")
            assert (row.category, row.label) == (f"class_{label}", int(label))
            assert row.features == np.array(values, np.float32).tolist()


@pytest.mark.parametrize("value", ["12", " 1.5e1"])
def test_parses_very_long_lines_without_truncation(spark, value):
    (row,) = parsable_lines(
        make_lines_df(spark, ["3," + f"{value}," * 300_000 + "9"])
    ).collect()
    assert (len(row.features), row.features[-1]) == (300_001, 9)


def test_strict_parsing_skips_headers_at_any_position(spark):
    parsed_df = parsable_lines(
        make_lines_df(spark, ["3,1,2", "label,p0,p1", "0,5,6"]), strict=True
    )
    assert_rows(
        parsed_df.select("category", "label", "features"),
        [("class_3", 3, [1, 2]), ("class_0", 0, [5, 6])],
    )


# The malformed lines are synthetic.
@pytest.mark.parametrize(
    ("parse", "line"),
    [(parsable_lines, "x,1,2"), (parsable_lines, None), (good_lines, "3,1")],
)
def test_strict_parsing_error_includes_line_id(spark, parse, line):
    with pytest.raises(PySparkException, match='unusable pixel line.*"line_id":0'):
        parse(make_lines_df(spark, [line]), strict=True).collect()
