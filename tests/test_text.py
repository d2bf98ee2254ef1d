"""Test the text parsing functions against plain Python equivalents."""

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, lit

from rankshelf.functions import text
from rankshelf.functions.rules import product_label
from tests.support import assert_rows_equal, create_df

LINE_FRAGMENTS = [
    " ",
    " ",
    "\t",
    "\r",
    "\n",
    "\u00a0",
    "\u0085",
    "\x0b",
    "-",
    ".",
    "0",
    "17",
    "x",
    "é",
    "tag: ",
]
LINE_STRATEGY = st.lists(st.sampled_from(LINE_FRAGMENTS), max_size=12).map("".join)


def _expected_parsed_row(line: str) -> tuple:
    tokens = [token for token in re.split("[ \t\r\n]", line) if token]
    second_token = tokens[1] if len(tokens) > 1 else None
    digits = (second_token or "").removeprefix("-")
    integer = int(second_token) if digits.isdigit() and len(digits) < 19 else None
    after_first_token = (
        line.lstrip(" \t\r\n").removeprefix(tokens[0]).strip(" \t\r\n")
        if tokens
        else ""
    )
    after_tag = line.split("tag: ")[1] if "tag: " in line else None
    return (
        line,
        second_token,
        integer,
        "|".join(tokens[2:]),
        after_first_token or None,
        after_tag,
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(LINE_STRATEGY, min_size=60, max_size=60))
def test_tokens_split_only_on_space_tab_cr_and_lf(spark, lines):
    parsed_df = create_df(spark, "line string", zip(lines)).select(
        "line",
        text.token_at("line", 1),
        text.integer_at("line", 1),
        array_join(text.token_tail("line", 2), "|"),
        text.text_after_first_token("line"),
        text.text_after_tag("line", lit("tag: ")),
    )
    assert_rows_equal(
        parsed_df.toDF("line", "second", "integer", "tail", "rest", "after"),
        map(_expected_parsed_row, lines),
    )


def test_cast_number_requires_strict_format(spark):
    valid = [
        ("007", 7, 7.0),
        (" -1\r", -1, -1.0),
        ("4.5", None, 4.5),
        ("9" * 18, 10**18 - 1, 1e18),
    ]
    invalid = [
        (value, None, None)
        for value in [
            "",
            "+5",
            "1e3",
            "NaN",
            "4,5",
            ".5",
            "5.",
            "1 2",
            "٣",
            "1" * 19,
            None,
        ]
    ]
    number_columns = {
        "whole": text.cast_number("value", "bigint"),
        "real": text.cast_number("value", "double"),
    }
    assert_rows_equal(
        create_df(spark, "value string", valid + invalid).withColumns(number_columns),
        valid + invalid,
    )
    with pytest.raises(ValueError):
        text.cast_number("value", "date")


def test_date_parsing_requires_valid_calendar_date(spark):
    valid = [
        ("2024-2-29", dt.date(2024, 2, 29), 2024),
        ("  2021-06-09 cutomer:", dt.date(2021, 6, 9), 2021),
    ]
    malformed = [
        "2023-2-29",
        "2021-13-1",
        "2021-6",
        "21-6-9",
        "0000-1-1",
        "2021-6-9T",
        None,
    ]
    invalid = [(value, None, None) for value in malformed]
    date_columns = {"day": text.date_at("value", 0), "year": text.review_year("value")}
    assert_rows_equal(
        create_df(spark, "value string", valid + invalid).withColumns(date_columns),
        valid + invalid,
    )


def test_product_label_is_null_when_salesrank_is_null(spark):
    expected = [("01", -1, "ASIN: 01  salesrank: -1"), ("02", None, None)]
    products_df = create_df(spark, "asin string, salesrank bigint", expected)
    assert_rows_equal(
        products_df.withColumn("label", product_label("asin", "salesrank")), expected
    )
