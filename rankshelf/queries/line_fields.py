"""Queries that apply the text functions to raw lines, for inspecting a dump before parsing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit, size, try_element_at

from rankshelf.functions import text
from rankshelf.queries.shared_sql import (
    PARSE_DATE,
    PARSE_DECIMAL,
    PARSE_INTEGER,
    TOKEN_PATTERN,
)
from rankshelf.sources.catalog import Catalog

_TOKENIZED = f"(SELECT *, regexp_extract_all(line_text, {TOKEN_PATTERN}) AS token FROM dump_lines)"


def _extract_line_fields(
    spark: SparkSession, folder: str, **fields: Column
) -> DataFrame:
    return (
        Catalog(spark, folder).table("dump_lines").withColumns(fields).drop("line_text")
    )


def token_at(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first two tokens of each dump line (the tag and its value on tag lines)."""
    first = text.token_at("line_text", 0)
    second = text.token_at("line_text", 1)
    return _extract_line_fields(spark, folder, first_token=first, second_token=second)


TOKEN_AT_SQL = f"SELECT file_id, line_no, token[1] AS first_token, token[2] AS second_token FROM {_TOKENIZED}"


def text_after_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text after ``similar: `` from each dump line, or null if the tag is absent."""
    return _extract_line_fields(
        spark, folder, text_after=text.text_after_tag("line_text", lit("similar: "))
    )


TEXT_AFTER_TAG_SQL = "SELECT file_id, line_no, string_split(line_text, 'similar: ')[2] AS text_after FROM dump_lines"


def token_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and count the tokens after the first two on each dump line, e.g. the ASINs in a similar-product list."""
    tail_tokens = text.token_tail("line_text", 2)
    return _extract_line_fields(
        spark,
        folder,
        tail=array_join(tail_tokens, " "),
        n_tokens=size(tail_tokens).cast("bigint"),
    )


TOKEN_TAIL_SQL = f"""
SELECT file_id, line_no, coalesce(array_to_string(token[3:], ' '), '') AS tail, len(token[3:]) AS n_tokens
FROM {_TOKENIZED}
"""


def cast_number(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the last token of each dump line to bigint and double, returning null for invalid values."""
    last_token = try_element_at(text.tokens("line_text"), lit(-1))
    integer_col = text.cast_number(last_token, "bigint")
    decimal_col = text.cast_number(last_token, "double")
    return _extract_line_fields(
        spark, folder, as_integer=integer_col, as_decimal=decimal_col
    )


CAST_NUMBER_SQL = f"""
SELECT file_id, line_no, {PARSE_INTEGER.format("token[-1]")} AS as_integer, {PARSE_DECIMAL.format("token[-1]")} AS as_decimal
FROM {_TOKENIZED}
"""


def review_year(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year from each dump line that starts with a valid date."""
    return _extract_line_fields(
        spark, folder, review_year=text.review_year("line_text")
    )


REVIEW_YEAR_SQL = f"SELECT file_id, line_no, year({PARSE_DATE.format('token[1]')}) AS review_year FROM {_TOKENIZED}"
